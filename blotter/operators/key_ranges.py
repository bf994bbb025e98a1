"""Key-range filters for data skipping on large tables.

Tables looked up by report number are stored sorted by it, and each batch filters on the key ranges
it contains. Parquet min/max statistics then skip the rest. Report numbers increase over time and
most changes affect recent reports, so a batch scans only a small part of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit

from blotter.functions.logic import any_of

# Maximum number of ranges in a scan filter.
MAX_RANGES = 32
# Keys of equal length are grouped by this many leading digits to limit the number of groups.
LEADING_DIGITS = 4


def key_range_filter(batch_df: DataFrame, key: str = "crime_key") -> Column:
    """Build a range predicate that covers every key in the batch and skips the largest gaps."""
    key_str = col(key).cast("string")
    by_prefix = batch_df.groupBy(length(key_str), left(key_str, lit(LEADING_DIGITS)))
    bounds_df = by_prefix.agg(F.min(key).alias("low"), F.max(key).alias("high"))
    bounds = sorted(bounds_df.select("low", "high").collect())
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1].high - bounds[i].low
    )
    splits = sorted({0, *gap_indices[: MAX_RANGES - 1], len(bounds)})
    ranges = (
        (bounds[start].low, bounds[end - 1].high)
        for start, end in zip(splits, splits[1:])
    )
    return any_of(col(key).between(low, high) for low, high in ranges)
