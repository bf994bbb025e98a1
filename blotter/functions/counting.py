"""Report counts over row-level and pre-aggregated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

# Number of reports that each row of a pre-aggregated table represents.
WEIGHT_COLUMN = "row_weight"


def count_reports(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts the reports in ``df``, optionally filtered by a condition."""
    if WEIGHT_COLUMN not in df.columns:
        return count("*") if condition is None else count_if(condition)
    weight = (
        col(WEIGHT_COLUMN) if condition is None else when(condition, col(WEIGHT_COLUMN))
    )
    return coalesce(F.sum(weight), lit(0))
