"""Ordered window operations that stay parallel on skewed keys.

A plain window would sort all rows of a key in one task. These operators sort within a
``bucket`` (a column that is non-decreasing in the sort order, such as the hour), and then pass only
one or two boundary rows per bucket through the key-level window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of the ``carry`` columns.

    They are null on a key's first and last row respectively. ``order`` must be unique within a key.
    """
    payload = struct(*carry)
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order)
    bucketed = rows.withColumns(
        {
            "previous": lag(payload).over(bucket_window),
            "next": lead(payload).over(bucket_window),
        }
    )
    # Interior rows stay partitioned by bucket; boundary rows share one partition per key.
    interior_bucket = when(isnotnull("previous") & isnotnull("next"), struct(bucket))
    boundary_window = Window.partitionBy(*keys, interior_bucket).orderBy(*order)
    return bucketed.withColumns(
        {
            "previous": coalesce("previous", lag(payload).over(boundary_window)),
            "next": coalesce("next", lead(payload).over(boundary_window)),
        }
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key. ``order`` must be unique within a key."""
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed = rows.withColumns(
        {
            name: row_number().over(bucket_window),
            "bucket_rows": count("*").over(full_window),
        }
    )
    # Compute offsets over the first row of each bucket, then propagate them to the other rows.
    offset_window = Window.partitionBy(
        *keys, when(col(name) > 1, struct(bucket))
    ).orderBy(*order)
    return (
        bucketed.withColumn(
            "rows_before", F.sum("bucket_rows").over(offset_window) - col("bucket_rows")
        )
        .withColumn(name, first("rows_before").over(bucket_window) + col(name))
        .drop("bucket_rows", "rows_before")
    )


def with_session_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
) -> DataFrame:
    """Sessionize each key's intervals, starting a new session after a gap longer than ``max_gap``.

    Adds ``session_start``, the earliest start in the session. Pre-aggregate events to one interval
    per key and day, so that rows per key are bounded by the number of days rather than events.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (col(start_col) > max_prior_end + max_gap)
    return intervals.withColumn(
        "session_start", when(is_new_session, col(start_col))
    ).withColumn("session_start", F.max("session_start").over(window))
