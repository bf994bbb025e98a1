"""Year-over-year period comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, when

from blotter.functions.dates import days_looking_back_to


def with_prior_year(
    df: DataFrame, period: str, measure: str, end_date: Column
) -> DataFrame:
    """Add ``prior_<measure>`` to per-period counts, treating all other columns as grouping keys.

    ``period`` holds the first day of a year, quarter, month or day. Each row is copied to the
    matching period of the next year. Unlike ``lag``, this handles missing periods and keeps groups
    that exist only in the prior year. Periods after ``end_date`` are excluded.
    """
    group_cols = [name for name in df.columns if name not in (period, measure)]
    target_periods = concat(array(period), days_looking_back_to(col(period)))
    is_current_period = col("shown_in") == col(period)
    return (
        df.withColumn("shown_in", explode(target_periods))
        .filter(col("shown_in") <= end_date)
        .groupBy("shown_in", *group_cols)
        .agg(
            F.sum(when(is_current_period, col(measure))).alias(measure),
            F.sum(when(~is_current_period, col(measure))).alias(f"prior_{measure}"),
        )
        .withColumnRenamed("shown_in", period)
    )
