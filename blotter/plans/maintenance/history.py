"""Derive version history, restatements and time to arrest from the change feed.

Each function takes the facts loaded from the extracts and the subsequent cleaned updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.dates import epoch_hour, month_start
from blotter.operators.joins import union_by_name
from blotter.operators.quantiles import cumulative_histogram, percentile
from blotter.operators.sequences import with_neighbours, with_row_number
from blotter.plans.maintenance.feed import UPDATE_ORDER
from blotter.plans.warehouse.fact import is_arrest
from blotter.sources.scratch import materialize

TRACKED_COLUMNS = ("status", "main_crime")


def build_status_history(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each report's status and crime code.

    A withdrawal creates a version with null values. Reports without updates skip the sort.
    """
    facts = materialize(facts.select("crime_key", *TRACKED_COLUMNS))
    updates = materialize(
        updates.select("crime_key", *UPDATE_ORDER, *TRACKED_COLUMNS).distinct()
    )
    updated_keys = updates.select("crime_key").distinct()
    # Facts have a null changed_at, so they sort before their updates.
    states = union_by_name(
        [updates, facts.join(updated_keys, "crime_key", "left_semi")]
    )
    window_args = {"keys": ["crime_key"], "bucket": "hour", "order": UPDATE_ORDER}

    states = states.withColumn("hour", epoch_hour("changed_at"))
    transitions = with_neighbours(states, **window_args, carry=TRACKED_COLUMNS).filter(
        ~col("previous").eqNullSafe(struct(*TRACKED_COLUMNS))
    )
    numbered = with_row_number(transitions, **window_args, name="version_no")
    versions = with_neighbours(numbered, **window_args, carry=["changed_at"]).select(
        "crime_key",
        col("version_no").cast("int"),
        *TRACKED_COLUMNS,
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
    )
    unchanged = facts.join(updated_keys, "crime_key", "left_anti").withColumn(
        "version_no", lit(1)
    )
    return union_by_name([versions, unchanged]).withColumn(
        "is_current", isnull("valid_to")
    )


def compute_restatements(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the new values and deltas of the monthly counts changed by each delivery.

    Counts are computed incrementally. A delivery with a newer state for a report retracts the
    previous state, and running sums of the deltas give the counts.
    """
    state = struct(
        *UPDATE_ORDER,
        month_start("report_date").alias("month"),
        is_arrest().alias("arrested"),
    )
    delivery_window = Window.partitionBy("crime_key").orderBy("delivered_on")
    preceding_window = delivery_window.rowsBetween(Window.unboundedPreceding, -1)
    # Facts from the extracts act as a delivery with a null date, which sorts first.
    latest_states = (
        union_by_name([updates, facts])
        .groupBy("crime_key", "delivered_on")
        .agg(F.max(state).alias("state"))
        .withColumn("before", F.max("state").over(preceding_window))
        .filter(isnull("before") | (col("state") > col("before")))
    )

    def delta(state_col: str, sign: int) -> Column:
        return struct(
            f"{state_col}.month", f"{state_col}.arrested", lit(sign).alias("sign")
        )

    running_window = Window.partitionBy("month_start").orderBy("delivered_on")
    return (
        latest_states.select(
            "delivered_on", inline(array(delta("state", 1), delta("before", -1)))
        )
        .filter(isnotnull("month"))
        .groupBy("delivered_on", col("month").alias("month_start"))
        .agg(
            F.sum("sign").alias("crimes_delta"),
            F.sum(when(col("arrested"), col("sign")).otherwise(0)).alias(
                "arrests_delta"
            ),
        )
        .filter((col("crimes_delta") != 0) | (col("arrests_delta") != 0))
        .select(
            "delivered_on",
            "month_start",
            F.sum("crimes_delta").over(running_window).alias("crimes"),
            F.sum("arrests_delta").over(running_window).alias("arrests"),
            "crimes_delta",
            "arrests_delta",
        )
        .filter(isnotnull("delivered_on"))
    )


def compute_days_to_arrest(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute days-to-arrest statistics per crime code for reports first seen in the feed."""
    latest_state = max_by(
        struct("report_date", *TRACKED_COLUMNS), struct(*UPDATE_ORDER)
    )
    first_arrest = F.min(when(is_arrest(), to_date("changed_at")))
    days_to_arrest = greatest(datediff("first_arrest", "report_date"), lit(0))
    new_reports = (
        updates.groupBy("crime_key")
        .agg(latest_state.alias("final"), first_arrest.alias("first_arrest"))
        .select("crime_key", "final.*", "first_arrest")
        .filter(isnotnull("main_crime"))
        .join(facts, "crime_key", "left_anti")
        .withColumn("wait", when(is_arrest(), days_to_arrest))
    )
    arrest_count = F.max("valued")
    return (
        cumulative_histogram(new_reports, ["main_crime"], "wait")
        .groupBy("main_crime")
        .agg(
            F.sum("rows").alias("reports"),
            zeroifnull(arrest_count).alias("arrested"),
            percentile("wait", 50).alias("median_days"),
            percentile("wait", 90).alias("p90_days"),
            try_divide(F.sum(col("wait") * col("rows")), arrest_count).alias(
                "mean_days"
            ),
        )
    )
