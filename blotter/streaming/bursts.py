"""Sessionize upserts into bursts: runs of closely spaced upserts at the same address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    make_dt_interval,
    to_date,
)

from blotter.functions.dates import year_month_key
from blotter.operators.changes import replace_rows
from blotter.operators.joins import join_salted, collect_salts, union_by_name, with_salt
from blotter.operators.sequences import with_session_start
from blotter.plans.analysis.addresses import ADDRESS_KEY
from blotter.plans.maintenance import feed
from blotter.sources.scratch import materialize
from blotter.sources.store import Draft, Release, rebalanced
from blotter.streaming.logs import append_new_updates

BURSTS_TABLE = "feed.address_bursts"
ADDRESS_UPSERTS_TABLE = "feed_state.address_upserts"

# Maximum gap within a burst. Must be at least one day, because upserts are pre-aggregated by day.
MAX_GAP_DAYS = 3


def find_bursts(upserts_df: DataFrame, starts_df: DataFrame | None = None) -> DataFrame:
    """Return all bursts in the deduplicated upserts, including single-report bursts.

    ``starts_df`` restricts the result to its addresses, each from its ``since`` timestamp, which
    must be the start of a burst. To avoid skew, it is joined to the daily aggregates rather than
    the upserts, which are only joined to those aggregates on a salted key.
    """
    salted_df = with_salt(
        upserts_df.withColumn("day", to_date("changed_at")), "update_id"
    )
    daily_df = salted_df.groupBy(*ADDRESS_KEY, "day").agg(
        F.min("changed_at").alias("day_first"),
        F.max("changed_at").alias("day_last"),
        collect_salts(),
    )
    if starts_df is not None:
        daily_df = daily_df.join(starts_df, list(ADDRESS_KEY)).filter(
            col("day_first") >= col("since")
        )
    sessions_df = with_session_start(
        daily_df, ADDRESS_KEY, "day_first", "day_last", _max_gap_interval()
    )
    return (
        join_salted(salted_df, sessions_df, [*ADDRESS_KEY, "day"])
        .groupBy(*ADDRESS_KEY, col("session_start").alias("first_at"))
        .agg(
            F.max("changed_at").alias("last_at"),
            count("*").alias("upserts"),
            count_distinct("crime_key").alias("reports"),
        )
        .withColumn("last_month", year_month_key("last_at"))
    )


def update_bursts(draft: Draft, updates: DataFrame) -> None:
    """Recompute each updated address from the earliest stored burst a new upsert can affect."""
    upserts_df = feed.clean_updates(updates.filter(feed.is_upsert()), ADDRESS_KEY)
    new_df = append_new_updates(
        draft, ADDRESS_UPSERTS_TABLE, upserts_df.dropna(subset="rounded_street")
    )
    if BURSTS_TABLE not in draft:
        draft.write(
            BURSTS_TABLE, rebalanced(find_bursts(new_df), "last_month"), "last_month"
        )
        return

    key_cols = list(ADDRESS_KEY)
    earliest_df = new_df.groupBy(key_cols).agg(F.min("changed_at").alias("since"))
    min_month = year_month_key(
        new_df.agg(F.min("changed_at")).scalar() - _max_gap_interval()
    )
    # An address has at most one burst every few days, so this join key cannot be skewed.
    stored_df = draft.read(BURSTS_TABLE).filter(col("last_month") >= min_month)
    candidates_df = stored_df.join(earliest_df, key_cols)
    affected_df = candidates_df.filter(
        col("last_at") + _max_gap_interval() >= col("since")
    )
    affected_df = materialize(affected_df.select(*key_cols, "first_at", "last_month"))
    starts_df = union_by_name(
        [earliest_df, affected_df.select(*key_cols, col("first_at").alias("since"))]
    )
    starts_df = materialize(
        starts_df.groupBy(key_cols).agg(F.min("since").alias("since"))
    )

    min_start = starts_df.agg(F.min("since")).scalar()
    recent_df = draft.read(ADDRESS_UPSERTS_TABLE).filter(col("changed_at") >= min_start)
    replace_rows(
        draft, BURSTS_TABLE, affected_df, materialize(find_bursts(recent_df, starts_df))
    )


def read_bursts(release: Release, min_reports: int = 2) -> DataFrame:
    """Return the stored bursts with at least ``min_reports`` distinct reports."""
    return (
        release.read(BURSTS_TABLE)
        .filter(col("reports") >= min_reports)
        .drop("last_month")
    )


def _max_gap_interval() -> Column:
    return make_dt_interval(lit(MAX_GAP_DAYS))
