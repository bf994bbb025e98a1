"""Incremental streaming aggregates. Each batch applies signed deltas to a small totals table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from blotter import rules
from blotter.functions.dates import epoch_hour, month_start, seconds_between, week_start
from blotter.operators.changes import add_to_totals
from blotter.operators.dedupe import latest_per_key
from blotter.operators.joins import lookup_salted, union_by_name
from blotter.operators.key_ranges import key_range_filter
from blotter.operators.ranking import rank_within
from blotter.operators.sequences import with_neighbours
from blotter.plans.maintenance import feed
from blotter.plans.reporting.measures import COUNTS
from blotter.plans.reporting.model import in_model_period
from blotter.plans.warehouse.fact import is_arrest, is_firearm
from blotter.plans.warehouse.tables import members_by_code
from blotter.sources.store import Draft, Release, Store
from blotter.streaming.logs import append_new_updates, filter_new_updates

MONTHLY_TOTALS_TABLE = "feed.monthly_totals"
AREA_ACTIVITY_TABLE = "feed.daily_area_activity"
LEADERBOARD_TABLE = "feed.district_leaderboard"
TRANSITIONS_TABLE = "feed.status_transitions"

# State tables used to distinguish duplicates and corrections from new records.
COUNTED_REPORTS_TABLE = "feed_state.counted_reports"
COUNTED_UPSERTS_TABLE = "feed_state.counted_upserts"
PERIOD_REPORTS_TABLE = "feed_state.period_reports"
PERIOD_TOTALS_TABLE = "feed_state.period_totals"
STATES_TABLE = "feed_state.report_states"

LATE_AFTER_DAYS = 7
PERIOD_WEEKS = 4
WITHDRAWN_STATE = 0


def initialize_monthly_totals(store: Store, facts_df: DataFrame) -> None:
    """Initialize the monthly totals from the facts and store each report's aggregation key."""
    draft = store.draft()
    states_df = facts_df.filter(in_model_period()).select(
        "crime_key",
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("update_id"),
        _aggregation_key(),
    )
    stored_df = draft.write(COUNTED_REPORTS_TABLE, _range_partition_by_key(states_df))
    _add_to_monthly_totals(draft, stored_df, {"counted_in": 1})
    draft.publish()


def update_monthly_totals(draft: Draft, updates: DataFrame) -> None:
    """Move each report with a newer update from its old aggregation group to its new one."""
    cleaned_df = feed.clean_updates(updates, ["report_date", "district", "status"])
    states = cleaned_df.select("crime_key", *feed.UPDATE_ORDER, _aggregation_key())
    stored_df = draft.read(COUNTED_REPORTS_TABLE)
    incoming_df = draft.append(COUNTED_REPORTS_TABLE, _get_latest_states(states))
    existing_df = stored_df.filter(key_range_filter(incoming_df)).withColumn(
        "was_known", lit(True)
    )

    order_key = struct(*feed.UPDATE_ORDER)
    changes_df = (
        union_by_name(
            [existing_df.join(incoming_df, "crime_key", "left_semi"), incoming_df]
        )
        .groupBy("crime_key")
        .agg(
            max_by("counted_in", when(col("was_known"), order_key)).alias("before"),
            max_by("counted_in", order_key).alias("after"),
        )
    )
    _add_to_monthly_totals(draft, changes_df, {"before": -1, "after": 1})
    draft.fold(COUNTED_REPORTS_TABLE, _get_latest_states)


def _get_latest_states(states: DataFrame) -> DataFrame:
    return _range_partition_by_key(
        latest_per_key(states, ["crime_key"], feed.UPDATE_ORDER)
    )


def _aggregation_key() -> Column:
    """Return a report's (month, district, status) struct, or null if it is withdrawn or too old."""
    key = struct(month_start("report_date").alias("month_start"), "district", "status")
    return when(in_model_period(), key).alias("counted_in")


def _add_to_monthly_totals(
    draft: Draft, reports_df: DataFrame, signs: Mapping[str, int]
) -> None:
    """Apply a signed delta per report for each ``_aggregation_key`` column named in ``signs``."""
    signed_keys = (
        col(name).withField("sign", lit(sign)) for name, sign in signs.items()
    )
    signed_df = reports_df.select(inline(array(*signed_keys))).dropna(subset="sign")
    delta_cols = (
        when(COUNTS[name].condition(), col("sign")).otherwise(0).alias(name)
        for name in ("crimes", "arrests", "juvenile_arrests")
    )
    group_cols = ["month_start", "district"]
    add_to_totals(
        draft,
        MONTHLY_TOTALS_TABLE,
        signed_df.select(*group_cols, *delta_cols),
        group_cols,
    )


def update_area_activity(draft: Draft, updates: DataFrame) -> None:
    """Count new upserts by change date and by the area their district belongs to."""
    upserts_df = feed.clean_updates(
        updates.filter(feed.is_upsert()), ["district", "status", "weapon"]
    )
    new_df = append_new_updates(draft, COUNTED_UPSERTS_TABLE, upserts_df)
    changed_on = to_date("changed_at")
    count_conditions = {
        "upserts": lit(True),
        "arrest_upserts": is_arrest(),
        "firearm_upserts": is_firearm(),
        "late_upserts": datediff("delivered_on", changed_on) > LATE_AFTER_DAYS,
    }
    # Safe to broadcast: district codes have four digits, so the dimension has at most 10,000 rows.
    areas_df = broadcast(members_by_code(draft, "district").select("district", "area"))
    deltas_df = new_df.join(areas_df, "district", "left").select(
        changed_on.alias("changed_on"),
        "area",
        *(
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    add_to_totals(draft, AREA_ACTIVITY_TABLE, deltas_df, ["changed_on", "area"])


def update_leaderboard(draft: Draft, updates: DataFrame, n: int = 5) -> None:
    """Count distinct reports per sliding window and district, then re-rank the districts."""
    upserts_df = feed.clean_updates(updates.filter(feed.is_upsert()), ["district"])
    monday = week_start("changed_at")
    period_starts = array(
        *(date_sub(monday, 7 * weeks) for weeks in range(PERIOD_WEEKS))
    )
    reports_df = (
        upserts_df.filter(col("district") != rules.UNKNOWN_CODE)
        .select(explode(period_starts).alias("period_start"), "district", "crime_key")
        .distinct()
    )
    if PERIOD_REPORTS_TABLE in draft:
        min_start = reports_df.agg(F.min("period_start")).scalar()
        stored_df = draft.read(PERIOD_REPORTS_TABLE).filter(
            col("period_start") >= min_start
        )
        reports_df = reports_df.join(stored_df, reports_df.columns, "left_anti")
    group_cols = ["period_start", "district"]
    deltas_df = draft.append(PERIOD_REPORTS_TABLE, reports_df).select(
        *group_cols, lit(1).alias("reports")
    )
    ranked_df = add_to_totals(
        draft, PERIOD_TOTALS_TABLE, deltas_df, group_cols
    ).withColumn("district_rank", rank_within("reports", ["period_start"], dense=True))
    draft.write(LEADERBOARD_TABLE, ranked_df.filter(col("district_rank") <= n))


def update_transitions(draft: Draft, updates: DataFrame) -> None:
    """Count status transitions per month.

    A late-arriving update can split an earlier transition. For every report in the batch, the
    transitions in its previous history are retracted and those in its updated history are added.
    """
    state = coalesce("status", lit(WITHDRAWN_STATE).cast("smallint")).alias("state")
    states = feed.clean_updates(updates, ["status"]).select(
        "crime_key", *feed.UPDATE_ORDER, "delivered_on", state
    )
    stored_df = draft.read(STATES_TABLE) if STATES_TABLE in draft else None
    new_df = draft.append(
        STATES_TABLE,
        _range_partition_by_key(filter_new_updates(draft, STATES_TABLE, states)),
    )
    history_df = new_df.withColumn("sign", lit(1))
    if stored_df is not None:
        in_range_df = stored_df.filter(key_range_filter(new_df))
        updated_keys_df = new_df.select("crime_key").distinct()
        prior_df = lookup_salted(
            in_range_df, updated_keys_df, ["crime_key"], ["update_id"]
        )
        history_df = union_by_name(
            [history_df, prior_df.withColumn("sign", explode(lit([-1, 1])))]
        )

    history_df = history_df.withColumn("hour", epoch_hour("changed_at"))
    lagged_df = with_neighbours(
        history_df,
        ["crime_key", "sign"],
        "hour",
        feed.UPDATE_ORDER,
        carry=["state", "changed_at"],
    )
    elapsed_seconds = seconds_between(col("previous.changed_at"), col("changed_at"))
    deltas_df = lagged_df.filter(col("state") != col("previous.state")).select(
        month_start("changed_at").alias("month_start"),
        col("previous.state").alias("from_status"),
        col("state").alias("to_status"),
        col("sign").alias("transitions"),
        (elapsed_seconds * col("sign")).alias("seconds"),
    )
    add_to_totals(
        draft, TRANSITIONS_TABLE, deltas_df, ["month_start", "from_status", "to_status"]
    )
    draft.fold(STATES_TABLE, _range_partition_by_key)


def read_transitions(release: Release) -> DataFrame:
    """Return the stored transitions with the mean hours since the previous update."""
    mean_hours = col("seconds").cast("double") / 3600 / col("transitions")
    return (
        release.read(TRANSITIONS_TABLE)
        .withColumn("mean_hours", mean_hours)
        .drop("seconds")
    )


def _range_partition_by_key(states: DataFrame) -> DataFrame:
    """Sort state rows so that each output file covers a narrow ``crime_key`` range."""
    return states.orderBy("crime_key")
