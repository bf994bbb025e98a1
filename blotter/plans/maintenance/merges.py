"""Merge a new download or the change feed into the fact table.

A merge first inserts missing dimension members so that no fact is orphaned. It then maps source
codes to warehouse keys, rewrites and validates only the affected months, and publishes a single
release. It is therefore idempotent and safe to restart after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from blotter.concurrency import run_concurrently
from blotter.operators.changes import diff_tables
from blotter.operators.dedupe import latest_per_key, filter_newer_records
from blotter.plans.maintenance import feed
from blotter.plans.maintenance.members import add_missing_members
from blotter.plans.warehouse import staging
from blotter.plans.warehouse.constraints import WarehouseStats
from blotter.plans.warehouse.dimensions import source_columns
from blotter.plans.warehouse.fact import clean_reports
from blotter.plans.warehouse.key_map import KeyMap
from blotter.plans.warehouse.rebuild import QUARANTINE_TABLE
from blotter.plans.warehouse.tables import LEDGER_NAMESPACE, replace_facts
from blotter.schemas import DIMENSIONS, FACT_COLUMNS, FACT_TABLE
from blotter.sources.scratch import materialize, self_contained_step
from blotter.sources.store import Release, Store

APPLIED_UPDATES_TABLE = f"{LEDGER_NAMESPACE}.applied_updates"
UNUSABLE_UPDATES_TABLE = "quarantine.updates"


def diff_downloads(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the reports that were added, removed or changed between two staged downloads."""
    report_date = coalesce("new.report_date", "old.report_date").alias("report_date")
    changes = diff_tables(old_df, new_df, "crime_key")
    return changes.select("crime_key", "difference", "changed_columns", report_date)


def merge_download(
    store: Store, raw: DataFrame, district_list: DataFrame | None = None
) -> Release:
    """Sync the fact table with the raw reports. Unchanged rows keep their load metadata."""
    draft = store.draft()
    with self_contained_step(store.spark):
        validated = staging.judge_extracts(raw)
        staged = staging.get_accepted_reports(validated)
        undated_reports = staged.withColumn("delivered_on", lit(None).cast("date"))
        run_concurrently(
            store.spark,
            lambda: add_missing_members(draft, undated_reports, district_list),
            lambda: draft.write(QUARANTINE_TABLE, staging.refused_rows(validated)),
        )
        target_df = draft.read(FACT_TABLE).select(*FACT_COLUMNS)
        source_df = KeyMap.of(draft).on_facts(clean_reports(staged))
        old_date = col("old.report_date").alias("report_date")
        changes = diff_tables(target_df, source_df, "crime_key").select(
            "crime_key", old_date, "new"
        )
        changes = materialize(changes)
        if not changes.isEmpty():
            # As in a full rebuild, the download supersedes all changes applied to the facts.
            draft.drop_namespace(LEDGER_NAMESPACE)
            upserts = changes.filter(isnotnull("new")).select("crime_key", "new.*")
            WarehouseStats.of(
                draft, replace_facts(draft, changes, upserts)
            ).require_sound()
    return draft.publish()


def merge_updates(store: Store, updates: DataFrame) -> Release:
    """Apply each report's latest valid update, unless a newer one was already applied.

    The ledger of applied updates keeps withdrawals as tombstones, so a late-arriving upsert cannot
    restore a withdrawn report.
    """
    draft = store.draft()

    def select_and_record_updates() -> DataFrame:
        latest = latest_per_key(
            feed.clean_updates(updates), ["crime_key"], feed.UPDATE_ORDER
        )
        if APPLIED_UPDATES_TABLE in draft:
            applied = draft.read(APPLIED_UPDATES_TABLE)
            latest = filter_newer_records(
                latest, applied, "crime_key", feed.UPDATE_ORDER
            )
        pending = materialize(latest)
        draft.append(
            APPLIED_UPDATES_TABLE, pending.select("crime_key", *feed.UPDATE_ORDER)
        )
        return pending

    def quarantine() -> None:
        invalid = draft.not_in(
            UNUSABLE_UPDATES_TABLE, feed.unusable_updates(updates), "update_id"
        )
        draft.append(UNUSABLE_UPDATES_TABLE, invalid)

    def extend_dimensions() -> None:
        add_missing_members(draft, upserted_reports(updates))

    with self_contained_step(store.spark):
        pending, *_ = run_concurrently(
            store.spark, select_and_record_updates, quarantine, extend_dimensions
        )
        if not pending.isEmpty():
            upserts = KeyMap.of(draft).on_facts(pending.filter(feed.is_upsert()))
            written = replace_facts(draft, pending.select("crime_key"), upserts)
            WarehouseStats.of(draft, written).require_sound()
    return draft.publish()


def upserted_reports(updates: DataFrame) -> DataFrame:
    """Return the staged codes and descriptions of each distinct valid upsert, superseded or not."""
    upserts = feed.stage_updates(updates.filter(feed.is_upsert()))
    return upserts.select(
        "update_id", "delivered_on", *source_columns(DIMENSIONS)
    ).distinct()
