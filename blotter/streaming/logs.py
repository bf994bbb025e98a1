"""Row-level stream handlers for staged downloads, the change log and latest report versions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from blotter.concurrency import map_concurrently
from blotter.functions.dates import year_month_key
from blotter.operators.changes import replace_rows
from blotter.operators.dedupe import latest_per_key
from blotter.operators.key_ranges import key_range_filter
from blotter.plans.maintenance import feed
from blotter.plans.warehouse import staging
from blotter.schemas import EXTRACT_SCHEMA, FACT_COLUMNS
from blotter.sources import downloads
from blotter.sources.csv_files import parse_records, uri_to_path
from blotter.sources.scratch import materialize
from blotter.sources.store import Draft, rebalanced

DOWNLOADED_REPORTS_TABLE = "staging.downloaded_reports"
QUARANTINED_RECORDS_TABLE = "quarantine.downloaded_records"
DOWNLOAD_LEDGER_TABLE = "audit.downloads"
CHANGE_LOG_TABLE = "feed.change_log"
QUARANTINED_UPDATES_TABLE = "quarantine.streamed_updates"
LATEST_REPORTS_TABLE = "feed.latest_reports"

LATEST_REPORT_COLUMNS = (*FACT_COLUMNS, "update_id", "changed_at", "withdrawn")


def append_new_updates(draft: Draft, log_table: str, updates: DataFrame) -> DataFrame:
    """Append the updates that pass ``filter_new_updates`` to ``log_table`` and return them."""
    return draft.append(log_table, filter_new_updates(draft, log_table, updates))


def filter_new_updates(draft: Draft, log_table: str, updates: DataFrame) -> DataFrame:
    """Return the deduplicated updates that are not yet in ``log_table``.

    Duplicates are identical, including their delivery date, so older log entries can be skipped.
    """
    if log_table not in draft:
        return updates.distinct()
    min_delivered_on = updates.agg(F.min("delivered_on")).scalar()
    recent_df = draft.read(log_table).filter(col("delivered_on") >= min_delivered_on)
    return updates.distinct().join(recent_df, "update_id", "left_anti")


def stage_downloads(draft: Draft, lines: DataFrame) -> None:
    """Stage whole CSV files, parsing each by its own header. An invalid header fails the batch."""
    files = (
        lines.select("file_uri")
        .distinct()
        .select(uri_to_path(col("file_uri")))
        .collect()
    )
    # Spark readers treat paths as glob patterns, so escape the special characters.
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for (path,) in files]
    layouts = downloads.read_layouts(lines.sparkSession, escaped_paths)
    downloads.require_loadable(layouts)
    _stage_records(draft, downloads.parse_downloads(lines, layouts))


def stage_extract_lines(draft: Draft, lines: DataFrame) -> None:
    """Stage CSV lines that contain exactly the twenty report columns, in schema order."""
    _stage_records(draft, parse_records(lines, EXTRACT_SCHEMA))


def _stage_records(draft: Draft, records_df: DataFrame) -> None:
    """Stage valid reports from new CSV files, quarantine the rest, and record per-file counts."""
    records_df = draft.not_in(DOWNLOAD_LEDGER_TABLE, records_df, "file_name")
    is_malformed = ~col("is_good")
    is_loaded = isnull("reason")
    reason = when(is_malformed, "bad_record").when(
        ~staging.is_valid(), staging.invalid_reason()
    )
    # Materialize so that parsing runs once. Only rejected records need their raw text.
    rejected_text = when(~is_loaded, col("line_text"))
    parsed_df = materialize(
        records_df.withColumn("reason", reason).withColumn("line_text", rejected_text)
    )
    report_date = when(
        is_loaded, staging.COLUMN_FORMATS["date_rptd"].convert(col("date_rptd"))
    )
    ledger_df = parsed_df.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(is_malformed).alias("bad_records"),
        count_if(~is_malformed & ~is_loaded).alias("invalid_reports"),
        count_if(is_loaded).alias("loaded_reports"),
        F.min(report_date).alias("first_date"),
        F.max(report_date).alias("last_date"),
    )
    valid_df = parsed_df.filter(is_loaded).select(
        "file_name", *staging.staged_columns()
    )
    rejected_df = parsed_df.filter(~is_loaded).select(
        "file_name", "reason", "line_text"
    )
    draft.append_all(
        {
            DOWNLOADED_REPORTS_TABLE: valid_df,
            QUARANTINED_RECORDS_TABLE: rejected_df,
            DOWNLOAD_LEDGER_TABLE: ledger_df,
        }
    )


def append_changes(draft: Draft, updates: DataFrame) -> None:
    """Append cleaned, deduplicated updates to the change log and quarantine invalid ones."""
    tables = {
        CHANGE_LOG_TABLE: feed.clean_updates(updates),
        QUARANTINED_UPDATES_TABLE: feed.unusable_updates(updates),
    }
    map_concurrently(
        draft.store.spark,
        lambda name: append_new_updates(draft, name, tables[name]),
        tables,
    )


def upsert_latest(draft: Draft, updates: DataFrame) -> None:
    """Upsert each report's latest update. Withdrawals remain as tombstones to block stale upserts.

    The table is partitioned by change month, so unaffected partitions are not rewritten.
    """
    latest_df = (
        latest_per_key(feed.clean_updates(updates), ["crime_key"], feed.UPDATE_ORDER)
        .withColumn("withdrawn", ~feed.is_upsert())
        .select(
            *LATEST_REPORT_COLUMNS, year_month_key("changed_at").alias("changed_month")
        )
    )
    if LATEST_REPORTS_TABLE not in draft:
        draft.write(
            LATEST_REPORTS_TABLE,
            rebalanced(latest_df, "changed_month"),
            "changed_month",
        )
        return
    latest_df = materialize(latest_df)
    order_key = struct(*feed.UPDATE_ORDER)
    in_range_df = draft.read(LATEST_REPORTS_TABLE).filter(key_range_filter(latest_df))
    stored_df = in_range_df.select(
        "crime_key",
        order_key.alias("stored_position"),
        col("changed_month").alias("stored_month"),
    )
    is_newer = isnull("stored_position") | (order_key > col("stored_position"))
    newer_df = materialize(
        latest_df.join(stored_df, "crime_key", "left").filter(is_newer)
    )
    superseded_df = newer_df.select(
        "crime_key", col("stored_month").alias("changed_month")
    ).dropna()
    replace_rows(
        draft, LATEST_REPORTS_TABLE, superseded_df, newer_df.select(latest_df.columns)
    )
