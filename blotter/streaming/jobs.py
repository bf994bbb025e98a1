"""Streaming job entry points.

With an ``inbox``, a job processes the files that have arrived since its last run, then stops.
Without one, it backfills its tables from the archived feed in the input directory. To run a stream
continuously, pass the same handler to ``runner.start`` with a trigger interval. A backlog is
processed in micro-batches of ``batch_mb`` megabytes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.workspace import Workspace
from blotter.schemas import DIMENSIONS
from blotter.sources import csv_files
from blotter.sources.store import Release
from blotter.streaming import bursts, logs, runner, totals
from blotter.streaming.backfill import DOWNLOADS, UPDATES, backfill
from blotter.streaming.runner import BATCH_MB


def stream_csv_extracts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: str | None = None,
    batch_mb: float = BATCH_MB,
) -> DataFrame:
    """Load CSV downloads into staging as they arrive, processing each file exactly once.

    Returns the audit ledger: one row per file with its malformed, invalid and loaded record counts.
    Reports are not deduplicated here. Inbox files are parsed by header name. A file with a missing
    column fails the stream, which can resume once the file is fixed.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    store = workspace.store
    if inbox:
        lines_df = csv_files.read_whole_files(
            runner.create_bounded_reader(spark, batch_mb), inbox
        )
        runner.run_available_now(lines_df, store, "downloads", logs.stage_downloads)
    else:
        archive_df = workspace.input("extract_lines")
        archive_mb = workspace.input_mb("extract_lines")
        backfill(
            archive_df, DOWNLOADS, store, logs.stage_extract_lines, archive_mb, batch_mb
        )
    return store.current().read(logs.DOWNLOAD_LEDGER_TABLE)


def stream_ingest_updates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: str | None = None,
    batch_mb: float = BATCH_MB,
) -> DataFrame:
    """Ingest the raw change feed into a cleaned, deduplicated change log.

    Returns the log, including superseded updates. Invalid updates are quarantined.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    release = _run_update_stream(
        workspace, inbox, batch_mb, "change_log", logs.append_changes
    )
    return release.read(logs.CHANGE_LOG_TABLE)


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: str | None = None,
    batch_mb: float = BATCH_MB,
) -> DataFrame:
    """Maintain the latest version of every report in the change feed.

    Returns one row per report. Withdrawn reports are kept as tombstones with null values.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    release = _run_update_stream(
        workspace, inbox, batch_mb, "latest_reports", logs.upsert_latest
    )
    return release.read(logs.LATEST_REPORTS_TABLE).select(*logs.LATEST_REPORT_COLUMNS)


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: str | None = None,
    batch_mb: float = BATCH_MB,
) -> DataFrame:
    """Incrementally update each district's monthly counts between rebuilds.

    Counts are initialized from the extracts. A correction moves a report to its new month and
    district, and a withdrawal removes it.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    if totals.MONTHLY_TOTALS_TABLE not in workspace.store.current():
        facts_df = workspace.extract_facts(
            "crime_key", "report_date", "district", "status"
        )
        totals.initialize_monthly_totals(workspace.store, facts_df)
    release = _run_update_stream(
        workspace, inbox, batch_mb, "monthly_totals", totals.update_monthly_totals
    )
    return release.read(totals.MONTHLY_TOTALS_TABLE)


def stream_daily_area_activity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: str | None = None,
    batch_mb: float = BATCH_MB,
) -> DataFrame:
    """Monitor the feed by counting total and late-arriving upserts per area and day.

    Areas are looked up in the stored district dimension; unmatched districts get a null area.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    workspace.warehouse([DIMENSIONS["district"].table])
    release = _run_update_stream(
        workspace, inbox, batch_mb, "area_activity", totals.update_area_activity
    )
    return release.read(totals.AREA_ACTIVITY_TABLE)


def stream_top_districts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: str | None = None,
    batch_mb: float = BATCH_MB,
    n: int = 5,
) -> DataFrame:
    """Rank districts by the number of reports filed or changed in a four-week sliding window.

    A window starts every Monday. Returns the top ``n`` ranks per window, including ties.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    handler = partial(totals.update_leaderboard, n=n)
    return _run_update_stream(workspace, inbox, batch_mb, "leaderboard", handler).read(
        totals.LEADERBOARD_TABLE
    )


def stream_status_transitions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: str | None = None,
    batch_mb: float = BATCH_MB,
) -> DataFrame:
    """Count case status transitions and measure how long they take.

    Returns one row per month and status pair. Status 0 means withdrawn.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    release = _run_update_stream(
        workspace, inbox, batch_mb, "transitions", totals.update_transitions
    )
    return totals.read_transitions(release)


def stream_address_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: str | None = None,
    batch_mb: float = BATCH_MB,
) -> DataFrame:
    """Detect addresses where multiple reports are filed or changed with gaps of at most 72 hours.

    Returns one row per burst. A late-arriving update can merge two bursts.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return bursts.read_bursts(
        _run_update_stream(workspace, inbox, batch_mb, "bursts", bursts.update_bursts)
    )


def _run_update_stream(
    workspace: Workspace,
    inbox: str | None,
    batch_mb: float,
    stream_name: str,
    handler: runner.BatchHandler,
) -> Release:
    store = workspace.store
    if inbox:
        runner.run_available_now(
            runner.read_updates(workspace.spark, inbox, batch_mb),
            store,
            stream_name,
            handler,
        )
    else:
        archive_df = workspace.input("report_updates")
        archive_mb = workspace.input_mb("report_updates")
        backfill(archive_df, UPDATES, store, handler, archive_mb, batch_mb)
    return store.current()
