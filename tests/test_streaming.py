"""Tests that streaming results stay correct with out-of-order data, duplicates and crashes."""

from __future__ import annotations

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from blotter.sources import store as stores
from blotter.sources.store import Draft
from blotter.streaming import jobs, logs, runner, totals
from tests.support import (
    CSV_HEADER,
    make_arrow_input,
    assert_rows_equal,
    run_reference_sql,
    report,
    upsert,
    make_withdrawal,
)

FEED_JOBS = [
    jobs.stream_ingest_updates,
    jobs.stream_latest_reports,
    jobs.stream_monthly_totals,
    jobs.stream_daily_area_activity,
    jobs.stream_top_districts,
    jobs.stream_status_transitions,
    jobs.stream_address_bursts,
]


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def deliver(inbox, name: str, updates: list[dict]) -> None:
    pq.write_table(
        make_arrow_input("report_updates", updates), inbox / f"{name}.parquet"
    )


@pytest.mark.parametrize("job", FEED_JOBS)
def test_handles_overlapping_and_out_of_order_batches(
    spark, odd_city, store, inbox, job
):
    updates = pq.read_table(f"{odd_city}/report_updates.parquet")
    update_id = pc.field("update_id")
    for name, predicate in (("first", update_id >= 400), ("second", update_id < 600)):
        pq.write_table(updates.filter(predicate), inbox / f"{name}.parquet")
        result_df = job(spark, odd_city, store.folder.path(), str(inbox))
    assert_rows_equal(result_df, run_reference_sql(odd_city, job.__name__).fetchall())


@pytest.mark.parametrize("published", [False, True])
def test_writes_exactly_once_despite_crash_before_or_after_publish(
    spark, store, inbox, monkeypatch, published
):
    original_publish = Draft.publish

    def failing_publish(draft):
        if published:
            original_publish(draft)
        raise OSError("the cluster went away")

    def append_without_dedup(draft, batch_df):
        draft.append("feed.ids", batch_df.select("update_id"))

    def run_stream():
        runner.run_available_now(
            runner.read_updates(spark, str(inbox)), store, "ids", append_without_dedup
        )

    deliver(inbox, "first", [make_withdrawal(1, "2025-01-01", 0, 7)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", failing_publish)
        run_stream()
    deliver(inbox, "second", [make_withdrawal(2, "2025-01-02", 1, 7)])
    run_stream()
    assert_rows_equal(store.current().read("feed.ids"), [(1,), (2,)])


def test_running_stream_ignores_stale_upsert_after_withdrawal(spark, store, inbox):
    source_df = runner.read_updates(spark, str(inbox))
    query = runner.start(
        source_df, store, "latest", logs.upsert_latest, every="100 milliseconds"
    )
    updates = [
        make_withdrawal(1, "2025-01-05", 0, 7),
        upsert(2, "2025-01-04", 1, report(7)),
    ]
    try:
        for index, update in enumerate(updates):
            deliver(inbox, "_arriving", [update])
            (inbox / "_arriving.parquet").rename(inbox / f"{index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    latest_df = store.current().read(logs.LATEST_REPORTS_TABLE)
    assert_rows_equal(
        latest_df.select("crime_key", "update_id", "withdrawn"), [(7, 1, True)]
    )


def test_late_upsert_merges_adjacent_bursts(spark, tmp_path, store, inbox):
    def ingest_and_get_bursts(name: str, days: list[int]):
        deliver(
            inbox,
            name,
            [upsert(day, f"2025-01-{day:02d}", 3, report(day)) for day in days],
        )
        bursts_df = jobs.stream_address_bursts(
            spark, str(tmp_path), store.folder.path(), str(inbox)
        )
        return [
            (row.first_at.day, row.last_at.day, row.reports)
            for row in bursts_df.collect()
        ]

    assert jobs.stream_address_bursts(
        spark, "", store.folder.path(), str(inbox)
    ).isEmpty()
    assert_rows_equal(
        ingest_and_get_bursts("on_time", [1, 4, 10, 13, 17]), [(1, 4, 2), (10, 13, 2)]
    )
    assert_rows_equal(ingest_and_get_bursts("late", [7]), [(1, 13, 5)])


def test_csv_stream_stages_each_file_once_and_quarantines_rejected_records(
    spark, tmp_path, store, inbox
):
    valid, invalid = (
        ",".join(row.values()) for row in (report(1), report(2, vict_age="old"))
    )
    for name, lines in (("a.csv", [valid, "1,cut", ""]), ("b.csv", [valid, invalid])):
        (inbox / name).write_text("\n".join([CSV_HEADER, *lines]))
        ingest_log_df = jobs.stream_csv_extracts(
            spark, str(tmp_path), store.folder.path(), str(inbox)
        )

    counts_df = ingest_log_df.drop("first_date", "last_date")
    assert_rows_equal(counts_df, [("a.csv", 2, 1, 0, 1), ("b.csv", 2, 0, 1, 1)])
    release = store.current()
    staged_df = release.read(logs.DOWNLOADED_REPORTS_TABLE).select(
        "file_name", "crime_key"
    )
    assert_rows_equal(staged_df, [("a.csv", 1), ("b.csv", 1)])
    expected_rejects = [
        ("a.csv", "bad_record", "1,cut"),
        ("b.csv", "malformed", invalid),
    ]
    assert_rows_equal(release.read(logs.QUARANTINED_RECORDS_TABLE), expected_rejects)


def test_backfill_is_idempotent(spark, odd_city, store):
    first_run_df = jobs.stream_csv_extracts(spark, odd_city, store.folder.path())
    assert_rows_equal(
        jobs.stream_csv_extracts(spark, odd_city, store.folder.path()), first_run_df
    )


def initialize_totals(spark, store, num_reports: int) -> None:
    facts_df = spark.range(num_reports).select(
        col("id").alias("crime_key"),
        lit(date(2021, 3, 7)).alias("report_date"),
        lit(108).cast("smallint").alias("district"),
        lit(5).cast("smallint").alias("status"),
    )
    totals.initialize_monthly_totals(store, facts_df)


def test_small_batch_avoids_full_scan_of_large_state(
    uncoalesced, store, inbox, rows_read
):
    initialize_totals(uncoalesced, store, 400_000)
    arrests = [report(key, status_cd="AA") for key in (5, 399_000, 399_999)]
    deliver(
        inbox,
        "week",
        [upsert(i, "2025-01-01", 0, row) for i, row in enumerate(arrests)],
    )
    rows_read()
    counts_df = jobs.stream_monthly_totals(
        uncoalesced, "", store.folder.path(), str(inbox)
    )
    assert rows_read() < 400_000 / 3
    assert_rows_equal(counts_df, [(date(2021, 3, 1), 108, 400_000, 3, 0)])


def test_backlog_is_processed_in_bounded_batches_with_state_compaction(
    spark, store, inbox, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 2)
    initialize_totals(spark, store, 50_000)
    (base_folder,) = store.current().tables[totals.COUNTED_REPORTS_TABLE].folders
    for week, status in enumerate(("AA", "IC", "JA")):
        deliver(
            inbox,
            status,
            [upsert(week, "2025-01-01", week, report(7, status_cd=status))],
        )
    counts_df = jobs.stream_monthly_totals(
        spark, "", store.folder.path(), str(inbox), batch_mb=1e-6
    )

    release = store.current()
    assert_rows_equal(counts_df, [(date(2021, 3, 1), 108, 50_000, 1, 1)])
    assert release.marks["stream:monthly_totals"] == 2
    assert base_folder in release.tables[totals.COUNTED_REPORTS_TABLE].folders
    assert release.read(totals.COUNTED_REPORTS_TABLE).count() == 50_001
