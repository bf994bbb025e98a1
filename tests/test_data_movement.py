"""Tests for the shuffle and write volume of load and maintenance jobs.

One column of each input is filled with synthetic random text. The payload is incompressible,
so every copy of the rows shows up in the byte counts.
"""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq

from blotter.plans.maintenance import jobs
from blotter.plans.warehouse.rebuild import QUARANTINE_TABLE
from blotter.plans.workspace import Workspace
from blotter.schemas import FACT_TABLE
from tests.support import assert_rows_equal, report, write_inputs

REPORTS, NOISE_BYTES = 1_000, 2_000
TOTAL_PAYLOAD_BYTES = REPORTS * NOISE_BYTES


def generate_large_reports(column: str) -> list[dict]:
    rng = Random(7)
    return [
        report(
            key, f"2021-0{key % 3 + 1}-01", **{column: rng.randbytes(NOISE_BYTES).hex()}
        )
        for key in range(REPORTS)
    ]


def test_rebuild_shuffles_and_writes_only_duplicate_or_invalid_raw_rows(
    spark, tmp_path, bytes_shuffled, bytes_written
):
    archive = generate_large_reports("status_desc")
    recent = [archive[1], report(2), report(None)]
    data_dir = write_inputs(tmp_path, reports_archive=archive, reports_recent=recent)
    release = Workspace(spark, data_dir).warehouse([FACT_TABLE]).current()
    assert bytes_shuffled() + bytes_written() < TOTAL_PAYLOAD_BYTES / 2
    assert release.read(FACT_TABLE).count() == REPORTS - 1
    assert release.read(QUARANTINE_TABLE).count() == 3


def test_rekey_avoids_shuffling_full_fact_rows_and_keeps_files_sorted_by_key(
    spark, tmp_path, store, bytes_shuffled
):
    edit = dict(
        edit_id=1, dim_name="crime", edit_kind="rekey", old_key="310", new_key="311"
    )
    extract = generate_large_reports("street_location")
    data_dir = write_inputs(tmp_path, reports_recent=extract, dimension_edits=[edit])
    Workspace(spark, data_dir, store.folder.path()).warehouse()
    bytes_shuffled()
    rekeyed_df = jobs.cascade_key_updates(spark, data_dir, store.folder.path())
    assert bytes_shuffled() < TOTAL_PAYLOAD_BYTES / 2
    assert_rows_equal(rekeyed_df.groupBy("main_crime").count(), [(311, REPORTS)])
    for path in rekeyed_df.inputFiles():
        keys = pq.read_table(path)["crime_key"].to_pylist()
        assert keys == sorted(keys)


def test_weekly_merge_shuffles_and_writes_only_raw_rows_needing_reconciliation(
    spark, tmp_path, bytes_shuffled, bytes_written
):
    extract = generate_large_reports("status_desc")
    archive, recent = extract[:500], extract[500:]
    refreshed = [
        *recent[2:],
        report(501, vict_age="31"),
        report(REPORTS),
        report(0),
        archive[1],
    ]
    data_dir = write_inputs(
        tmp_path,
        reports_archive=archive,
        reports_recent=recent,
        reports_refreshed=refreshed,
    )
    merged_df = jobs.merge_weekly_extract(spark, data_dir)
    assert bytes_shuffled() + bytes_written() < TOTAL_PAYLOAD_BYTES / 2
    unchanged = [(key, 1) for key in range(REPORTS) if key not in (0, 500, 501)]
    assert_rows_equal(
        merged_df.select("crime_key", "load_no"), [*unchanged, (501, 2), (REPORTS, 2)]
    )
