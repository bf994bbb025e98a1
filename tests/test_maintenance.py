"""Maintenance jobs on an existing warehouse: idempotency, batching and persisted state."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from blotter.plans.maintenance import cascades, jobs, merges
from blotter.plans.reporting.model import ReportModel
from blotter.plans.warehouse.constraints import find_violations
from blotter.plans.warehouse.jobs import rebuild_warehouse
from blotter.plans.warehouse.rebuild import Rebuild
from blotter.plans.workspace import Workspace
from blotter.schemas import FACT_COLUMNS, FACT_TABLE, WAREHOUSE_TABLES
from blotter.sources.inputs import read_input
from blotter.sources.store import Draft, Store
from tests.support import assert_rows_equal, run_reference_sql


@pytest.fixture(scope="module")
def loaded_once(spark, odd_city, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("warehouse")
    Workspace(spark, odd_city, str(store_dir)).warehouse()
    return store_dir


@pytest.fixture
def warehouse(spark, loaded_once, tmp_path) -> Store:
    return Store(spark, str(shutil.copytree(loaded_once, tmp_path / "warehouse")))


@pytest.mark.parametrize(
    "job",
    [
        jobs.insert_with_defaults,
        jobs.cascade_key_updates,
        jobs.cascade_member_deletes,
        jobs.merge_weekly_extract,
        jobs.merge_report_updates,
        jobs.upsert_dimension_members,
    ],
)
def test_job_preserves_constraints_and_is_idempotent(spark, odd_city, warehouse, job):
    result = job(spark, odd_city, warehouse.folder.path())
    assert_rows_equal(result, run_reference_sql(odd_city, job.__name__).fetchall())
    first_release = warehouse.current()
    assert_rows_equal(find_violations(first_release), [])

    job(spark, odd_city, warehouse.folder.path())
    for table in WAREHOUSE_TABLES:
        assert_rows_equal(warehouse.current().read(table), first_release.read(table))


def test_rekeying_preserves_descriptions_and_records_rejected_requests(
    spark, odd_city, warehouse
):
    columns = [
        "crime_key",
        "area",
        "crime_description",
        "sex_description",
        "weapon_description",
    ]
    before = ReportModel.from_warehouse(warehouse.current()).star(columns)
    jobs.cascade_key_updates(spark, odd_city, warehouse.folder.path())

    assert_rows_equal(
        ReportModel.from_warehouse(warehouse.current()).star(columns), before
    )
    outcomes = {
        row.outcome for row in warehouse.current().read(cascades.REKEYS_TABLE).collect()
    }
    assert outcomes == {"applied", "malformed_key", "not_found", "key_taken"}


def test_failed_merge_commits_nothing_and_unchanged_rows_keep_load_time(
    spark, odd_city, warehouse, monkeypatch
):
    def fail_publish(draft):
        raise OSError("the cluster went away")

    initial_release = warehouse.current()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "publish", fail_publish)
        jobs.merge_weekly_extract(spark, odd_city, warehouse.folder.path())
    assert warehouse.current().tables == initial_release.tables

    merged = jobs.merge_weekly_extract(spark, odd_city, warehouse.folder.path())
    assert_rows_equal(
        merged, run_reference_sql(odd_city, "merge_weekly_extract").fetchall()
    )
    facts = warehouse.current().read(FACT_TABLE)
    (_, first_loaded_at), (_, second_loaded_at) = sorted(
        facts.select("load_no", "loaded_at").distinct().collect()
    )
    assert (
        initial_release.read(FACT_TABLE).first().loaded_at
        == first_loaded_at
        < second_loaded_at
    )


def test_merge_result_is_independent_of_batching(spark, odd_city, warehouse):
    updates = read_input(spark, odd_city, "report_updates")
    month = F.month("changed_at")
    for batch_filter in (month >= 3, month <= 3):
        release = merges.merge_updates(warehouse, updates.filter(batch_filter))

    facts = release.read(FACT_TABLE).select(*FACT_COLUMNS, "update_id")
    assert_rows_equal(
        facts, run_reference_sql(odd_city, "merge_report_updates").fetchall()
    )
    valid_count = len(run_reference_sql(odd_city, "usable_updates"))
    rejected_count = release.read(merges.UNUSABLE_UPDATES_TABLE).count()
    assert valid_count + rejected_count == updates.distinct().count()


def test_merge_succeeds_on_rebuild_resumed_after_fact_write(spark, odd_city, store):
    workspace = Workspace(spark, odd_city)
    Rebuild(store, workspace.raw_reports(), workspace.district_list(), "run").write(
        [FACT_TABLE]
    )
    rebuild_warehouse(spark, odd_city, store.folder.path(), "run")

    merged = jobs.merge_weekly_extract(spark, odd_city, store.folder.path())
    assert_rows_equal(
        merged, run_reference_sql(odd_city, "merge_weekly_extract").fetchall()
    )


def test_rebuild_reverts_merges_and_allows_reapplying_them(spark, odd_city, warehouse):
    store_dir = warehouse.folder.path()
    merged = jobs.merge_report_updates(spark, odd_city, store_dir)
    summary = rebuild_warehouse(spark, odd_city, store_dir)
    assert_rows_equal(
        summary, run_reference_sql(odd_city, "rebuild_warehouse").fetchall()
    )
    assert_rows_equal(jobs.merge_report_updates(spark, odd_city, store_dir), merged)
