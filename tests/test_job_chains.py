"""Sequences of jobs run against a single store, checked against hand-computed results."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.errors import IntegrityError
from blotter.plans.analysis.jobs import district_density
from blotter.plans.maintenance import jobs
from blotter.plans.reporting.jobs import (
    ad_hoc_measure_query,
    kpi_cards,
    refresh_report_model,
)
from blotter.plans.warehouse import rebuild, staging
from blotter.plans.warehouse.constraints import find_violations
from blotter.plans.warehouse.tables import facts_with_descriptions
from blotter.plans.workspace import Workspace
from blotter.schemas import FACT_TABLE
from blotter.streaming.jobs import stream_daily_area_activity
from tests.support import (
    make_arrow_input,
    assert_rows_equal,
    run_reference_sql,
    make_dimension_edits,
    listed,
    report,
    upsert,
    write_inputs,
)

HOMICIDE = {"crm_cd": "110", "crm_cd_desc": "HOMICIDE"}
KEY_SWAP_REQUESTS = (
    ("crime", "310", "9000"),
    ("crime", "110", "310"),
    ("crime", "9000", "110"),
)


def feed(*reports: dict) -> list[dict]:
    return [upsert(index, "2025-01-01", 0, row) for index, row in enumerate(reports)]


def replace_input(data_dir: str, name: str, rows: list[dict]) -> None:
    pq.write_table(make_arrow_input(name, rows), f"{data_dir}/{name}.parquet")


def test_swapped_keys_keep_descriptions_across_merges_and_later_swaps(
    spark, tmp_path, store
):
    extract = [report(1), report(2, **HOMICIDE)]
    data_dir = write_inputs(
        tmp_path,
        reports_recent=extract,
        reports_refreshed=extract,
        report_updates=feed(report(3)),
        dimension_edits=make_dimension_edits("rekey", *KEY_SWAP_REQUESTS),
    )

    def run_and_collect_facts(job) -> list[tuple]:
        results.append(job(spark, data_dir, store.folder.path()))
        facts = facts_with_descriptions(store.current(), ["crime"])
        return sorted(
            map(tuple, facts.select("crime_key", "main_crime", "crime_name").collect())
        )

    results = []
    swapped = [(1, 110, "Burglary"), (2, 310, "Homicide")]
    assert run_and_collect_facts(jobs.cascade_key_updates) == swapped
    assert run_and_collect_facts(jobs.merge_report_updates) == [
        *swapped,
        (3, 110, "Burglary"),
    ]
    assert run_and_collect_facts(jobs.merge_weekly_extract) == swapped
    assert_rows_equal(results[-1].select("load_no"), [(1,), (1,)])

    fact_files = store.current().tables[FACT_TABLE]
    assert run_and_collect_facts(jobs.cascade_key_updates) == swapped
    assert store.current().tables[FACT_TABLE] == fact_files
    assert_rows_equal(results[-1].select("changed"), [(True,), (True,)])

    replace_input(
        data_dir,
        "dimension_edits",
        make_dimension_edits("rekey", *KEY_SWAP_REQUESTS, *KEY_SWAP_REQUESTS),
    )
    assert run_and_collect_facts(jobs.cascade_key_updates) == [
        (1, 310, "Burglary"),
        (2, 110, "Homicide"),
    ]
    assert_rows_equal(results[-1].select("changed"), [(False,), (False,)])


def test_new_codes_avoid_key_collisions_and_rekeying_preserves_measures(
    spark, tmp_path, store
):
    weapon_fields = {"weapon_used_cd": "101", "weapon_desc": "GUN"}
    new_report = report(
        2, vict_descent="B", status_cd="AO", rpt_dist_no="177", **HOMICIDE
    )
    chained_rekeys = [
        ("crime", "310", "7"),
        ("crime", "0007", "110"),
        ("crime", "310", "8"),
    ]
    other_rekeys = [
        ("ethnicity", "W", "B"),
        ("status", "1", "3"),
        ("weapon", "101", "900"),
    ]
    data_dir = write_inputs(
        tmp_path,
        reports_archive=[report(1, status_cd="AA", **weapon_fields)],
        reports_refreshed=[new_report],
        report_updates=feed(
            report(3, rpt_dist_no="150", weapon_used_cd="900", weapon_desc="ROPE")
        ),
        reporting_districts=[listed(108)],
        dimension_edits=make_dimension_edits(
            "rekey", *chained_rekeys, *other_rekeys, ("district", "108", "150")
        ),
    )
    store_dir = store.folder.path()
    expected = [
        (1, 150, 110, 900, 3, "Hill", "Burglary", "White", "Gun", "Arrest"),
        (2, 177, 10110, 0, 10003, "Hill", "Homicide", "Black", "Unknown", "No Arrest"),
        (3, 10150, 110, 10900, 5, "Hill", "Burglary", "White", "Rope", "Investigation"),
    ]
    for _ in range(2):
        model = jobs.maintain_warehouse(spark, data_dir, store_dir)
        constant_columns = (
            "report_date",
            "location_type",
            "crime_cluster",
            "sex_description",
        )
        assert_rows_equal(
            model.drop(*constant_columns, "loc_type_description"), expected
        )
    assert_rows_equal(find_violations(store.current()), [])

    group_by = ["arrest", "weapon_type", "ethnicity_group"]
    assert_rows_equal(
        ad_hoc_measure_query(
            spark, data_dir, store_dir, ["crimes", "arrests"], group_by, grain=None
        ),
        [
            ("Arrest", "Firearm", "White", 1, 1),
            ("No Arrest", "No Firearm", "Black", 1, None),
            ("No Arrest", "No Firearm", "White", 1, None),
        ],
    )


def test_deleted_member_is_recreated_without_reusing_its_old_key(
    spark, tmp_path, store
):
    requests = make_dimension_edits(
        "rekey", ("crime", "310", "7")
    ) + make_dimension_edits("delete", ("crime", "7"), first_id=2)
    data_dir = write_inputs(
        tmp_path,
        reports_recent=[report(1), report(2, **HOMICIDE)],
        report_updates=feed(report(3)),
        dimension_edits=requests,
    )
    jobs.cascade_key_updates(spark, data_dir, store.folder.path())
    jobs.cascade_member_deletes(spark, data_dir, store.folder.path())
    replace_input(
        data_dir,
        "dimension_edits",
        make_dimension_edits("rekey", ("crime", "110", "7"), first_id=3),
    )
    jobs.cascade_key_updates(spark, data_dir, store.folder.path())
    jobs.merge_report_updates(spark, data_dir, store.folder.path())

    facts = facts_with_descriptions(store.current(), ["crime"])
    expected = [(2, 7, "Homicide"), (3, 310, "Burglary")]
    assert_rows_equal(facts.select("crime_key", "main_crime", "crime_name"), expected)


def test_stream_and_stale_model_resolve_swapped_district_keys(spark, tmp_path, store):
    swap = (
        ("district", "108", "9"),
        ("district", "205", "108"),
        ("district", "9", "205"),
    )
    data_dir = write_inputs(
        tmp_path,
        reports_recent=[
            report(1),
            report(2, area="2", area_name="Dale", rpt_dist_no="205"),
        ],
        report_updates=feed(report(3)),
        reporting_districts=[listed(108), listed(205, 2)],
        dimension_edits=make_dimension_edits("rekey", *swap),
    )
    job_args = (spark, data_dir, store.folder.path())
    refresh_report_model(*job_args)
    densities = district_density(*job_args).collect()
    jobs.cascade_key_updates(*job_args)

    assert_rows_equal(district_density(*job_args), densities)
    assert_rows_equal(stream_daily_area_activity(*job_args).select("area"), [("Hill",)])


def test_reporting_drops_no_rows_after_merge_into_empty_store(spark, tmp_path, store):
    data_dir = write_inputs(
        tmp_path,
        reports_recent=[report(1), report(None)],
        report_updates=feed(report(2, rpt_dist_no="277", vict_descent="Q", **HOMICIDE)),
    )
    jobs.merge_report_updates(spark, data_dir, store.folder.path())
    assert store.current().read(rebuild.QUARANTINE_TABLE).count() == 1
    assert refresh_report_model(spark, data_dir, store.folder.path()).count() == 2
    assert (
        max(
            row.crimes
            for row in kpi_cards(spark, data_dir, store.folder.path()).collect()
        )
        == 2
    )


def test_implicit_initial_load_enforces_constraints(spark, tmp_path, store):
    data_dir = write_inputs(tmp_path, reporting_districts=[listed(108), listed(108)])
    with pytest.raises(IntegrityError, match="district breaks primary_key"):
        jobs.merge_report_updates(spark, data_dir, store.folder.path())
    assert store.current().tables == {}


def test_single_report_merge_stages_once_and_rewrites_only_its_partition(
    spark, tmp_path, store, monkeypatch
):
    extract = [report(month, f"2021-{month:02d}-01") for month in (1, 2, 3)]
    data_dir = write_inputs(
        tmp_path,
        reports_recent=extract,
        reports_refreshed=[*extract[:2], report(3, "2021-03-02")],
        report_updates=feed(report(2, "2021-02-28")),
    )
    Workspace(spark, data_dir, store.folder.path()).warehouse()
    judge_rows, staging_calls = staging.judge_rows, []
    monkeypatch.setattr(
        staging, "judge_rows", lambda raw: staging_calls.append(raw) or judge_rows(raw)
    )

    for job, month in (
        (jobs.merge_weekly_extract, 202103),
        (jobs.merge_report_updates, 202102),
    ):
        job(spark, data_dir, store.folder.path())
        written_partitions = store.folder.find(
            f"crime/crimes_fact/{store.current().number:08d}-*/*=*"
        )
        assert [Path(path).name for path in written_partitions] == [
            f"report_period={month}"
        ]
    assert len(staging_calls) == 1


def test_maintain_warehouse_matches_manual_steps_on_sample_data(
    spark, sample_city, tmp_path
):
    def copy_sample_inputs(name: str) -> Path:
        source_paths = (
            *Path(sample_city).glob("report*"),
            *Path(sample_city).glob("dimension*"),
        )
        write_inputs(tmp_path / name)
        for path in source_paths:
            shutil.copyfile(path, tmp_path / name / path.name)
        return tmp_path / name

    unedited_dir = copy_sample_inputs("unedited")
    refreshed_dir = copy_sample_inputs("refreshed")
    replace_input(unedited_dir, "dimension_edits", [])
    shutil.copyfile(
        refreshed_dir / "reports_refreshed.parquet",
        refreshed_dir / "reports_recent.parquet",
    )
    baseline = jobs.maintain_warehouse(spark, str(unedited_dir))
    merged = run_reference_sql(refreshed_dir, "merge_report_updates").filter(
        "year(report_date) >= 2016"
    )
    assert_rows_equal(
        baseline.select(baseline.columns[:7]),
        merged.select(*baseline.columns[:7]).fetchall(),
    )

    dimensions = ("district", "crime", "location_type", "weapon", "status")
    code_by_key = {
        name: {
            row[0]: row[0]
            for row in run_reference_sql(sample_city, f"dim_{name}").fetchall()
        }
        for name in dimensions
    }
    requests = pq.read_table(f"{sample_city}/dimension_edits.parquet").sort_by(
        "edit_id"
    )
    for edit in requests.to_pylist():
        request = "{edit_kind} {old_key}>{new_key}".format(**edit)
        rekey = re.fullmatch("rekey ([0-9]{1,4})>([0-9]{1,4})", request)
        mapping = code_by_key.get(edit["dim_name"], {})
        if rekey and int(rekey[1]) in mapping and int(rekey[2]) not in mapping:
            mapping[int(rekey[2])] = mapping.pop(int(rekey[1]))
    key_by_code = {
        name: dict(zip(mapping.values(), mapping))
        for name, mapping in code_by_key.items()
    }

    def resolve_key(name: str, code: int) -> int:
        return key_by_code[name].get(code, code + 10_000 * (code in code_by_key[name]))

    expected = [
        (*row[:2], *map(resolve_key, dimensions, row[2:7]), *row[7:])
        for row in baseline.collect()
    ]
    assert_rows_equal(jobs.maintain_warehouse(spark, sample_city), expected)
