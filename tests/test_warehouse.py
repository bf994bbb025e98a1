"""Tests for staging, cleaning, dimensions and the warehouse rebuild on hand-computed cases."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.errors import IntegrityError
from blotter.plans.quality.jobs import (
    BALANCE_TABLE,
    check_warehouse,
    quarantine_reports,
)
from blotter.plans.reporting.jobs import publish_crime_report
from blotter.plans.warehouse import constraints, imports, jobs, rebuild, staging, tables
from blotter.plans.warehouse.fact import clean_reports
from blotter.plans.workspace import Workspace
from blotter.schemas import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, WAREHOUSE_TABLES
from blotter.sources.store import Store
from tests.support import (
    CSV_HEADER,
    make_arrow_input,
    assert_rows_equal,
    run_reference_sql,
    make_input_df,
    listed,
    report,
    write_inputs,
)


def raw_rows(spark, rows):
    return staging.union_extracts(
        {"recent": make_input_df(spark, "reports_recent", rows)}
    )


def test_staging_deduplicates_and_rejects_all_rows_of_conflicting_key(spark):
    raw_df = raw_rows(
        spark,
        [
            report(1),
            report(
                " 01", area="1", cross_street=None, date_rptd="03/07/2021 11:45:00 PM"
            ),
            report(1, vict_age="256", lat="x"),
            report(2),
            report(2),
            report(2, status_cd="ic"),
            report(0),
            report(" ", crm_cd="x"),
        ],
    )
    assert_rows_equal(staging.stage(raw_df).select("crime_key"), [(0,), (1,)])
    rejected_df = staging.refused_rows(staging.judge_rows(raw_df))
    assert_rows_equal(
        rejected_df.select("reason", "malformed_columns"),
        [
            ("malformed", "vict_age,lat"),
            ("missing_key", "crm_cd"),
            *[("key_conflict", None)] * 3,
        ],
    )


def test_skew_handling_does_not_change_staging_results(spark, odd_city, monkeypatch):
    monkeypatch.setattr(staging, "CROWDED_ROWS", 1)
    monkeypatch.setattr(staging, "CROWDED_KEYS", 60)
    for job in (quarantine_reports, jobs.stage_reports):
        assert_rows_equal(
            job(spark, odd_city), run_reference_sql(odd_city, job.__name__).fetchall()
        )


@pytest.mark.parametrize("broadcast_keys", [staging.BROADCAST_KEYS, 0])
def test_valid_row_fast_path_matches_full_validation(
    spark, odd_city, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(staging, "BROADCAST_KEYS", broadcast_keys)
    rows = [report(0), report(1), report(" 01"), report(2, lat="x"), report(None)]
    rows += [
        report(3),
        report(3, vict_age="256"),
        report(4),
        report("04", status_cd="ic"),
    ]
    for raw_df in (raw_rows(spark, rows), Workspace(spark, odd_city).raw_reports()):
        expected = Counter(staging.judge_rows(raw_df).collect())
        assert Counter(staging.judge_extracts(raw_df).collect()) == expected


def test_validated_table_is_persisted_for_resumable_rebuild_and_dropped_otherwise(
    spark, store
):
    raw_df = raw_rows(spark, [report(1), report(None)])
    release = rebuild.Rebuild(store, raw_df, None, "run", only=[FACT_TABLE]).finish()
    assert release.read(rebuild.VALIDATED_TABLE).count() == 2
    assert (
        rebuild.VALIDATED_TABLE
        not in rebuild.Rebuild(store, raw_df, None, only=[FACT_TABLE]).finish()
    )


def test_dimension_is_sorted_by_key_across_files(uncoalesced, odd_city):
    files = sorted(jobs.dim_ethnicity(uncoalesced, odd_city).inputFiles())
    keys = [
        key
        for uri in files
        for key in pq.read_table(uri)["victim_ethnicity"].to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(keys)


def test_clean_reports_applies_each_rule(spark):
    cases = [
        ({"rpt_dist_no": ""}, "district", 0),
        ({"vict_age": "-3"}, "victim_age", 3),
        ({"vict_age": "0"}, "victim_age", None),
        ({"vict_sex": "H"}, "victim_sex", "X"),
        ({"vict_sex": "m "}, "victim_sex", "M"),
        ({"vict_descent": "-"}, "victim_ethnicity", "X"),
        ({"vict_descent": "q"}, "victim_ethnicity", "Q"),
        ({"premis_cd": ""}, "location_type", 0),
        ({"weapon_used_cd": "400"}, "weapon", 0),
        ({"weapon_used_cd": "400", "weapon_desc": "FISTS"}, "weapon", 400),
        ({"status_cd": "JA"}, "status", 2),
        ({"status_cd": "CC"}, "status", 6),
        ({"status_cd": None}, "status", 6),
        ({"cross_street": "  700   W  7TH ST "}, "cross_street", "700 W 7th St"),
        ({"lat": "0"}, "latitude", None),
        ({"lat": "0"}, "longitude", -41.5),
        ({"lat": "0.0"}, "latitude", 0.0),
    ]
    raw_df = raw_rows(
        spark, [report(key, **overrides) for key, (overrides, _, _) in enumerate(cases)]
    )
    facts = sorted(clean_reports(staging.stage(raw_df)).collect())
    for fact, (overrides, column, expected) in zip(facts, cases, strict=True):
        assert fact[column] == expected, overrides


def test_unlisted_districts_are_inferred_from_block_or_flagged(spark, tmp_path, store):
    district_codes = ("100", "199", "200", "350", "")
    data_dir = write_inputs(
        tmp_path,
        reports_recent=[
            report(key, rpt_dist_no=code) for key, code in enumerate(district_codes)
        ],
        reporting_districts=[
            listed(108),
            listed(180),
            listed(301, 3, "A"),
            listed(302, 3, "B"),
        ],
    )
    districts_df = jobs.dim_district(spark, data_dir, store.folder.path())
    assert_rows_equal(
        districts_df.select("district", "area", "bureau"),
        [
            *((district, "Hill", "Up Bureau") for district in (100, 108, 180, 199)),
            *((district, None, None) for district in (0, 200, 350)),
            (301, None, "A"),
            (302, None, "B"),
        ],
    )
    findings_df = (
        store.current().read("audit.district_findings").select("code", "finding")
    )
    assert_rows_equal(findings_df, [(200, "in_no_block"), (350, "in_several_blocks")])
    stored_keys = [row.district for row in districts_df.collect()]
    assert stored_keys == sorted(stored_keys)


def test_published_tables_match_reference_and_share_load_timestamp(
    spark, sample_city, sample_store
):
    release = Store(spark, sample_store).current()
    facts_df = release.read(FACT_TABLE).select(*FACT_COLUMNS)
    assert_rows_equal(
        facts_df, run_reference_sql(sample_city, "build_crime_fact").fetchall()
    )
    for name, dimension in DIMENSIONS.items():
        dim_df = release.read(dimension.table).drop("loaded_at")
        assert_rows_equal(
            dim_df, run_reference_sql(sample_city, f"dim_{name}").fetchall()
        )
    assert (
        len({release.read(table).first().loaded_at for table in WAREHOUSE_TABLES}) == 1
    )

    check_results = check_warehouse(spark, sample_city, sample_store).collect()
    assert len(check_results) == 30 and {row.rows for row in check_results} == {0}


def test_detects_each_constraint_violation_type(spark, tmp_path, store):
    data_dir = write_inputs(tmp_path, reports_recent=[report(1)])
    check_warehouse(spark, data_dir, store.folder.path())
    draft = store.draft()
    facts_df = draft.read(FACT_TABLE)
    sex_dim_df = draft.read("victim.sex")
    draft.append(
        FACT_TABLE, facts_df.replace("W", None, "victim_ethnicity").replace(310, 7)
    )
    draft.append(
        "victim.sex", sex_dim_df.filter("victim_sex = 'F'").replace("Female", None)
    )
    assert_rows_equal(
        constraints.find_violations(draft),
        [
            (FACT_TABLE, "primary_key", "crime_key", 2),
            (FACT_TABLE, "not_null", "victim_ethnicity", 1),
            (FACT_TABLE, "foreign_key", "victim_ethnicity", 1),
            (FACT_TABLE, "foreign_key", "main_crime", 1),
            ("victim.sex", "primary_key", "victim_sex", 2),
            ("victim.sex", "not_null", "sex_description", 1),
        ],
    )


def test_failed_integrity_check_blocks_publish_and_downstream_stages(
    spark, tmp_path, store
):
    duplicates = [listed(108), listed(108)]
    data_dir = write_inputs(
        tmp_path, reports_recent=[report(1)], reporting_districts=duplicates
    )
    with pytest.raises(
        IntegrityError, match="location.district.district breaks primary_key"
    ):
        publish_crime_report(spark, data_dir, store.folder.path())
    with pytest.raises(IntegrityError, match="2 rows for district 108"):
        jobs.import_district_lookup(spark, data_dir, store.folder.path())
    assert store.current().tables == {}


def test_retry_after_crash_reuses_completed_tables(spark, odd_city, store, monkeypatch):
    def failing_write_fact(draft, facts):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "write_fact", failing_write_fact)
        jobs.rebuild_warehouse(spark, odd_city, store.folder.path(), run_id="monday")
    assert store.current().tables == {}

    summary_df = jobs.rebuild_warehouse(
        spark, odd_city, store.folder.path(), run_id="monday"
    )
    assert_rows_equal(
        summary_df, run_reference_sql(odd_city, "rebuild_warehouse").fetchall()
    )
    assert store.unused_folders() == []
    release = store.current()
    assert (
        len({release.read(table).first().loaded_at for table in WAREHOUSE_TABLES}) == 1
    )
    for table, query_name in (
        (rebuild.QUARANTINE_TABLE, "quarantine_reports"),
        (rebuild.FINDINGS_TABLE, "audit_dimensions"),
    ):
        assert_rows_equal(
            release.read(table), run_reference_sql(odd_city, query_name).fetchall()
        )


def test_interrupted_rebuild_serves_previous_release_until_restart(
    spark, odd_city, tmp_path
):
    archive_dir = shutil.copytree(odd_city, tmp_path / "archive_only")
    pq.write_table(
        make_arrow_input("reports_recent", []), archive_dir / "reports_recent.parquet"
    )
    expected = [
        (phase, table, row_count, used_count)
        for phase, data_dir in (("stopped", archive_dir), ("restarted", odd_city))
        for table, row_count, _, used_count, _ in run_reference_sql(
            data_dir, "rebuild_warehouse"
        ).fetchall()
    ]
    assert_rows_equal(jobs.restart_warehouse_rebuild(spark, odd_city), expected)


def test_raw_count_reconciles_with_accepted_duplicate_and_rejected_counts(
    spark, tmp_path, store
):
    rows = [
        report(1),
        report(1),
        report(2),
        report(2, vict_age="9"),
        report(None),
        report(3),
    ]
    quarantine_reports(
        spark, write_inputs(tmp_path, reports_archive=rows), store.folder.path()
    )
    assert store.current().read(BALANCE_TABLE).first().asDict() == {
        "raw_rows": 6,
        "accepted_reports": 2,
        "surplus_copies": 1,
        "refused_rows": 3,
    }


def test_imports_quarantine_unparseable_records_and_values(
    spark, tmp_path: Path, store
):
    csv_dir = tmp_path / "downloads"
    store_dir = store.folder.path()
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        "\n".join([CSV_HEADER, ",".join(report(1).values()), "1,cut"])
    )
    data_dir = write_inputs(
        tmp_path, reporting_districts=[{**listed(5), "shape_area": "n/a"}]
    )

    imported_df = jobs.import_csv_extracts(
        spark, data_dir, store_dir, csv_dir=str(csv_dir)
    )
    jobs.import_district_lookup(spark, data_dir, store_dir)
    assert_rows_equal(imported_df, [("a.csv", *report(1).values())])
    assert_rows_equal(
        store.current().read(imports.BAD_RECORDS_TABLE), [("a.csv", "1,cut")]
    )
    assert_rows_equal(
        store.current().read(imports.DISTRICT_VALUES_TABLE),
        [("5", "shape_area", "n/a")],
    )
