"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from blotter.cli import build_parser, main
from blotter.registry import discover_jobs
from tests.support import assert_rows_equal, run_reference_sql, listed, write_inputs


@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_has_subcommand_requiring_only_input_dir(name):
    assert build_parser().parse_args([name, "inputs"]).job is discover_jobs()[name]


def test_passes_options_to_job_and_writes_output(
    spark, sample_city, sample_store, tmp_path
):
    output = str(tmp_path / "result")
    options = {
        "--store-dir": sample_store,
        "--measures": '["crimes"]',
        "--by": "[]",
        "--where": '{"victim_sex": ["f"]}',
        "--grain": "year",
        "--output": output,
    }
    assert main(["ad_hoc_measure_query", sample_city, *sum(options.items(), ())]) == 0
    female_victims = run_reference_sql(sample_city, "crime_star").filter(
        "victim_sex = 'F'"
    )
    assert_rows_equal(
        spark.read.parquet(output),
        female_victims.aggregate("report_year, count(*)").fetchall(),
    )


def test_failed_validation_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    data_dir = write_inputs(tmp_path, reporting_districts=[listed(5), listed(5)])
    assert main(["import_district_lookup", data_dir]) == 1
    assert "2 rows for district 5" in capsys.readouterr().err


def test_lists_store_tables(spark, sample_store, capsys):
    assert main(["store", "tables", sample_store]) == 0
    assert "crime.crimes_fact" in capsys.readouterr().out.splitlines()
