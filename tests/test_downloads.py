"""Tests for loading CSV downloads by header name. All files and malformed lines are synthetic."""

from __future__ import annotations

import csv
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter.errors import InputError
from blotter.plans.warehouse import imports, jobs, rebuild
from blotter.schemas import EXTRACT_SCHEMA
from blotter.sources import csv_files
from blotter.sources.downloads import REPORT_HEADERS
from blotter.streaming.jobs import stream_csv_extracts
from tests.support import (
    CSV_HEADER,
    to_csv_text,
    assert_rows_equal,
    run_reference_sql,
    make_input_df,
    listed,
    report,
    write_inputs,
)

BOM = csv_files.BYTE_ORDER_MARK


def make_csv_lines(*reports: dict) -> list[str]:
    return [CSV_HEADER, *to_csv_text(row.values() for row in reports).splitlines()]


def make_wide_csv_lines(*reports: dict) -> list[str]:
    """Build fully quoted CSV lines with reversed columns, extra columns and unnormalised headers."""
    headers = [
        "AREA CALLED",
        *(f" {name.swapcase()}" for name in REPORT_HEADERS),
        "",
        "a,b",
        "",
    ]
    records = (["x", *row.values(), "", '"', "y"] for row in reports)
    csv_text = to_csv_text(
        (record[::-1] for record in (headers, *records)), quoting=csv.QUOTE_ALL
    )
    return (BOM + csv_text).splitlines()


def to_line_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_batch_and_stream_resolve_columns_from_each_file_header(spark, tmp_path, store):
    landing_dir = tmp_path / "inbox"
    store_dir = store.folder.path()
    landing_dir.mkdir()
    plain = report(1)
    with_bom = report(f"{BOM}2")
    quoted = report(3, crm_cd_desc='A, "B" \\')
    (landing_dir / "plain.csv").write_text("\n".join(make_csv_lines(with_bom, plain)))
    (landing_dir / "wide [1].csv").write_text(
        "\r\n".join([*make_wide_csv_lines(quoted), make_csv_lines(plain)[1]])
    )

    imported_df = jobs.import_csv_extracts(spark, "", store_dir, str(landing_dir))
    rows = [("plain.csv", with_bom), ("plain.csv", plain), ("wide [1].csv", quoted)]
    assert_rows_equal(imported_df, [(name, *row.values()) for name, row in rows])
    bad_records_df = store.current().read(imports.BAD_RECORDS_TABLE)
    assert_rows_equal(bad_records_df, [("wide [1].csv", make_csv_lines(plain)[1])])

    ledger_df = stream_csv_extracts(spark, "", store_dir, str(landing_dir)).drop(
        "first_date", "last_date"
    )
    assert_rows_equal(
        ledger_df, [("plain.csv", 2, 0, 1, 1), ("wide [1].csv", 2, 1, 0, 1)]
    )


def test_missing_header_column_fails_until_file_is_fixed(spark, tmp_path, store):
    path = tmp_path / "inbox" / "a.csv"
    store_dir = store.folder.path()
    path.parent.mkdir()
    path.write_text("\n".join(make_csv_lines(report(1))).replace("LAT", "LON"))
    with pytest.raises(InputError, match="a.csv lacks LAT and repeats LON"):
        jobs.import_csv_extracts(spark, "", store_dir, str(path.parent))
    with pytest.raises(StreamingQueryException, match="a.csv lacks LAT"):
        stream_csv_extracts(spark, "", store_dir, str(path.parent))
    assert store.current().tables == {}

    path.write_text("\n".join(make_csv_lines(report(1))))
    assert (
        stream_csv_extracts(spark, "", store_dir, str(path.parent))
        .first()
        .loaded_reports
        == 1
    )


def test_preserves_bom_in_first_record_of_part_file(spark, tmp_path, store):
    reports = [report(f"{BOM}{key}") for key in range(5)]
    lines = to_line_records({"_a 1+%41=.csv": make_csv_lines(*reports)})
    data_dir = write_inputs(tmp_path, extract_lines=lines)
    parts_dir = str(tmp_path / "parts")
    csv_files.write_whole_files(
        make_input_df(spark, "download_lines", lines), parts_dir, part_lines=2
    )

    expected = [("_a 1+%41=.csv", *row.values()) for row in reports]
    assert_rows_equal(jobs.import_csv_extracts(spark, data_dir), expected)
    assert_rows_equal(imports.import_downloads(store, parts_dir), expected)
    assert stream_csv_extracts(spark, data_dir).first().invalid_reports == 5


def test_warehouse_loads_valid_rows_and_records_rejections(spark, tmp_path, store):
    files = {
        "plain.csv": [
            *make_csv_lines(report(1), report(2), report(3, vict_age="old")),
            "4,cut",
            " ",
        ],
        "wide.csv": make_wide_csv_lines(
            report(1), report(2, status_cd="AA"), report(5)
        ),
        "lacking.csv": [line.rpartition(",")[0] for line in make_csv_lines(report(6))],
        "twice.csv": [f"{CSV_HEADER},status "],
    }
    inputs = {
        "download_lines": to_line_records(files),
        "reporting_districts": [listed(108)],
    }
    data_dir = write_inputs(tmp_path, **inputs)
    facts_df = jobs.load_warehouse_from_downloads(spark, data_dir, store.folder.path())

    labelled_df = facts_df.select("crime_key", *facts_df.columns[-4:])
    assert_rows_equal(
        labelled_df, [(key, "Hill", "Burglary", "Street", "Unknown") for key in (1, 5)]
    )
    release = store.current()
    rejected_files = [("lacking.csv", ["LON"], []), ("twice.csv", [], ["Status"])]
    assert_rows_equal(release.read(imports.REJECTED_FILES_TABLE), rejected_files)
    assert_rows_equal(release.read(imports.BAD_RECORDS_TABLE), [("plain.csv", "4,cut")])
    assert_rows_equal(
        release.read(rebuild.QUARANTINE_TABLE).select("extract_name", "reason"),
        [
            ("plain.csv", "malformed"),
            ("plain.csv", "key_conflict"),
            ("wide.csv", "key_conflict"),
        ],
    )


def test_warehouse_is_empty_without_downloads(spark, tmp_path):
    assert jobs.load_warehouse_from_downloads(spark, write_inputs(tmp_path)).isEmpty()


def test_warehouse_from_sample_downloads_matches_reference_sql(
    spark, sample_city, tmp_path
):
    def parse_line(line: str) -> list[str]:
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return []

    files, records = defaultdict(list), []
    all_lines = pq.read_table(f"{sample_city}/download_lines.parquet")
    for row in all_lines.sort_by("line_no").to_pylist():
        files[row["file_name"]].append(row["line_text"])
    for header_line, *lines in files.values():
        headers = [
            header.strip(" ").lower()
            for header in parse_line(header_line.removeprefix(BOM))
        ]
        if all(headers.count(required.lower()) == 1 for required in REPORT_HEADERS):
            column_indexes = dict(
                zip(EXTRACT_SCHEMA, (headers.index(h.lower()) for h in REPORT_HEADERS))
            )
            valid_records = (
                record
                for record in map(parse_line, lines)
                if len(record) == len(headers)
            )
            records += [
                {name: record[idx] for name, idx in column_indexes.items()}
                for record in valid_records
            ]
    districts = pq.read_table(f"{sample_city}/reporting_districts.parquet").to_pylist()
    reference_dir = write_inputs(
        tmp_path, reports_recent=records, reporting_districts=districts
    )

    column_indexes = {"district": 2, "crime": 3, "location_type": 7, "weapon": 8}
    labels = {
        idx: {
            row[0]: row[1]
            for row in run_reference_sql(reference_dir, f"dim_{name}").fetchall()
        }
        for name, idx in column_indexes.items()
    }
    facts = run_reference_sql(reference_dir, "build_crime_fact").fetchall()
    expected = [(*fact, *(labels[idx][fact[idx]] for idx in labels)) for fact in facts]
    assert_rows_equal(jobs.load_warehouse_from_downloads(spark, sample_city), expected)
