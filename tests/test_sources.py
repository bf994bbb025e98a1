"""Tests for input readers, CSV handling, scratch storage and the table store."""

from __future__ import annotations

import csv
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from blotter.concurrency import map_concurrently
from blotter.errors import InputError, StoreError
from blotter.operators.changes import add_to_totals, replace_rows
from blotter.schemas import EXTRACT_SCHEMA, SOURCE_HEADERS
from blotter.sources import csv_files
from blotter.sources.catalog import register_views
from blotter.sources.inputs import read_input, require_schema
from blotter.sources.scratch import (
    materialize,
    repeat_until,
    scratch_path,
    self_contained_step,
)
from tests.support import to_csv_text, assert_rows_equal, make_df, report

THREE_FIELD_SCHEMA = dict.fromkeys("abc", "string")
YEARLY_SCHEMA = "key int, year int"


def test_schema_error_lists_missing_columns_and_type_mismatches(spark):
    df = make_df(spark, "b int, a string", [])
    with pytest.raises(
        InputError, match="b should be string but is int; c .* is missing"
    ):
        require_schema(df, THREE_FIELD_SCHEMA, "extract")


def test_missing_input_error_lists_expected_files(spark, tmp_path):
    with pytest.raises(
        InputError, match="neither reports_recent.parquet nor reports_recent.csv"
    ):
        read_input(spark, str(tmp_path), "reports_recent")


def test_reads_csv_extract_with_source_headers_and_extra_columns(spark, tmp_path):
    row = report(7, crm_cd_desc='THEFT, "PETTY"', street_location=" 1  A\\B ")
    values_by_header = {
        header: row[name] for header, name in SOURCE_HEADERS.items() if name in row
    }
    csv_row = {"TIME OCC": "2130", **dict(reversed(values_by_header.items()))}
    (tmp_path / "reports_recent.csv").write_text(
        to_csv_text([csv_row, csv_row.values()])
    )
    assert_rows_equal(
        read_input(spark, str(tmp_path), "reports_recent"), [tuple(row.values())]
    )


def test_csv_extract_with_truncated_record_raises(spark, tmp_path):
    headers = [
        header for header, name in SOURCE_HEADERS.items() if name in EXTRACT_SCHEMA
    ]
    (tmp_path / "reports_recent.csv").write_text(
        to_csv_text([headers, list(report(7).values())[:9]])
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_input(spark, str(tmp_path), "reports_recent").select("dr_no").collect()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_arbitrary_fields(spark, quoting):
    rng = Random(1)
    records = [
        tuple(
            "".join(rng.choices('a,"\\ \t#é', k=rng.randrange(5)))
            for _ in THREE_FIELD_SCHEMA
        )
        for _ in range(3000)
    ] + [('"' * 20_000, "x" * 50_000, "")]
    lines_df = make_df(
        spark,
        "line_text string",
        zip(to_csv_text(records, quoting=quoting).splitlines()),
    )
    parsed_df = csv_files.parse_records(lines_df, THREE_FIELD_SCHEMA)
    assert_rows_equal(parsed_df.filter("is_good").select(*THREE_FIELD_SCHEMA), records)


def test_parse_records_flags_malformed_records_and_skips_blank_lines(spark):
    # These malformed lines are synthetic test data.
    malformed = ["1,2", "1,2,3,4", '1,2,"cut', '1,"2,3', '1,2,"x""', "\t"]
    lines_df = make_df(spark, "line_text string", zip([*malformed, ",,", "", "   "]))
    parsed_df = csv_files.parse_records(lines_df, THREE_FIELD_SCHEMA).select(
        "line_text", "is_good"
    )
    assert_rows_equal(parsed_df, [(",,", True), *((line, False) for line in malformed)])


def test_read_whole_files_skips_only_first_line(spark, tmp_path):
    lines = ['"x", 1,\\', "a,b,c", '1,2,"cut', "#,,"]
    (tmp_path / "week 1+2.csv").write_text("\r\n".join(["a,b,c", *lines]))
    headers_df = csv_files.read_headers(spark, [str(tmp_path)]).toDF(
        "file_uri", "header", "name"
    )
    joined_df = headers_df.join(
        csv_files.read_whole_files(spark.read, str(tmp_path)), "file_uri"
    )
    assert_rows_equal(
        joined_df.drop("file_uri"), [("a,b,c", "week 1+2.csv", line) for line in lines]
    )


def test_export_csv_writes_header_and_round_trips(spark, tmp_path):
    rows = [("1", ' a, "b" '), ("2", "c\\")]
    csv_files.export_csv(
        make_df(spark, "key string, text string", rows), str(tmp_path / "out")
    )
    readers = (
        csv.DictReader(part.read_text().splitlines())
        for part in tmp_path.glob("out/*.csv")
    )
    assert_rows_equal(
        [(row["key"], row["text"]) for part in readers for row in part], rows
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in uri for uri in files)


def test_step_cleans_up_only_its_own_scratch_files(spark):
    outer_df = materialize(spark.range(3))
    with self_contained_step(spark):
        (scoped_df,) = map_concurrently(spark, materialize, [spark.range(3)])
        files = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert outer_df.count() == 3


def test_repeat_until_retains_only_last_iteration_files(spark):
    iteration_paths = []

    def is_done(df) -> bool:
        iteration_paths.append(Path(urlparse(df.inputFiles()[0]).path))
        return df.first().id == 3

    assert_rows_equal(
        repeat_until(spark.range(1), lambda df: df.selectExpr("id + 1 id"), is_done),
        [(3,)],
    )
    assert [path.exists() for path in iteration_paths] == [False, False, False, True]


def test_exactly_one_concurrent_writer_creates_each_file(spark, store):
    def try_create(attempt: int) -> list[int]:
        try:
            store.folder.create_text(f"files/{attempt // 8}", str(attempt))
        except FileExistsError:
            return []
        return [attempt]

    succeeded = sum(map_concurrently(spark, try_create, range(80)), [])
    assert succeeded == [
        int(store.folder.read_text(name)) for name in store.folder.find("files/*")
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        scratch_path(yarn_session, "rows")


def test_readers_have_snapshot_isolation(spark, store):
    first_release = store.publish({"a.one": spark.range(1), "a.two": spark.range(2)})
    draft = store.draft()
    draft.write("a.one", spark.range(5))
    assert store.current().read("a.one").count() == 1

    draft.publish()
    assert [store.current().read(name).count() for name in ("a.one", "a.two")] == [5, 2]
    assert first_release.read("a.one").count() == 1
    with pytest.raises(StoreError, match="no table a.three"):
        first_release.read("a.three")


def test_publish_fails_on_concurrent_write_conflict(spark, store):
    stale_draft = store.draft()
    store.publish({"a.one": spark.range(1)})
    with pytest.raises(StoreError, match="another job"):
        stale_draft.publish()
    assert "a.one" in store.current()


def test_run_id_resumes_draft_only_until_published(spark, store):
    interrupted = store.draft("week 1/a")
    interrupted.write("a.one", spark.range(3))

    resumed = store.draft("week 1/a")
    assert (resumed.finished, resumed.loaded_at) == ({"a.one"}, interrupted.loaded_at)
    assert not store.draft("week 2").finished
    assert resumed.publish().read("a.one").count() == 3
    assert not store.draft("week 1/a").finished


@pytest.fixture
def merged(spark, store):
    """Publish a merge that leaves partition 2020 unchanged, empties 2021 and adds a row to 2022."""
    df = make_df(spark, YEARLY_SCHEMA, [(1, 2020), (2, 2021), (3, 2022)])
    store.publish({"yearly.rows": df}, partition_by={"yearly.rows": "year"})
    draft = store.draft()
    updates_df = make_df(spark, YEARLY_SCHEMA, [(2, 2022)])
    replace_rows(draft, "yearly.rows", updates_df.select("key"), updates_df)
    return draft.publish()


MERGED_ROWS = [(1, 2020), (2, 2022), (3, 2022)]


def test_merge_rewrites_only_changed_partitions(store, merged):
    assert_rows_equal(merged.read("yearly.rows"), MERGED_ROWS)
    written_partitions = store.folder.find("yearly/rows/00000002-*/year=*")
    assert [Path(name).name for name in written_partitions] == ["year=2022"]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, store, merged
):
    assert store.unused_folders() == []
    compacted = store.compact()
    store.draft().write("yearly.rows", spark.range(1))

    assert_rows_equal(compacted.read("yearly.rows"), MERGED_ROWS)
    old_folders = merged.tables["yearly.rows"].folders
    assert store.unused_folders() == [
        store.folder.path(folder) for folder in old_folders
    ]


def test_registered_views_are_queryable_by_qualified_name(spark, store, merged):
    empty_tables = {"yearly.nothing": make_df(spark, YEARLY_SCHEMA, [])}
    register_views(store.publish(empty_tables, partition_by={"yearly.nothing": "year"}))
    assert_rows_equal(spark.sql("SELECT key, year FROM yearly.rows"), MERGED_ROWS)
    assert_rows_equal(spark.sql("SELECT key, year FROM yearly.nothing"), [])


def test_add_to_totals_applies_deltas_and_drops_zero_groups(spark, store):
    draft = store.draft()
    schema = "area string, n bigint"
    add_to_totals(
        draft, "a.sums", make_df(spark, schema, [("x", 1), (None, 2)]), ["area"]
    )
    totals_df = add_to_totals(
        draft, "a.sums", make_df(spark, schema, [("x", -1), (None, 1)]), ["area"]
    )
    assert_rows_equal(totals_df, [(None, 3)])
