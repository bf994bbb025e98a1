"""Helpers for building small test inputs and comparing results. All reports are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.schemas import INPUT_SCHEMAS, to_ddl
from blotter.sources.downloads import REPORT_HEADERS
from blotter.sql_definitions import build_query

ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<column_name:string,members:array<string>>>": pa.list_(
        pa.struct({"column_name": pa.string(), "members": pa.list_(pa.string())})
    ),
}

CSV_HEADER = ",".join(REPORT_HEADERS)

DEFAULT_REPORT = {
    "dr_no": "1",
    "date_rptd": "03/07/2021 12:00:00 AM",
    "area": "01",
    "area_name": "Hill",
    "rpt_dist_no": "0108",
    "crm_cd": "310",
    "crm_cd_desc": "BURGLARY",
    "vict_age": "30",
    "vict_sex": "F",
    "vict_descent": "W",
    "premis_cd": "101",
    "premis_desc": "STREET",
    "weapon_used_cd": "",
    "weapon_desc": "",
    "status_cd": "IC",
    "status_desc": "Open",
    "street_location": "100 ELM ST",
    "cross_street": "",
    "lat": "31.2",
    "lon": "-41.5",
}


def report(
    number: int | str | None, day: str = "2021-03-07", **overrides: str | None
) -> dict:
    """Build a raw report from valid defaults and the given overrides."""
    timestamp = f"{date.fromisoformat(day):%m/%d/%Y} 12:00:00 AM"
    dr_no = None if number is None else str(number)
    return {**DEFAULT_REPORT, "dr_no": dr_no, "date_rptd": timestamp, **overrides}


def upsert(update_id: int, changed_at: str, week: int, row: dict) -> dict:
    """Build an upsert event delivered `week` weeks after the first Monday of 2025."""
    return {
        "update_id": update_id,
        "changed_at": datetime.fromisoformat(changed_at),
        "delivered_on": date(2025, 1, 6) + timedelta(weeks=week),
        "change_kind": "upsert",
        **row,
    }


def make_withdrawal(
    update_id: int, changed_at: str, week: int, number: int | str
) -> dict:
    return upsert(
        update_id, changed_at, week, {"dr_no": str(number), "change_kind": "withdraw"}
    )


def listed(
    district: int, area: int | str | None = 1, bureau: str | None = "UP BUREAU"
) -> dict:
    """Build a row of the reporting district lookup table."""
    return {
        "repdist": str(district),
        "prec": None if area is None else str(area),
        "bureau": bureau,
        "shape_area": f"{district}000.5",
        "shape_length": "40",
    }


def make_dimension_edits(kind: str, *requests: tuple, first_id: int = 1) -> list[dict]:
    """Build sequential edits of one kind from (dim_name, old_key[, new_key]) tuples."""
    return [
        {
            "edit_id": edit_id,
            "edit_kind": kind,
            **dict(zip(("dim_name", "old_key", "new_key"), request)),
        }
        for edit_id, request in enumerate(requests, first_id)
    ]


def to_csv_text(records: Iterable[Iterable], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def make_arrow_input(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in INPUT_SCHEMAS[name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_input(name, rows), to_ddl(INPUT_SCHEMAS[name])
    )


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_input(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_reference_sql(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query in DuckDB against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(build_query(name))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(_approx_if_float(value) for value in expected_row)
    assert len(actual) == len(expected)


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is None, round(value, 6) if isinstance(value, float) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
