"""Parse full-width CSV downloads, selecting the twenty report columns by header name.

Each file has its own header row. Names must match in full, ignoring case and surrounding spaces.
Extra columns are ignored. Files with missing or duplicate required columns are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    size,
    transform,
    trim,
    when,
)

from blotter.errors import InputError
from blotter.functions.text import is_blank
from blotter.schemas import EXTRACT_SCHEMA, SOURCE_HEADERS
from blotter.sources.csv_files import read_headers, split_fields, unquote
from blotter.sources.scratch import materialize

REPORT_HEADERS = [
    header for header, name in SOURCE_HEADERS.items() if name in EXTRACT_SCHEMA
]


def read_layouts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and materialize each file's column layout.

    A layout contains the column count (``width``), the zero-based indexes of the report columns
    (``places``), and any required headers that are missing or duplicated.
    """
    required = lit(REPORT_HEADERS)

    def count_matches(name: Column) -> Column:
        return size(F.filter("headings", lambda header: header == lower(name)))

    fields = coalesce(split_fields(col("line_text")), array())
    normalized_names = transform(fields, lambda field: lower(trim(unquote(field))))
    headers = read_headers(spark, paths).withColumn("headings", normalized_names)
    indexes = transform(
        required, lambda name: array_position("headings", lower(name)) - 1
    )
    return materialize(
        headers.select(
            "file_uri",
            "file_name",
            size("headings").alias("width"),
            indexes.cast("array<int>").alias("places"),
            F.filter(required, lambda name: count_matches(name) == 0).alias(
                "missing_headings"
            ),
            F.filter(required, lambda name: count_matches(name) > 1).alias(
                "repeated_headings"
            ),
        )
    )


def get_rejected_files(layouts: DataFrame) -> DataFrame:
    """Return ``file_name``, ``missing_headings`` and ``repeated_headings`` for rejected files."""
    rejected = layouts.filter(~_is_loadable())
    return rejected.select(
        "file_name", "missing_headings", "repeated_headings"
    ).distinct()


def require_loadable(layouts: DataFrame) -> None:
    """Raise ``InputError`` if any file has an invalid header, reporting the first by file name."""
    if rejected := get_rejected_files(layouts).orderBy("file_name").first():
        errors = {
            "lacks": rejected.missing_headings,
            "repeats": rejected.repeated_headings,
        }
        messages = (
            f"{verb} {', '.join(headers)}"
            for verb, headers in errors.items()
            if headers
        )
        raise InputError(f"the header of {rejected.file_name} {' and '.join(messages)}")


def parse_downloads(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse loadable files into ``file_name``, ``line_text``, ``is_good`` and the report columns.

    Blank lines are skipped. A record is valid if its quotes are closed and its field count matches
    the header. All fields of malformed records are returned as empty strings.
    """
    records = lines.filter(~is_blank(col("line_text")))
    # Exploding a single-element array stops the optimizer from re-splitting the line for each use.
    fields = explode(array(split_fields(col("line_text"))))
    parsed = records.join(layouts.filter(_is_loadable()), "file_uri").withColumn(
        "fields", fields
    )
    is_valid = array_size("fields").eqNullSafe(col("width"))
    report_columns = (
        when(is_valid, unquote(get("fields", col("places")[index])))
        .otherwise("")
        .alias(name)
        for index, name in enumerate(map(SOURCE_HEADERS.get, REPORT_HEADERS))
    )
    return parsed.select(
        "file_name", "line_text", is_valid.alias("is_good"), *report_columns
    )


def _is_loadable() -> Column:
    return size("missing_headings") + size("repeated_headings") == 0
