"""Read, parse and write CSV files.

Spark's CSV reader silently closes unterminated quotes, so a record truncated in its last field
would be accepted as valid. This module validates each line before parsing it, which also
preserves the raw text of malformed records for quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    from_csv,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from blotter.functions.text import is_blank
from blotter.schemas import to_ddl
from blotter.sources.constants import create_literal_df

# Quotes inside a quoted field are escaped by doubling; backslashes and spaces are literal.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

BYTE_ORDER_MARK = "\ufeff"

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'


def write_split_files(lines: DataFrame, folder: str) -> None:
    """Write ``file_name, line_no, line_text`` rows as headerless CSV, partitioned by file name.

    Large files are split into part files so that multiple tasks can write them in parallel.
    """
    # Readers strip a BOM at the start of a file, so prepend a blank line to records with a
    # leading BOM.
    padded = regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", "\n$0").alias(
        "line_text"
    )
    records = lines.filter(col("line_no") != 1).select("file_name", padded)
    # A blank line, skipped during parsing, keeps the folder readable when there are no records.
    placeholder = create_literal_df(
        lines.sparkSession, [("none", "")], "file_name string, line_text string"
    )
    records.union(placeholder).write.mode("append").partitionBy("file_name").text(
        folder
    )


def read_split_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the output of ``write_split_files`` as ``file_name`` and ``line_text`` columns."""
    lines = reader.schema("value string, file_name string").text(folder)
    return lines.select("file_name", col("value").alias("line_text"))


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read raw downloads as ``file_uri`` and ``line_text`` columns, skipping header rows."""
    # Lines never contain a carriage return, so using it as the delimiter keeps each line intact.
    options = {"header": True, "sep": "\r", "quote": "", "recursiveFileLookup": True}
    lines = reader.schema("line_text string").csv(path, **options)
    return lines.select(col("_metadata.file_path").alias("file_uri"), "line_text")


def read_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file's header row as ``file_uri``, ``line_text`` and ``file_name`` columns.

    This is the line that ``read_whole_files`` skips.
    """
    lines = spark.read.text(list(paths), recursiveFileLookup=True)
    first_block = lines.filter(
        (col("_metadata.file_block_start") == 0) & ~is_blank(col("value"))
    )
    return (
        first_block.select(col("_metadata.file_path").alias("file_uri"), "value")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file_uri")
        .agg(min_by("value", "place").alias("line_text"))
        .withColumn("file_name", _download_name(col("file_uri")))
    )


def write_whole_files(lines: DataFrame, folder: str, part_lines: int = 500_000) -> None:
    """Write ``file_name, line_no, line_text`` rows as CSV files, each with a header row.

    Large files are split every ``part_lines`` lines so that tasks can write them in parallel.
    """
    parts = lines.withColumn("part", floor(col("line_no") / part_lines))
    header = F.max(when(col("line_no") == 1, col("line_text"))).alias("line_text")
    files = parts.groupBy("file_name").agg(header, collect_set("part").alias("part"))
    headers = files.withColumns({"part": explode("part"), "line_no": lit(1)})
    sorted_lines = (
        headers.unionByName(parts.filter(col("line_no") != 1))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", col("line_no") != 1, "line_no")
    )
    sorted_lines.drop("line_no").write.partitionBy("file_name", "part").text(folder)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quote is unterminated."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_records(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse non-blank lines with an all-string schema, adding its columns and an ``is_good`` flag.

    A record is valid if its quotes are closed and its field count matches the schema.
    Empty fields and all fields of malformed records are returned as empty strings.
    """
    line = col("line_text")
    record_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    # The parser strips a leading BOM from its first line, so prepend an empty field to preserve it.
    padded = when(col("is_good"), concat(lit(","), line))
    records = (
        lines.filter(~is_blank(line))
        .withColumn("is_good", line.rlike(record_pattern))
        .withColumn(
            "record", from_csv(padded, f"guard string, {to_ddl(schema)}", DIALECT)
        )
    )
    fields = (coalesce(f"record.{name}", lit("")).alias(name) for name in schema)
    return records.select(*lines.columns, "is_good", *fields)


def read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files with headers as string columns. Fail on a field count mismatch."""
    reader = spark.read.options(**DIALECT, columnPruning=False)
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")


def export_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as CSV files, each with a header row."""
    df.write.options(**DIALECT).csv(folder, header=True)


def uri_to_path(uri: Column) -> Column:
    """Decode a percent-encoded ``file_uri`` into a path that Spark readers accept."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _download_name(uri: Column) -> Column:
    """Return the URI's basename, or the original file name for a ``write_whole_files`` part."""
    path = uri_to_path(uri)
    encoded_name = regexp_extract(path, "/file_name=([^/]+)/part=[0-9]+/[^/]+$", 1)
    return when(encoded_name != "", uri_to_path(encoded_name)).otherwise(
        substring_index(path, "/", -1)
    )
