"""Data quality checks on the raw extracts, before any row is rejected or repaired."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from blotter.functions.hashing import digest
from blotter.functions.logic import first_match
from blotter.functions.parsing import CODE, REPORT_NUMBER
from blotter.functions.text import normalise_code, is_blank
from blotter.operators.joins import union_by_name
from blotter.plans.warehouse.dimensions import DESCRIBED_CODES
from blotter.plans.warehouse.staging import COLUMN_FORMATS, is_malformed
from blotter.schemas import EXTRACT_SCHEMA, REQUIRED_FACT_COLUMNS, STAGED_NAMES
from blotter.sources.constants import create_literal_df
from blotter.sources.scratch import materialize

EXTRACTS = ("archive", "recent")

_RAW_NAMES = {staged: raw for raw, staged in STAGED_NAMES.items()}


def find_duplicate_keys(
    raw: DataFrame, extracts: Sequence[str] = EXTRACTS
) -> DataFrame:
    """Return duplicate or unparseable report numbers, with their row and distinct version counts.

    Rows are pre-aggregated by key and content hash to reduce skew from heavily duplicated keys.
    """
    content_cols = [name for name in EXTRACT_SCHEMA if name != "dr_no"]
    crime_key = REPORT_NUMBER.parse(col("dr_no")).alias("crime_key")
    key_counts = (
        raw.groupBy(crime_key, *digest(*content_cols))
        .agg(*_count_rows_per_extract(extracts))
        .groupBy("crime_key")
        .agg(*_sum_rows_per_extract(extracts), count("*").alias("versions"))
    )
    total_rows = sum(col(f"{name}_rows") for name in extracts)
    return key_counts.filter(isnull("crime_key") | (total_rows > 1))


def profile_columns(raw: DataFrame, extracts: Sequence[str] = EXTRACTS) -> DataFrame:
    """Count missing, malformed and distinct values for each column of each extract.

    Rows are pre-aggregated by value, so each distinct value is validated only once.
    """
    column_name = col("column_name")
    value = col("value")
    value_counts = (
        raw.unpivot("extract_name", list(EXTRACT_SCHEMA), "column_name", "value")
        .groupBy("extract_name", column_name, value)
        .count()
    )
    # Placeholder rows keep an empty extract's columns in the result without affecting the counts.
    pairs = product(extracts, EXTRACT_SCHEMA)
    placeholders = create_literal_df(
        raw.sparkSession, pairs, "extract_name string, column_name string"
    )
    required_cols = [_RAW_NAMES[column] for column in REQUIRED_FACT_COLUMNS]

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    malformed = first_match(
        (column_name == column, is_malformed(value, column))
        for column in COLUMN_FORMATS
    )
    return (
        union_by_name([value_counts, placeholders])
        .groupBy("extract_name", column_name)
        .agg(
            column_name.isin(required_cols).alias("is_required"),
            zeroifnull(F.sum("count")).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_values"),
            count_rows_where(value.isNotNull() & is_blank(value)).alias("blank_values"),
            count_rows_where(malformed).alias("malformed_values"),
            count_if(~is_blank(value)).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_label_conflicts(
    raw: DataFrame, extracts: Sequence[str] = EXTRACTS
) -> DataFrame:
    """Return all labels of codes that have more than one, ignoring case and trailing spaces."""
    code_label_pairs = (
        struct(
            lit(dim_name).alias("dim_name"),
            col(_RAW_NAMES[code]).alias("code"),
            col(_RAW_NAMES[label]).alias("label"),
        )
        for dim_name, (code, label) in DESCRIBED_CODES.items()
    )
    labels = materialize(
        raw.select("extract_name", inline(array(*code_label_pairs)))
        .groupBy("dim_name", "code", "label")
        .agg(*_count_rows_per_extract(extracts))
        .withColumns(
            {"code": CODE.parse(col("code")), "label": normalise_code(col("label"))}
        )
        .groupBy("dim_name", "code", "label")
        .agg(*_sum_rows_per_extract(extracts))
    ).filter(isnotnull("code") & ~is_blank(col("label")))
    label_counts = labels.groupBy("dim_name", "code").agg(
        count("*").alias("label_count")
    )
    return labels.join(
        label_counts.filter(col("label_count") > 1), ["dim_name", "code"]
    )


def _count_rows_per_extract(extracts: Sequence[str]) -> list[Column]:
    return [
        count_if(col("extract_name") == name).alias(f"{name}_rows") for name in extracts
    ]


def _sum_rows_per_extract(extracts: Sequence[str]) -> list[Column]:
    return [F.sum(f"{name}_rows").alias(f"{name}_rows") for name in extracts]
