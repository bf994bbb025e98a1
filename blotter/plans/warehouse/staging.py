"""Staging: validate raw rows and deduplicate them by report number."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from blotter.errors import IntegrityError
from blotter.functions import parsing
from blotter.functions.hashing import fingerprint
from blotter.functions.logic import all_of, first_match, concat_matching_names
from blotter.functions.text import blank_to_null, is_blank
from blotter.operators.dedupe import deduplicate_by_key
from blotter.operators.joins import union_by_name
from blotter.schemas import EXTRACT_SCHEMA, STAGED_COLUMNS, STAGED_NAMES
from blotter.sources.inputs import require_schema
from blotter.sources.scratch import materialize

COLUMN_FORMATS = {
    "dr_no": parsing.REPORT_NUMBER,
    "date_rptd": parsing.REPORT_TIMESTAMP,
    "area": parsing.CODE,
    "rpt_dist_no": parsing.CODE,
    "crm_cd": parsing.CODE,
    "vict_age": parsing.AGE,
    "premis_cd": parsing.CODE,
    "weapon_used_cd": parsing.CODE,
    "lat": parsing.COORDINATE,
    "lon": parsing.COORDINATE,
}

# Required columns, mapped to the rejection reason used when the value is blank.
REQUIRED_COLUMNS = {
    "dr_no": "missing_key",
    "date_rptd": "missing_date",
    "crm_cd": "missing_crime",
}

# Coordinates are staged as text, because "0" means unknown and "0.0" does not.
STAGED_AS_TEXT = ("lat", "lon")

# A report number with more rows than this is skewed, so its rows are not shuffled to one partition.
CROWDED_ROWS = 10_000

# Outside the 1,000 most frequent keys, no key can account for more than 0.1% of an extract's rows.
CROWDED_KEYS = 1_000

# Maximum number of report keys to broadcast.
BROADCAST_KEYS = 4_000_000


def union_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each extract's schema and union them, tagging rows with their ``extract_name``."""
    return union_by_name(
        require_schema(df, EXTRACT_SCHEMA, name).withColumn("extract_name", lit(name))
        for name, df in extracts.items()
    )


def is_malformed(text: Column, column_name: str) -> Column:
    """Check whether a value is present but does not match its column's format."""
    return ~COLUMN_FORMATS[column_name].accepts(text, or_blank=True)


def is_valid() -> Column:
    """Check whether a raw row has all required values and no malformed ones. Never null."""
    return all_of(
        column_format.accepts(col(name), or_blank=name not in REQUIRED_COLUMNS)
        for name, column_format in COLUMN_FORMATS.items()
    )


def invalid_reason() -> Column:
    """Return the rejection reason for an invalid raw row."""
    blank_checks = (
        (is_blank(col(name)), reason) for name, reason in REQUIRED_COLUMNS.items()
    )
    return first_match(blank_checks, "malformed")


def malformed_columns() -> Column:
    """Return a raw row's malformed column names, comma-separated, or null if there are none."""
    return concat_matching_names(
        {name: is_malformed(col(name), name) for name in COLUMN_FORMATS}
    )


def staged_columns() -> list[Column]:
    """Return the columns of a valid raw row, renamed and cast, with blanks converted to null."""
    return [expr.alias(name) for name, expr in _staged_values().items()]


def stage(raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS) -> DataFrame:
    """Return one typed row per accepted report, using one scan and one shuffle of only ``columns``.

    A report is accepted only if its valid rows all match, since there is no way to tell which of
    two conflicting rows is correct.
    """
    return _deduplicate_and_drop_conflicts(raw, columns).select(*columns)


def judge_extracts(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Return the rows of ``judge_rows`` in a form that can be reused without revalidation.

    Every row is validated and every key counted, but only invalid rows and rows with a duplicate
    key are shuffled and materialized. The rest are cast on each read. If there are too many
    flagged keys to broadcast, all rows are shuffled and materialized.
    """
    # Report numbers are never negative, so -1 is a safe sentinel for unparseable ones.
    report_key = coalesce(_number(), lit(-1))
    keys_df = raw.select(report_key.alias("listed"), is_valid().alias("valid"))
    is_unique_and_valid = ((count("*") == 1) & bool_and("valid")).alias("is_sound")
    flagged_keys_df = materialize(
        keys_df.groupBy("listed").agg(is_unique_and_valid).filter(~col("is_sound"))
    )

    def validate_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(judge_rows(df).select(*columns, "copies", "refusal"))

    if flagged_keys_df.count() > BROADCAST_KEYS:
        return validate_and_materialize(raw)
    flagged_df, clean_df = (
        raw.join(broadcast(flagged_keys_df), report_key == col("listed"), join_type)
        for join_type in ("left_semi", "left_anti")
    )
    typed_df = clean_df.select(staged_columns()).select(
        *columns, lit(1).cast("bigint").alias("copies")
    )
    return union_by_name([typed_df, validate_and_materialize(materialize(flagged_df))])


def judge_rows(raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS) -> DataFrame:
    """Validate and deduplicate raw rows, returning every accepted report and every rejected row.

    Use ``get_accepted_reports`` and ``refused_rows`` to split the result.

    The raw rows are shuffled once, by report number. Skewed keys are detected in a scan of that
    column alone and resolved by aggregation. Their rows, like those with a null key, then stay
    grouped by input partition.
    """
    skewed_keys, consistent_keys = _resolve_skewed_keys(raw)
    is_resolved = (
        _number().isin(consistent_keys) & is_valid() if consistent_keys else lit(False)
    )
    exprs, valid = _staged_values(), col("valid")
    reason = when(valid, "key_conflict").otherwise(invalid_reason()).alias("reason")
    rejection = when(col("is_refused"), struct("extract_name", reason, *EXTRACT_SCHEMA))

    flagged_df = _flag_rows(
        raw.filter(~is_resolved), skewed_keys, fingerprint(*exprs.values())
    )
    validated_df = flagged_df.filter(col("is_refused") | (col("nth") == 1)).select(
        *(when(valid, exprs[name]).alias(name) for name in columns),
        "copies",
        rejection.alias("refusal"),
    )
    return (
        union_by_name(
            [
                validated_df,
                _deduplicate_and_drop_conflicts(raw.filter(is_resolved), columns),
            ]
        )
        if consistent_keys
        else validated_df
    )


def get_accepted_reports(validated_df: DataFrame) -> DataFrame:
    """Return one typed row per accepted report."""
    return validated_df.filter(isnull("refusal.reason")).drop("copies", "refusal")


def refused_rows(validated_df: DataFrame) -> DataFrame:
    """Return the raw rows that are invalid or have a key conflict, with the ``reason``."""
    rejected_df = validated_df.filter(isnotnull("refusal.reason")).select("refusal.*")
    malformed = malformed_columns().alias("malformed_columns")
    return rejected_df.select("extract_name", "reason", malformed, *EXTRACT_SCHEMA)


def row_balance(
    raw: DataFrame, validated_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return a one-row reconciliation of raw, accepted, duplicate and rejected row counts."""
    accepted_df = validated_df.filter(isnull("refusal.reason")).select(
        lit(1).alias("accepted_reports"), (col("copies") - 1).alias("surplus_copies")
    )
    input_df = raw.select(lit(1).alias("raw_rows"))
    counts_df = union_by_name(
        [input_df, accepted_df, rejected_df.select(lit(1).alias("refused_rows"))]
    )
    return counts_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
    )


def require_row_balance(reconciliation_df: DataFrame) -> None:
    """Raise ``IntegrityError`` if the row counts do not reconcile."""
    counts = reconciliation_df.first()
    if (
        counts.raw_rows
        != counts.accepted_reports + counts.surplus_copies + counts.refused_rows
    ):
        raise IntegrityError(f"staging lost or doubled rows: {counts.asDict()}")


def _staged_values() -> dict[str, Column]:
    exprs = {}
    for name, staged_name in STAGED_NAMES.items():
        expr = blank_to_null(col(name))
        needs_cast = name in COLUMN_FORMATS and name not in STAGED_AS_TEXT
        exprs[staged_name] = COLUMN_FORMATS[name].convert(expr) if needs_cast else expr
    return exprs


def _deduplicate_by_key(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    return deduplicate_by_key(
        raw.filter(is_valid()).select(staged_columns()), "crime_key", columns
    )


def _deduplicate_and_drop_conflicts(
    raw: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        _deduplicate_by_key(raw, columns)
        .filter(~col("in_conflict"))
        .drop("in_conflict")
    )


def _number() -> Column:
    return parsing.REPORT_NUMBER.parse(col("dr_no"))


def _resolve_skewed_keys(raw: DataFrame) -> tuple[list[int], list[int]]:
    """Return the skewed report numbers, and the subset whose valid rows all match."""
    key_counts_df = (
        raw.groupBy(_number().alias("number"))
        .count()
        .filter(col("count") > CROWDED_ROWS)
    )
    top_key_rows = (
        key_counts_df.orderBy(desc("count"), "number").limit(CROWDED_KEYS).collect()
    )
    skewed_keys = [row.number for row in top_key_rows if row.number is not None]
    deduplicated_rows = (
        _deduplicate_by_key(raw.filter(_number().isin(skewed_keys)), ()).collect()
        if skewed_keys
        else []
    )
    return skewed_keys, [
        row.crime_key for row in deduplicated_rows if not row.in_conflict
    ]


def _flag_rows(
    raw: DataFrame, skewed_keys: Sequence[int], row_hash: Column
) -> DataFrame:
    """Add ``valid``, ``is_refused``, ``copies`` (valid rows per key) and ``nth`` (row number).

    Any valid row with a skewed key is already known to be in conflict. Row hashes are compared only
    for duplicate keys, which are rare.
    """
    is_skewed = col("number").isin(skewed_keys)
    valid = col("valid")
    ordered_window = Window.partitionBy("number", "piece").orderBy(valid.desc())
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_conflict = is_skewed | (
        F.min("version").over(full_window) != F.max("version").over(full_window)
    )
    return (
        raw.withColumn("number", _number())
        .withColumn("piece", when(isnull("number") | is_skewed, spark_partition_id()))
        .repartition("number", "piece")
        .withColumn("valid", is_valid())
        .withColumns(
            {
                "copies": count_if(valid).over(full_window),
                "nth": row_number().over(ordered_window),
            }
        )
        .withColumn("version", when(valid & (col("copies") > 1), row_hash))
        .withColumn("is_refused", ~valid | in_conflict.eqNullSafe(True))
    )
