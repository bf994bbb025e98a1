"""Validate primary key, not-null and foreign key constraints on stored warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from blotter.concurrency import run_concurrently
from blotter.errors import IntegrityError
from blotter.operators.integrity import aggregate_by_foreign_keys
from blotter.operators.joins import union_by_name
from blotter.plans.warehouse.tables import all_members, stored_dimensions
from blotter.schemas import DIMENSIONS, FACT_TABLE, FOREIGN_KEYS, REQUIRED_FACT_COLUMNS
from blotter.sources.constants import create_literal_df
from blotter.sources.store import Release

_CONSTRAINTS_SCHEMA = "table_name string, rule string, column_name string, rows bigint"
_SUMMARY_SCHEMA = "table_name string, row_count bigint, distinct_keys bigint, used_keys bigint, load_times bigint"


class WarehouseStats:
    """Per-table statistics used for all constraint checks and the summary.

    The fact table is scanned twice: grouped by report number and by foreign key. ``members`` has
    the schema of ``all_members`` and covers ``dim_names``. Either DataFrame may be ``None``.
    """

    def __init__(
        self,
        facts: DataFrame | None,
        members: DataFrame | None = None,
        dim_names: Sequence[str] = (),
        fact_table: str = FACT_TABLE,
    ):
        self._spark = (members if facts is None else facts).sparkSession
        self._names = dim_names
        self._fact_table = fact_table
        self._fact, self._dimensions = run_concurrently(
            self._spark,
            lambda: None if facts is None else _collect_fact_stats(facts),
            lambda: (
                _collect_dimension_stats(facts, members, dim_names) if dim_names else {}
            ),
        )

    @classmethod
    def of(cls, release: Release, facts: DataFrame | None = None) -> WarehouseStats:
        """Collect statistics for the warehouse tables in a release.

        If a change cannot have invalidated other fact rows, pass only those it wrote as ``facts``.
        """
        if facts is None and FACT_TABLE in release:
            facts = release.read(FACT_TABLE)
        dim_names = stored_dimensions(release)
        return cls(facts, all_members(release) if dim_names else None, dim_names)

    def constraints(self) -> DataFrame:
        """Return every constraint with its number of violating ``rows`` (0 if satisfied)."""
        return create_literal_df(self._spark, self._offences(), _CONSTRAINTS_SCHEMA)

    def require_sound(self) -> None:
        """Raise an ``IntegrityError`` listing all violated constraints, if there are any."""
        errors = [
            f"{table}.{column} breaks {rule} in {row_count} rows"
            for table, rule, column, row_count in self._offences()
            if row_count
        ]
        if errors:
            raise IntegrityError("; ".join(sorted(errors)))

    def summary(self) -> DataFrame:
        """Return row, key, used key and load time counts for each table of a complete warehouse."""
        stats = self._fact
        load_times = self._figure(self._names[0], "fact_load_times")
        rows = [
            (
                self._fact_table,
                stats.row_count,
                stats.distinct_keys,
                stats.row_count,
                load_times,
            )
        ]
        for name in self._names:
            metrics = ("row_count", "distinct_keys", "used_keys", "load_times")
            rows.append(
                (
                    DIMENSIONS[name].table,
                    *(self._figure(name, metric) for metric in metrics),
                )
            )
        return create_literal_df(self._spark, rows, _SUMMARY_SCHEMA)

    def _offences(self) -> list[tuple[str, str, str, int]]:
        table = self._fact_table
        stats = self._fact
        results = []
        if stats:
            results.append((table, "primary_key", "crime_key", stats.key_offences))
            results += [
                (table, "not_null", name, stats[name]) for name in REQUIRED_FACT_COLUMNS
            ]
        for name in self._names:
            dimension = DIMENSIONS[name]
            checks = [(dimension.table, "primary_key", dimension.key, "key_offences")]
            if dimension.label:
                checks.append(
                    (dimension.table, "not_null", dimension.label, "unlabelled")
                )
            if stats:
                checks.append((table, "foreign_key", dimension.fact_column, "orphans"))
            results += [
                (*check, self._figure(name, metric)) for *check, metric in checks
            ]
        return results

    def _figure(self, dim_name: str, metric: str) -> int:
        return self._dimensions[dim_name][metric] if dim_name in self._dimensions else 0


def find_violations(release: Release) -> DataFrame:
    """Return ``table_name``, ``rule``, ``column_name`` and ``rows`` per violated constraint."""
    return WarehouseStats.of(release).constraints().filter(col("rows") > 0)


def _collect_fact_stats(facts: DataFrame) -> Row:
    """Collect primary key statistics and a null count named after each required column."""
    nulls = (count_if(isnull(name)).alias(name) for name in REQUIRED_FACT_COLUMNS)
    keys = facts.groupBy(col("crime_key").alias("member")).agg(
        count("*").alias("rows"), *nulls
    )
    null_totals = (
        _sum_or_zero(col(name)).alias(name) for name in REQUIRED_FACT_COLUMNS
    )
    return keys.agg(*_key_stats_aggs(), *null_totals).first()


def _collect_dimension_stats(
    facts: DataFrame | None, members: DataFrame, dim_names: Sequence[str]
) -> dict[str, Row]:
    fact_defaults = {"facts": lit(0), "fact_loaded_at": lit(None).cast("timestamp_ntz")}
    keys_df = members.withColumns({"rows": lit(1), **fact_defaults})
    if facts is not None:
        keys = {name: FOREIGN_KEYS[name] for name in dim_names}
        usage = aggregate_by_foreign_keys(
            facts, keys, count("*").alias("facts"), by=["loaded_at"]
        )
        keys_df = union_by_name(
            [keys_df, usage.withColumnRenamed("loaded_at", "fact_loaded_at")]
        )
    per_key = keys_df.groupBy("dim_name", "member").agg(
        count("rows").alias("rows"),
        count("label").alias("labels"),
        F.sum("facts").alias("facts"),
        collect_set("loaded_at").alias("load_times"),
        collect_set("fact_loaded_at").alias("fact_load_times"),
    )
    has_key = isnotnull("member")
    is_member = has_key & (col("rows") > 0)
    stats_df = per_key.groupBy("dim_name").agg(
        *_key_stats_aggs(),
        count_if(is_member & (col("facts") > 0)).alias("used_keys"),
        _sum_or_zero(when(~is_member, col("facts"))).alias("orphans"),
        _sum_or_zero(when(has_key, col("rows") - col("labels"))).alias("unlabelled"),
        *(
            size(array_distinct(flatten(collect_set(col_name)))).alias(col_name)
            for col_name in ("load_times", "fact_load_times")
        ),
    )
    return {row.dim_name: row for row in stats_df.collect()}


def _key_stats_aggs() -> list[Column]:
    """Return aggregates for key statistics, given a ``rows`` count per ``member`` key."""
    row_count = col("rows")
    has_key = isnotnull("member")
    return [
        _sum_or_zero(row_count).alias("row_count"),
        count_if(has_key & (row_count > 0)).alias("distinct_keys"),
        _sum_or_zero(when(~has_key | (row_count > 1), row_count)).alias("key_offences"),
    ]


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
