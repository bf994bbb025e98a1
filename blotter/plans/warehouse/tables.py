"""Storage layout of the fact and dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blotter.functions.dates import year_month_key
from blotter.operators.changes import replace_rows
from blotter.operators.joins import union_by_name
from blotter.plans.warehouse.key_map import KeyMap
from blotter.schemas import DIMENSIONS, FACT_COLUMNS, FACT_TABLE
from blotter.sources.store import Draft, Release, rebalanced

# The month as an integer such as 202407. A change rewrites only the affected partitions.
FACT_PARTITION = "report_period"

# Stored with the warehouse so that late-arriving districts are assigned using the same blocks.
BLOCKS_TABLE = "staging.district_blocks"

# Tables in this namespace log changes to the facts since they last matched the extracts.
LEDGER_NAMESPACE = "ledger"

# Tables in this namespace log changes to dimension keys, which only a rebuild resets.
KEY_LEDGER_NAMESPACE = "key_ledger"

# Release metadata key for the number of loads into the fact table since it was last built.
LOAD_NO = "load_no"


def with_loaded_at(rows: DataFrame, draft: Draft) -> DataFrame:
    """Add ``loaded_at``, the run's UTC timestamp, which is the same for all tables in the run."""
    return rows.withColumn(
        "loaded_at", lit(draft.loaded_at.isoformat()).cast("timestamp_ntz")
    )


def reset_load_history(draft: Draft) -> None:
    """Reset the load counter, change ledgers and key mapping before a full rebuild."""
    draft.marks[LOAD_NO] = 1
    draft.drop_namespace(LEDGER_NAMESPACE)
    draft.drop_namespace(KEY_LEDGER_NAMESPACE)
    KeyMap().keep_in(draft)


def write_fact(draft: Draft, facts: DataFrame) -> DataFrame:
    """Write the facts as the initial load. Call ``reset_load_history`` first."""
    return draft.write(FACT_TABLE, _partition_by_month(facts, draft), FACT_PARTITION)


def append_facts(draft: Draft, facts: DataFrame) -> None:
    """Append facts as the next load."""
    draft.marks[LOAD_NO] += 1
    draft.append(FACT_TABLE, _partition_by_month(facts, draft))


def replace_facts(draft: Draft, deletes_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Delete the facts whose keys are in ``deletes_df`` and insert ``facts``, as the next load.

    If ``deletes_df`` has the stored ``report_date``, other monthly partitions are pruned. Returns
    the facts in the rewritten partitions.
    """
    draft.marks[LOAD_NO] += 1
    keys = ["crime_key"]
    if "report_date" in deletes_df.columns:
        keys.append(year_month_key("report_date").alias(FACT_PARTITION))
    return replace_rows(
        draft,
        FACT_TABLE,
        deletes_df.select(keys).dropna(),
        _with_storage_columns(facts, draft),
    )


def sort_by_key(name: str, members: DataFrame) -> DataFrame:
    """Sort a dimension by key, within and across its files."""
    dimension = DIMENSIONS[name]
    if dimension.lettered:
        return members.orderBy(dimension.key)
    # With at most 10,000 rows, one file is enough and avoids the sampling pass of a global sort.
    return members.repartition(1).sortWithinPartitions(dimension.key)


def write_dimension(draft: Draft, name: str, members: DataFrame) -> DataFrame:
    """Write one dimension table with the load timestamp."""
    return draft.write(
        DIMENSIONS[name].table, sort_by_key(name, with_loaded_at(members, draft))
    )


def members_by_code(release: Release, name: str) -> DataFrame:
    """Read a dimension with its warehouse keys mapped back to source codes."""
    return (
        KeyMap.of(release)
        .inverse()
        .on_members(name, release.read(DIMENSIONS[name].table))
    )


def facts_with_descriptions(release: Release, dim_names: Sequence[str]) -> DataFrame:
    """Join the facts for all years to the given dimensions' descriptions (area for districts)."""
    facts = release.read(FACT_TABLE)
    label_columns = []
    for dimension in map(DIMENSIONS.get, dim_names):
        label_columns.append(dimension.label or "area")
        members = release.read(dimension.table).select(dimension.key, label_columns[-1])
        facts = facts.join(
            members.toDF(dimension.fact_column, label_columns[-1]),
            dimension.fact_column,
        )
    return facts.select(*FACT_COLUMNS, *label_columns)


def stored_dimensions(release: Release) -> list[str]:
    """Return the names of the dimensions present in a release."""
    return [
        name for name, dimension in DIMENSIONS.items() if dimension.table in release
    ]


def all_members(release: Release) -> DataFrame:
    """Union the stored dimensions into ``dim_name``, ``member``, ``label`` and ``loaded_at``.

    ``member`` is the key cast to a string. A dimension without a required label uses its key as
    the ``label``.
    """
    return union_by_name(
        release.read(dimension.table).select(
            lit(name).alias("dim_name"),
            col(dimension.key).cast("string").alias("member"),
            col(dimension.label or dimension.key).cast("string").alias("label"),
            "loaded_at",
        )
        for name, dimension in DIMENSIONS.items()
        if dimension.table in release
    )


def _with_storage_columns(facts: DataFrame, draft: Draft) -> DataFrame:
    """Add the audit columns and the month partition column to the facts."""
    update_id = (
        col("update_id") if "update_id" in facts.columns else lit(None).cast("bigint")
    )
    return with_loaded_at(facts, draft).select(
        *FACT_COLUMNS,
        "loaded_at",
        lit(draft.marks[LOAD_NO]).alias(LOAD_NO),
        update_id.alias("update_id"),
        year_month_key("report_date").alias(FACT_PARTITION),
    )


def _partition_by_month(facts: DataFrame, draft: Draft) -> DataFrame:
    return rebalanced(_with_storage_columns(facts, draft), FACT_PARTITION)
