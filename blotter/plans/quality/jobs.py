"""Data quality jobs for the extracts, and integrity checks for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from blotter.plans.quality import raw_checks, repairs
from blotter.plans.warehouse import dimensions, staging
from blotter.plans.warehouse.constraints import WarehouseStats
from blotter.plans.warehouse.rebuild import QUARANTINE_TABLE
from blotter.plans.workspace import Workspace
from blotter.schemas import DIMENSIONS
from blotter.sources.scratch import self_contained_step

BALANCE_TABLE = "audit.row_balance"


def quarantine_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected raw rows so they can be sent back to the source.

    Returns each rejected row unchanged, with its first matching rejection reason and its malformed
    columns. Fails unless the rejected, accepted and duplicate row counts reconcile with the input.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    raw = workspace.raw_reports()
    draft = workspace.store.draft()
    with self_contained_step(spark):
        validated = staging.judge_extracts(raw, ["crime_key"])
        rejected = draft.write(QUARANTINE_TABLE, staging.refused_rows(validated))
        reconciliation = draft.write(
            BALANCE_TABLE, staging.row_balance(raw, validated, rejected)
        )
    staging.require_row_balance(reconciliation)
    return draft.publish().read(QUARANTINE_TABLE)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and unparseable report numbers in the raw extracts.

    Returns one row per duplicated number, and one for all unparseable numbers. ``versions``
    distinguishes exact duplicates from conflicting rows.
    """
    return raw_checks.find_duplicate_keys(Workspace(spark, data_dir).raw_reports())


def check_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, malformed and distinct values in each raw column.

    Returns one row per extract and column, flagging the columns that the fact table requires.
    """
    return raw_checks.profile_columns(Workspace(spark, data_dir).raw_reports())


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area, crime, location type and weapon codes with conflicting source labels.

    Returns one row per conflicting code and label, with its raw row count in each extract to help
    distinguish a label change from a typo.
    """
    return raw_checks.find_label_conflicts(Workspace(spark, data_dir).raw_reports())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that would violate a foreign key if the load did not repair them.

    Returns one row per relationship and unmatched code, including null, with the count and date
    range of its reports.
    """
    workspace = Workspace(spark, data_dir)
    staged = workspace.staged(*repairs.ORPHAN_CHECK_COLUMNS)
    return repairs.find_orphan_codes(staged, workspace.district_list())


def check_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the stored warehouse's key and not-null constraints, for example after a merge.

    Returns one row per constraint with the number of violating rows.
    """
    store = Workspace(spark, data_dir, store_dir).warehouse()
    return WarehouseStats.of(store.current()).constraints()


def check_exported_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate an external warehouse's key and not-null constraints before use or migration.

    Reads the fact table from ``stored_facts`` and the unioned dimensions from ``stored_members``.
    Returns one row per constraint with the number of violating rows.
    """
    workspace = Workspace(spark, data_dir)
    has_letter_key = col("dim_name").isin(
        [name for name in DIMENSIONS if DIMENSIONS[name].lettered]
    )
    key = when(has_letter_key, col("letter_key")).otherwise(
        col("number_key").cast("string")
    )
    members = workspace.input("stored_members").withColumn("member", key)
    return WarehouseStats(
        workspace.input("stored_facts"), members, list(DIMENSIONS)
    ).constraints()


def audit_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label conflicts that the load must resolve, and the codes it cannot map.

    Returns the same findings that a rebuild stores, without running one.
    """
    return Workspace(spark, data_dir).profile(dimensions.INFERRED_DIMENSIONS).findings()


def audit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how much cleaning each year's reports need.

    Returns one row per year and cleaning rule with the count and share of affected reports. A
    rising share indicates declining source data quality.
    """
    raw = Workspace(spark, data_dir).raw_reports()
    return repairs.count_repairs(staging.stage(raw, repairs.REPAIRED_COLUMNS))


def area_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose stated area differs from their district's area.

    The model looks up the area by district. Returns one row per district and mismatched area,
    with its share of the district's reports.
    """
    workspace = Workspace(spark, data_dir)
    staged = staging.stage(
        workspace.raw_reports(), ["report_date", "area_code", "district"]
    )
    return repairs.find_area_mismatches(staged, workspace.district_list())
