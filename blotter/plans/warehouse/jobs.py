"""Jobs that import, stage and publish the warehouse.

Jobs that build a single table write it to the ``staging`` namespace. Only a rebuild replaces the
warehouse itself, because its constraints can only be validated across all eight tables.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from blotter.functions.dates import month_start
from blotter.operators.joins import union_by_name
from blotter.plans.warehouse import districts, imports, staging, tables
from blotter.plans.warehouse.constraints import WarehouseStats
from blotter.plans.warehouse.dimensions import INFERRED_DIMENSIONS
from blotter.plans.warehouse.fact import clean_reports, is_arrest
from blotter.plans.warehouse.rebuild import QUARANTINE_TABLE, Rebuild
from blotter.plans.workspace import Workspace
from blotter.schemas import EXTRACT_SCHEMA, FACT_TABLE, WAREHOUSE_TABLES
from blotter.sources import csv_files
from blotter.sources.scratch import scratch_path, self_contained_step

STAGED_TABLE = "staging.reports"
STAGED_FACT_TABLE = "staging.crimes_fact"


def import_csv_extracts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load CSV downloads into staging as strings, deferring all type casting.

    Returns the valid records with their file name. Lines with an unclosed quote or the wrong number
    of fields are quarantined. Files in ``csv_dir`` are mapped by header name, and a missing header
    fails the job. Without it, the files stored line by line in ``extract_lines`` are mapped by
    column position.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    if csv_dir:
        return imports.import_downloads(workspace.store, csv_dir)
    download_dir = scratch_path(spark, "downloads")
    csv_files.write_split_files(workspace.input("extract_lines"), download_dir)
    lines_df = csv_files.read_split_files(spark.read, download_dir)
    return imports.import_records(
        workspace.store, csv_files.parse_records(lines_df, EXTRACT_SCHEMA)
    )


def load_warehouse_from_downloads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from CSV downloads with any number and order of columns.

    Reads the files in ``csv_dir``, or else those stored line by line in ``download_lines``. Files
    with a missing or duplicate header, malformed records and rejected reports are quarantined, and
    the rest still loads. Returns the published facts with their area and three descriptions.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    if not csv_dir:
        csv_dir = scratch_path(spark, "downloads")
        csv_files.write_whole_files(workspace.input("download_lines"), csv_dir)
    records_df = imports.import_downloads(workspace.store, csv_dir, skip_refused=True)
    raw_df = records_df.withColumnRenamed("file_name", "extract_name")
    release = Rebuild(workspace.store, raw_df, workspace.district_list()).finish()
    return tables.facts_with_descriptions(
        release, ("district", "crime", "location_type", "weapon")
    )


def import_district_lookup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cast the city's district list to its target types and store it.

    Returns one row per district. Values that fail to cast become null and are recorded in an audit
    table; a duplicate district fails the job.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return imports.import_district_list(
        workspace.store, workspace.input("reporting_districts")
    )


def stage_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the two extracts into one typed row per report number.

    This is the shared input of the fact and dimension tables. Values are not cleaned yet.
    Invalid rows and report numbers with conflicting rows are quarantined.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    raw_df = workspace.raw_reports()
    with self_contained_step(spark):
        validated_df = staging.judge_extracts(raw_df)
        staged_df = staging.get_accepted_reports(validated_df)
        rejected_df = staging.refused_rows(validated_df)
        release = workspace.store.publish(
            {STAGED_TABLE: staged_df, QUARANTINE_TABLE: rejected_df}
        )
    return release.read(STAGED_TABLE)


def build_crime_fact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build only the fact table, so it can be inspected without modifying the warehouse.

    Returns one row per accepted report across all years, with codes cleaned and streets normalized.
    The primary key and required columns are validated before the table is published.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    raw_df = workspace.raw_reports()
    draft = workspace.store.draft()
    with self_contained_step(spark):
        validated_df = staging.judge_extracts(raw_df)
        facts_df = clean_reports(staging.get_accepted_reports(validated_df))
        rejected_df = staging.refused_rows(validated_df)
        draft.write_all({STAGED_FACT_TABLE: facts_df, QUARANTINE_TABLE: rejected_df})
    stored_df = draft.read(STAGED_FACT_TABLE)
    WarehouseStats(stored_df, fact_table=STAGED_FACT_TABLE).require_sound()
    draft.publish()
    return stored_df


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Atomically replace the whole star schema if all constraint checks pass.

    Returns row counts, key statistics and load times for the eight stored tables. Pass the
    scheduler's ``run_id`` so that a retry reuses the tables that were already written.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    rebuild = Rebuild(
        workspace.store, workspace.raw_reports(), workspace.district_list(), run_id
    )
    rebuild.finish()
    return rebuild.inspection.summary()


def restart_warehouse_rebuild(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Simulate an interrupted rebuild, resume it, and report what readers see in each phase.

    The simulation uses an isolated store, seeded with a warehouse built from the archive only. The
    rebuild from both extracts is interrupted after ``stop_after`` of its eight tables.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store
    district_list = workspace.district_list()
    run_id = uuid4().hex
    raw_df = workspace.raw_reports()
    Rebuild(store, workspace.raw_reports(["archive"]), district_list).finish()

    Rebuild(store, raw_df, district_list, run_id).write(WAREHOUSE_TABLES[:stop_after])
    releases_by_phase = {"stopped": store.current()}
    Rebuild(store, raw_df, district_list, run_id).finish()
    releases_by_phase["restarted"] = store.current()
    return union_by_name(
        WarehouseStats.of(release)
        .summary()
        .select(lit(phase).alias("phase"), "table_name", "row_count", "used_keys")
        for phase, release in releases_by_phase.items()
    )


def weekly_full_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from this week's download of the open extract.

    The source revises historical reports, so the result compares monthly fact and arrest counts
    before and after the refresh.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    store = workspace.store
    district_list = workspace.district_list()
    old_release = store.current()
    if FACT_TABLE not in old_release:
        old_release = Rebuild(
            store, workspace.raw_reports(), district_list, run_id
        ).finish()
    refreshed_df = workspace.raw_reports(["archive", "refreshed"])
    new_release = Rebuild(store, refreshed_df, district_list, run_id).finish()

    is_after = col("is_after")
    facts_df = union_by_name(
        release.read(FACT_TABLE).withColumn("is_after", lit(release is new_release))
        for release in (old_release, new_release)
    )
    return facts_df.groupBy(month_start("report_date").alias("month_start")).agg(
        count_if(~is_after).alias("facts_before"),
        count_if(is_after).alias("facts_after"),
        count_if(~is_after & is_arrest()).alias("arrests_before"),
        count_if(is_after & is_arrest()).alias("arrests_after"),
    )


def district_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the district number ranges used to assign unlisted districts to an area and bureau.

    Returns one row per area and bureau: its listed districts, their range widened to whole
    hundreds, and the unlisted districts and reports within that range. Ranges can overlap.
    """
    profile = Workspace(spark, data_dir).profile(["district"])
    return districts.block_coverage(profile.cleaned("district"), profile.district_list)


def dim_district(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the district dimension: area, bureau and shapes for each listed or reported district.

    The district list is incomplete, so an unlisted district inherits from the block that contains
    its number, if exactly one does. District 0 represents a missing district.
    """
    return _stage_dimension(Workspace(spark, data_dir, store_dir), "district")


def dim_crime(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the crime dimension using the most frequent description of each code.

    The source has no crime lookup table and its descriptions change over time. Codes with multiple
    descriptions or none are written to an audit table.
    """
    return _stage_dimension(Workspace(spark, data_dir, store_dir), "crime")


def dim_ethnicity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the ethnicity dimension by mapping the victim descent codes in use to labels.

    An unrecognized code keeps its own row and, like X, gets the label ``Unknown``.
    """
    return _stage_dimension(Workspace(spark, data_dir, store_dir), "ethnicity")


def dim_sex(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the victim sex dimension from the codes in use: M, F, and X for anything else."""
    return _stage_dimension(Workspace(spark, data_dir, store_dir), "sex")


def dim_location_type(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the location type dimension using the most frequent description of each code.

    Codes that never have a description are omitted, because their facts map to member 0.
    """
    return _stage_dimension(Workspace(spark, data_dir, store_dir), "location_type")


def dim_weapon(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the weapon dimension using the most frequent description of each code.

    Codes that never have a description are omitted, because their facts map to member 0.
    """
    return _stage_dimension(Workspace(spark, data_dir, store_dir), "weapon")


def dim_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the status dimension, splitting each status in use into outcome and adult/juvenile."""
    return _stage_dimension(Workspace(spark, data_dir, store_dir), "status")


def _stage_dimension(workspace: Workspace, dim_name: str) -> DataFrame:
    table = f"staging.dim_{dim_name}"
    with self_contained_step(workspace.spark):
        profile = workspace.profile([dim_name])
        outputs = {table: tables.sort_by_key(dim_name, profile.dimension(dim_name))}
        if dim_name in INFERRED_DIMENSIONS:
            outputs[f"audit.{dim_name}_findings"] = profile.findings([dim_name])
        return workspace.store.publish(outputs).read(table)
