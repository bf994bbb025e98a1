"""Jobs that update an existing warehouse, and jobs that derive history from the change feed.

If the store has no warehouse yet, one is first built from the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.maintenance import cascades, feed, history, inserts, members, merges
from blotter.plans.reporting.model import ReportModel
from blotter.plans.warehouse.dimensions import INFERRED_DIMENSIONS
from blotter.plans.warehouse.key_map import KeyMap
from blotter.plans.warehouse.staging import stage
from blotter.plans.warehouse.tables import LOAD_NO
from blotter.plans.workspace import Workspace
from blotter.schemas import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, FOREIGN_KEYS
from blotter.sources.scratch import self_contained_step
from blotter.sources.store import Release

WEEKLY_CHANGES_TABLE = "audit.weekly_changes"
STATUS_HISTORY_TABLE = "history.report_status"

MAINTAINED_COLUMNS = (
    *(
        "crime_key",
        "report_date",
        "district",
        "main_crime",
        "location_type",
        "weapon",
        "status",
    ),
    *(
        "area",
        "crime_description",
        "crime_cluster",
        "sex_description",
        "ethnicity_description",
    ),
    *("loc_type_description", "weapon_description", "status_name"),
)


def insert_with_defaults(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending insert statements to the fact table.

    Omitted columns take their default values. Returns each statement as ``inserted``, or as
    rejected for a missing value, an unknown dimension member or a duplicate key.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    release = inserts.apply_inserts(
        workspace.warehouse(), workspace.input("fact_inserts")
    )
    return release.read(inserts.INSERTS_TABLE)


def cascade_key_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply dimension key updates and cascade them to the fact table.

    Requests are applied in order, so they can chain or swap keys. Returns each fact's seven foreign
    keys after the update, and whether any differs from its source code. Rejected requests are
    recorded in a ledger, and later merges still map source codes to their original members.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    release = cascades.apply_rekeys(
        workspace.warehouse(), workspace.input("dimension_edits")
    )
    foreign_keys = (name for name in FACT_COLUMNS if name in FOREIGN_KEYS.values())
    changed = KeyMap.of(release).inverse().touches_fact().alias("changed")
    return release.read(FACT_TABLE).select("crime_key", *foreign_keys, changed)


def cascade_member_deletes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply dimension member deletes while preserving referential integrity.

    Deleting a crime type cascades to its facts; any other member must be unreferenced by then.
    Returns each request's outcome with the counts of referencing and remaining facts.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    ledger = cascades.apply_deletes(
        workspace.warehouse(), workspace.input("dimension_edits")
    )
    return ledger.drop("member")


def diff_weekly_extracts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record the differences between two downloads of the recent extract.

    Returns one row per added, removed or changed report, listing the changed columns. A report that
    has become invalid is treated as removed.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    old_df, new_df = (
        stage(workspace.raw_reports([name])) for name in ("recent", "refreshed")
    )
    release = workspace.store.publish(
        {WEEKLY_CHANGES_TABLE: merges.diff_downloads(old_df, new_df)}
    )
    return release.read(WEEKLY_CHANGES_TABLE)


def merge_weekly_extract(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally merge this week's download into the fact table.

    The result matches a full rebuild, but unchanged facts keep their load timestamp. Returns the
    stored facts with the ``load_no`` that last wrote each row.
    """
    release = _merge_download(Workspace(spark, data_dir, store_dir))
    return release.read(FACT_TABLE).select(*FACT_COLUMNS, LOAD_NO)


def merge_report_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the fact table, applying the latest change for each report.

    Returns the stored facts with the ``update_id`` that wrote each row, if any. Invalid updates
    are quarantined.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    store = workspace.warehouse([FACT_TABLE])
    release = merges.merge_updates(store, workspace.input("report_updates"))
    return release.read(FACT_TABLE).select(*FACT_COLUMNS, "update_id")


def upsert_dimension_members(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert dimension members for new codes in the change feed.

    Existing members keep their labels. Returns all crime, district, location type and weapon
    members, with the first delivery date of each new member.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    draft = workspace.warehouse(
        DIMENSIONS[name].table for name in INFERRED_DIMENSIONS
    ).draft()
    upserts = merges.upserted_reports(workspace.input("report_updates"))
    with self_contained_step(spark):
        members.add_missing_members(draft, upserts)
    return members.list_members(draft.publish(), INFERRED_DIMENSIONS)


def maintain_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run weekly maintenance: update keys, merge the download and feed, and refresh the model.

    Each step is idempotent and reads the previous step's release. Returns the model's crimes with
    their current keys and labels. Key updates never change labels.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    store = workspace.warehouse()
    cascades.apply_rekeys(store, workspace.input("dimension_edits"))
    _merge_download(workspace)
    merged = merges.merge_updates(store, workspace.input("report_updates"))
    refreshed = ReportModel.from_warehouse(merged).publish(store)
    return ReportModel.published_in(refreshed).star(MAINTAINED_COLUMNS)


def status_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each report's status and crime code.

    Returns one row per report and version, each valid until the next begins. A withdrawal is a
    version with null values.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    versions = history.build_status_history(
        *_load_facts_and_updates(workspace, *history.TRACKED_COLUMNS)
    )
    return workspace.store.publish({STATUS_HISTORY_TABLE: versions}).read(
        STATUS_HISTORY_TABLE
    )


def restated_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each weekly delivery restates the published monthly counts.

    Returns one row per delivery and month whose crime or arrest count changed, with the new counts
    and the deltas.
    """
    workspace = Workspace(spark, data_dir)
    return history.compute_restatements(
        *_load_facts_and_updates(workspace, "report_date", "status")
    )


def days_to_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-arrest statistics for each crime type.

    Only reports that originate in the change feed are included, as only their full history is
    known. Returns the median, 90th percentile and mean days to arrest per crime code.
    """
    workspace = Workspace(spark, data_dir)
    columns = ("report_date", *history.TRACKED_COLUMNS)
    updates = feed.clean_updates(workspace.input("report_updates"), columns)
    return history.compute_days_to_arrest(workspace.extract_facts("crime_key"), updates)


def _merge_download(workspace: Workspace) -> Release:
    store = workspace.warehouse([FACT_TABLE])
    districts = (
        workspace.district_list()
        if DIMENSIONS["district"].table in store.current()
        else None
    )
    return merges.merge_download(
        store, workspace.raw_reports(["archive", "refreshed"]), districts
    )


def _load_facts_and_updates(
    workspace: Workspace, *columns: str
) -> tuple[DataFrame, DataFrame]:
    updates = feed.clean_updates(workspace.input("report_updates"), columns)
    return workspace.extract_facts("crime_key", *columns), updates
