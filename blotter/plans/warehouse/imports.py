"""Import downloaded CSV extracts and the city's district list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blotter.errors import IntegrityError
from blotter.operators.integrity import primary_key_violations
from blotter.plans.warehouse.districts import cast_district_list, find_cast_failures
from blotter.schemas import EXTRACT_SCHEMA
from blotter.sources import downloads
from blotter.sources.csv_files import read_whole_files
from blotter.sources.scratch import self_contained_step
from blotter.sources.store import Store

IMPORTED_TABLE = "staging.imported_extracts"
BAD_RECORDS_TABLE = "quarantine.csv_records"
REJECTED_FILES_TABLE = "quarantine.csv_files"
DISTRICT_LIST_TABLE = "staging.district_list"
DISTRICT_VALUES_TABLE = "audit.district_list_values"


def import_records(
    store: Store, records: DataFrame, rejected_files: DataFrame | None = None
) -> DataFrame:
    """Publish and return valid parsed records as string columns, quarantining invalid ones."""
    tables = {
        IMPORTED_TABLE: records.filter("is_good").select("file_name", *EXTRACT_SCHEMA),
        BAD_RECORDS_TABLE: records.filter(~col("is_good")).select(
            "file_name", "line_text"
        ),
    }
    if rejected_files is not None:
        tables[REJECTED_FILES_TABLE] = rejected_files
    return store.publish(tables).read(IMPORTED_TABLE)


def import_downloads(
    store: Store, input_dir: str, skip_refused: bool = False
) -> DataFrame:
    """Recursively import the files in a directory, mapping columns by header name.

    A file with a missing or duplicate header fails the import. If ``skip_refused`` is set, it is
    skipped and recorded as rejected instead.
    """
    with self_contained_step(store.spark):
        layouts = downloads.read_layouts(store.spark, [input_dir])
        if not skip_refused:
            downloads.require_loadable(layouts)
        records = downloads.parse_downloads(
            read_whole_files(store.spark.read, input_dir), layouts
        )
        return import_records(store, records, downloads.get_rejected_files(layouts))


def import_district_list(store: Store, raw_df: DataFrame) -> DataFrame:
    """Publish and return the typed district list. Raise on duplicate or unparseable keys."""
    draft = store.draft()
    draft.write_all(
        {
            DISTRICT_LIST_TABLE: cast_district_list(raw_df),
            DISTRICT_VALUES_TABLE: find_cast_failures(raw_df),
        }
    )
    violation = primary_key_violations(
        draft.read(DISTRICT_LIST_TABLE), ["district"]
    ).first()
    if violation:
        raise IntegrityError(
            f"the list has {violation.rows} rows for district {violation.district}"
        )
    return draft.publish().read(DISTRICT_LIST_TABLE)
