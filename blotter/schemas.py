"""Input schemas and star schema definitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from blotter import rules

# Maps the twenty extract columns, in source order, to their staging names.
STAGED_NAMES = {
    "dr_no": "crime_key",
    "date_rptd": "report_date",
    "area": "area_code",
    "area_name": "area_name",
    "rpt_dist_no": "district",
    "crm_cd": "main_crime",
    "crm_cd_desc": "crime_name",
    "vict_age": "victim_age",
    "vict_sex": "victim_sex",
    "vict_descent": "victim_ethnicity",
    "premis_cd": "location_type",
    "premis_desc": "location_type_name",
    "weapon_used_cd": "weapon",
    "weapon_desc": "weapon_name",
    "status_cd": "status",
    "status_desc": "status_name",
    "street_location": "rounded_street",
    "cross_street": "cross_street",
    "lat": "latitude",
    "lon": "longitude",
}

EXTRACT_SCHEMA = dict.fromkeys(STAGED_NAMES, "string")
STAGED_COLUMNS = tuple(STAGED_NAMES.values())

# Maps the headers in the city's CSV downloads to input column names.
SOURCE_HEADERS = {
    "DR_NO": "dr_no",
    "Date Rptd": "date_rptd",
    "AREA": "area",
    "AREA NAME": "area_name",
    "Rpt Dist No": "rpt_dist_no",
    "Crm Cd": "crm_cd",
    "Crm Cd Desc": "crm_cd_desc",
    "Vict Age": "vict_age",
    "Vict Sex": "vict_sex",
    "Vict Descent": "vict_descent",
    "Premis Cd": "premis_cd",
    "Premis Desc": "premis_desc",
    "Weapon Used Cd": "weapon_used_cd",
    "Weapon Desc": "weapon_desc",
    "Status": "status_cd",
    "Status Desc": "status_desc",
    "LOCATION": "street_location",
    "Cross Street": "cross_street",
    "LAT": "lat",
    "LON": "lon",
    "REPDIST": "repdist",
    "PREC": "prec",
    "BUREAU": "bureau",
    "Shape__Area": "shape_area",
    "Shape__Length": "shape_length",
}

FACT_SCHEMA = {
    "crime_key": "bigint",
    "report_date": "date",
    "district": "smallint",
    "main_crime": "smallint",
    "victim_age": "smallint",
    "victim_sex": "string",
    "victim_ethnicity": "string",
    "location_type": "smallint",
    "weapon": "smallint",
    "status": "smallint",
    "rounded_street": "string",
    "cross_street": "string",
    "latitude": "float",
    "longitude": "float",
}
FACT_COLUMNS = tuple(FACT_SCHEMA)

UPDATE_SCHEMA = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "delivered_on": "date",
    "change_kind": "string",
    **EXTRACT_SCHEMA,
}

LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

INPUT_SCHEMAS = {
    "reports_archive": EXTRACT_SCHEMA,
    "reports_recent": EXTRACT_SCHEMA,
    "reports_refreshed": EXTRACT_SCHEMA,
    "report_updates": UPDATE_SCHEMA,
    "extract_lines": LINE_SCHEMA,
    "download_lines": LINE_SCHEMA,
    "fact_inserts": {
        "insert_id": "bigint",
        "named_columns": "array<string>",
        **FACT_SCHEMA,
    },
    "stored_facts": {**FACT_SCHEMA, "loaded_at": "timestamp_ntz"},
    "stored_members": {
        "dim_name": "string",
        "number_key": "smallint",
        "letter_key": "string",
        "label": "string",
        "loaded_at": "timestamp_ntz",
    },
    "reporting_districts": dict.fromkeys(
        ("repdist", "prec", "bureau", "shape_area", "shape_length"), "string"
    ),
    "dimension_edits": {
        "edit_id": "bigint",
        "dim_name": "string",
        "edit_kind": "string",
        "old_key": "string",
        "new_key": "string",
    },
    "report_selections": {
        "selection_id": "bigint",
        "date_from": "date",
        "date_to": "date",
        "areas": "array<string>",
        "clusters": "array<string>",
        "victim_sexes": "array<string>",
        "top_n_areas": "int",
        "top_n_crimes": "int",
    },
    "measure_questions": {
        "question_id": "bigint",
        "measures": "array<string>",
        "group_by": "array<string>",
        "time_grain": "string",
        "date_from": "date",
        "date_to": "date",
        "filters": "array<struct<column_name:string,members:array<string>>>",
        "top_n": "int",
    },
    "dashboard_visuals": {
        "visual_id": "bigint",
        "page_name": "string",
        "visual_name": "string",
        "measures": "array<string>",
        "group_by": "array<string>",
        "time_grain": "string",
    },
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its relationship to the fact table.

    Attributes:
        table: Qualified table name, as ``namespace.name``.
        key: Primary key column.
        fact_column: Foreign key column in the fact table.
        label: Required description column, if any.
        unknown: Key of the unknown member, also used as the foreign key's default.
        lettered: Whether keys are alphabetic. Otherwise the source codes are numeric with up to
            four digits, so the table cannot exceed 10,000 rows.
    """

    table: str
    key: str
    fact_column: str
    label: str | None = None
    unknown: int | str | None = None
    lettered: bool = False


DIMENSIONS = {
    "crime": Dimension(
        table="crime.crimes_dim",
        key="crime",
        fact_column="main_crime",
        label="crime_name",
    ),
    "status": Dimension(
        table="crime.investigation_status",
        key="status",
        fact_column="status",
        label="status_name",
        unknown=rules.UNKNOWN_STATUS,
    ),
    "district": Dimension(
        table="location.district",
        key="district",
        fact_column="district",
        unknown=rules.UNKNOWN_CODE,
    ),
    "location_type": Dimension(
        table="location.location_type",
        key="location_type",
        fact_column="location_type",
        label="loc_type_description",
        unknown=rules.UNKNOWN_CODE,
    ),
    "ethnicity": Dimension(
        table="victim.ethnicity",
        key="victim_ethnicity",
        fact_column="victim_ethnicity",
        label="ethnicity_description",
        unknown=rules.UNKNOWN_LETTER,
        lettered=True,
    ),
    "sex": Dimension(
        table="victim.sex",
        key="victim_sex",
        fact_column="victim_sex",
        label="sex_description",
        unknown=rules.UNKNOWN_LETTER,
        lettered=True,
    ),
    "weapon": Dimension(
        table="weapon.weapon",
        key="weapon",
        fact_column="weapon",
        label="weapon_description",
        unknown=rules.UNKNOWN_CODE,
    ),
}

FACT_TABLE = "crime.crimes_fact"
WAREHOUSE_TABLES = (FACT_TABLE, *(dimension.table for dimension in DIMENSIONS.values()))

FOREIGN_KEYS = {name: dimension.fact_column for name, dimension in DIMENSIONS.items()}
REQUIRED_FACT_COLUMNS = ("crime_key", "report_date", *FOREIGN_KEYS.values())
FACT_DEFAULTS = {
    dimension.fact_column: dimension.unknown for dimension in DIMENSIONS.values()
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
