"""Lookup tables: warehouse dimensions with the labels that reports group and filter by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, upper, when

from blotter import rules
from blotter.functions.labels import (
    map_code_to_group,
    isin_ignore_case,
    label_by_keyword,
)
from blotter.functions.text import replace_all
from blotter.plans.warehouse.fact import is_arrest, is_firearm
from blotter.schemas import DIMENSIONS

LOOKUP_COLUMNS = {
    "district": ("area", "bureau", "bureau_upper"),
    "crime": ("crime_description", "crime_cluster", "violent"),
    "sex": ("sex_description", "sex_description_upper"),
    "ethnicity": ("ethnicity_description", "ethnicity_group"),
    "location_type": ("loc_type_description",),
    "weapon": ("weapon_description", "weapon_type"),
    "status": ("status_name", "person_type", "arrest"),
}

# Display names that differ from the title-cased column name.
_DISPLAY_NAMES = {
    "bureau": "Bureau (Lowercase)",
    "bureau_upper": "Bureau (Uppercase)",
    "sex_description": "Sex Description (Proper)",
    "sex_description_upper": "Sex Description (Uppercase)",
    "loc_type_description": "Loc. Type Description",
    "calendar_date": "Date",
    "calendar_year": "Year",
    "calendar_quarter": "Quarter",
    "calendar_month": "Month",
}


def _label_districts(members: DataFrame) -> DataFrame:
    first_word = substring_index("bureau", " ", 1)
    return members.withColumns(
        {"bureau": first_word, "bureau_upper": upper(first_word)}
    )


def _label_crimes(members: DataFrame) -> DataFrame:
    description = replace_all(col("crime_name"), rules.SHORT_CRIME_NAMES)
    cluster = label_by_keyword(col("crime_description"), rules.CLUSTER_KEYWORDS)
    is_violent = isin_ignore_case(col("crime_cluster"), rules.VIOLENT_CLUSTERS)
    return (
        members.withColumn("crime_description", description)
        .withColumn("crime_cluster", cluster)
        .withColumn(
            "violent", when(is_violent, rules.VIOLENT).otherwise(rules.NON_VIOLENT)
        )
    )


def _label_sexes(members: DataFrame) -> DataFrame:
    return members.withColumn("sex_description_upper", upper("sex_description"))


def _label_ethnicities(members: DataFrame) -> DataFrame:
    group = map_code_to_group(
        col("victim_ethnicity"), rules.ETHNICITY_GROUPS, rules.OTHER_ETHNICITIES
    )
    return members.withColumn("ethnicity_group", group)


def _label_weapons(members: DataFrame) -> DataFrame:
    weapon_type = when(is_firearm(), rules.FIREARM).otherwise(rules.NO_FIREARM)
    return members.withColumn("weapon_type", weapon_type)


def _label_statuses(members: DataFrame) -> DataFrame:
    arrest_label = when(is_arrest(), rules.ARREST).otherwise(rules.NO_ARREST)
    return members.withColumns(
        {"person_type": upper("person_type"), "arrest": arrest_label}
    )


_LABEL_FUNCTIONS = {
    "district": _label_districts,
    "crime": _label_crimes,
    "sex": _label_sexes,
    "ethnicity": _label_ethnicities,
    "weapon": _label_weapons,
    "status": _label_statuses,
}


def build_lookup(name: str, members: DataFrame) -> DataFrame:
    """Build the lookup table of a dimension's key and labels.

    Labelling rules are applied here, once per dimension member, and never to the fact rows.
    """
    labelled = _LABEL_FUNCTIONS[name](members) if name in _LABEL_FUNCTIONS else members
    return labelled.select(DIMENSIONS[name].key, *LOOKUP_COLUMNS[name])


def with_display_names(df: DataFrame) -> DataFrame:
    """Rename columns to their display names. Apply this last, as some names contain dots."""
    return df.toDF(
        *(
            _DISPLAY_NAMES.get(name, name.replace("_", " ").title())
            for name in df.columns
        )
    )
