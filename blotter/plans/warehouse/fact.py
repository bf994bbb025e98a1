"""Cleaning rules that transform staged reports into fact rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, trim, when

from blotter import rules
from blotter.functions.labels import decode
from blotter.functions.parsing import COORDINATE
from blotter.functions.text import collapsed_title_case, normalise_code
from blotter.plans.warehouse.staging import stage
from blotter.schemas import FACT_COLUMNS

# Rules and saved filters reference these dimensions' members by source code, so measures must
# use the source codes even if the members have since been assigned different keys.
RULE_DIMENSIONS = ("status", "weapon", "ethnicity", "sex")

# Code columns that are treated as unknown when their description column is null.
_DESCRIPTIONS = {"location_type": "location_type_name", "weapon": "weapon_name"}


def _clean_district(code: Column) -> Column:
    return coalesce(code, lit(rules.UNKNOWN_CODE).cast("smallint"))


def _clean_age(age: Column) -> Column:
    return when(age != rules.MISSING_AGE, F.abs(age))


def _clean_sex(code: Column) -> Column:
    code = normalise_code(code)
    return when(code.isin(*rules.SEX_LABELS), code).otherwise(rules.UNKNOWN_LETTER)


def _clean_ethnicity(code: Column) -> Column:
    code = normalise_code(code)
    return when(code != rules.MISSING_ETHNICITY, code).otherwise(rules.UNKNOWN_LETTER)


def _clean_described_code(code: Column, description: str) -> Column:
    unknown = lit(rules.UNKNOWN_CODE).cast("smallint")
    return coalesce(when(isnotnull(description), code), unknown)


def _clean_status(code: Column) -> Column:
    return decode(normalise_code(code), rules.STATUS_KEYS, rules.UNKNOWN_STATUS).cast(
        "smallint"
    )


def _clean_coordinate(text: Column) -> Column:
    return when(trim(text) != rules.MISSING_COORDINATE, COORDINATE.convert(text))


_CLEANING_RULES: dict[str, Callable[[Column], Column]] = {
    "district": _clean_district,
    "victim_age": _clean_age,
    "victim_sex": _clean_sex,
    "victim_ethnicity": _clean_ethnicity,
    "location_type": partial(
        _clean_described_code, description=_DESCRIPTIONS["location_type"]
    ),
    "weapon": partial(_clean_described_code, description=_DESCRIPTIONS["weapon"]),
    "status": _clean_status,
    "rounded_street": collapsed_title_case,
    "cross_street": collapsed_title_case,
    "latitude": _clean_coordinate,
    "longitude": _clean_coordinate,
}


def cleaned(name: str) -> Column:
    """Apply the cleaning rule for a staged column. Columns without a rule are unchanged."""
    return _CLEANING_RULES[name](col(name)) if name in _CLEANING_RULES else col(name)


def clean_reports(
    staged_df: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Select and clean the given columns, defaulting to the fourteen fact columns.

    Unresolvable codes map to their dimension's unknown member, so no join is needed to repair
    orphaned foreign keys and downstream joins never drop fact rows.
    """
    return staged_df.select(*(cleaned(name).alias(name) for name in columns))


def stage_and_clean(
    raw_df: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Return the given cleaned columns, staging only the source columns they depend on."""
    descriptions = [_DESCRIPTIONS[name] for name in columns if name in _DESCRIPTIONS]
    return clean_reports(
        stage(raw_df, list(dict.fromkeys([*columns, *descriptions]))), columns
    )


def is_arrest() -> Column:
    """Return whether the crime resulted in an arrest."""
    return col("status") <= rules.LAST_ARREST_STATUS


def is_juvenile_arrest() -> Column:
    """Return whether the crime resulted in a juvenile arrest."""
    return col("status") == rules.JUVENILE_ARREST_STATUS


def is_firearm() -> Column:
    """Return whether the weapon used is a firearm."""
    return col("weapon").isin(*rules.FIREARM_CODES)
