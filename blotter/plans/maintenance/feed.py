"""Change feed of report upserts and withdrawals, which may arrive late or be duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from blotter.functions.parsing import REPORT_NUMBER
from blotter.functions.text import is_blank
from blotter.plans.warehouse import staging
from blotter.plans.warehouse.fact import cleaned
from blotter.schemas import FACT_COLUMNS

ENVELOPE = ("update_id", "changed_at", "delivered_on", "change_kind")

# A report's updates are applied in event-time order, regardless of delivery date.
UPDATE_ORDER = ("changed_at", "update_id")


def is_upsert() -> Column:
    return col("change_kind") == "upsert"


def is_usable() -> Column:
    """Check whether an update is a valid upsert or a withdrawal with a parseable report number."""
    has_valid_key = REPORT_NUMBER.accepts(col("dr_no"))
    return when(is_upsert(), staging.is_valid()).otherwise(has_valid_key)


def stage_updates(updates: DataFrame) -> DataFrame:
    """Return the envelope and staged columns of valid updates."""
    return updates.filter(is_usable()).select(*ENVELOPE, *staging.staged_columns())


def clean_updates(
    updates: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Return valid updates with their envelope, ``crime_key`` and ``columns`` cleaned as facts.

    The cleaned columns are null for withdrawals. Updates are not deduplicated.
    """
    cleaned_cols = (
        when(is_upsert(), cleaned(c)).alias(c) for c in columns if c != "crime_key"
    )
    return stage_updates(updates).select(*ENVELOPE, "crime_key", *cleaned_cols)


def unusable_updates(updates: DataFrame) -> DataFrame:
    """Return deduplicated invalid updates with their raw values and a rejection ``reason``."""
    withdrawal_reason = when(is_blank(col("dr_no")), "missing_key").otherwise(
        "malformed"
    )
    reason = when(is_upsert(), staging.invalid_reason()).otherwise(withdrawal_reason)
    return updates.filter(~is_usable()).distinct().withColumn("reason", reason)
