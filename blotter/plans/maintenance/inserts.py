"""Insert rows into the fact table, applying defaults and enforcing constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, when

from blotter.functions.logic import any_of
from blotter.operators.integrity import with_defaults
from blotter.operators.joins import join_letter_codes
from blotter.plans.warehouse.tables import LEDGER_NAMESPACE, append_facts
from blotter.schemas import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_DEFAULTS,
    FACT_SCHEMA,
    FACT_TABLE,
    REQUIRED_FACT_COLUMNS,
)
from blotter.sources.scratch import materialize
from blotter.sources.store import Release, Store

INSERTS_TABLE = f"{LEDGER_NAMESPACE}.inserts"


def evaluate_inserts(
    statements: DataFrame, facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply defaults and determine each statement's ``outcome`` as if executed sequentially.

    Order matters only among valid statements for the same key, where the first is kept. An
    aggregation finds it, so all statements are evaluated in one batch.
    """
    df = with_defaults(statements, col("named_columns"), FACT_SCHEMA, FACT_DEFAULTS)
    for name, dimension in DIMENSIONS.items():
        fk_col = dimension.fact_column
        members = (
            dimensions[name]
            .select(dimension.key, lit(True))
            .toDF(fk_col, f"{name}_member")
        )
        if dimension.lettered:
            df = join_letter_codes(df, members, fk_col, "insert_id", "left")
        else:
            # Safe to broadcast: four-digit codes limit a dimension to 10,000 rows.
            df = df.join(broadcast(members), fk_col, "left")
    violation = when(any_of(map(isnull, REQUIRED_FACT_COLUMNS)), "null_required").when(
        any_of(isnull(f"{name}_member") for name in DIMENSIONS), "unknown_member"
    )
    checked = materialize(
        df.select("insert_id", violation.alias("refusal"), *FACT_COLUMNS)
    )

    valid_inserts = checked.filter(isnull("refusal"))
    first_inserts = valid_inserts.groupBy("crime_key").agg(
        F.min("insert_id").alias("insert_id")
    )
    # When few keys are inserted, semi-joining first avoids shuffling all fact keys.
    existing_keys = facts.select("crime_key").join(
        first_inserts, "crime_key", "left_semi"
    )
    accepted = first_inserts.join(existing_keys, "crime_key", "left_anti").select(
        "insert_id", lit("inserted").alias("success")
    )
    outcome = coalesce("refusal", "success", lit("duplicate_key")).alias("outcome")
    return checked.join(accepted, "insert_id", "left").select(
        "insert_id", outcome, *FACT_COLUMNS
    )


def apply_inserts(store: Store, statements: DataFrame) -> Release:
    """Append accepted inserts to the fact table. The ledger makes reruns idempotent."""
    draft = store.draft()
    dimensions = {
        name: draft.read(dimension.table) for name, dimension in DIMENSIONS.items()
    }
    pending = draft.not_in(INSERTS_TABLE, statements, "insert_id")
    outcomes = evaluate_inserts(pending, draft.read(FACT_TABLE), dimensions)
    inserted = draft.append(INSERTS_TABLE, outcomes).filter(
        col("outcome") == "inserted"
    )
    if not inserted.isEmpty():
        append_facts(draft, inserted)
    return draft.publish()
