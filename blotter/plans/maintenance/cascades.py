"""Rekey and delete dimension members, cascading the changes to the fact table.

Requests have sequential semantics, but their net effect is computed from the requests alone, so
each affected monthly partition is rewritten once. Ledgers make requests idempotent.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    broadcast,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from blotter.concurrency import map_concurrently
from blotter.functions.parsing import CODE
from blotter.operators.changes import rewrite_partitions
from blotter.operators.dedupe import latest_per_key
from blotter.operators.integrity import aggregate_by_foreign_keys
from blotter.operators.joins import union_by_name
from blotter.plans.warehouse.constraints import WarehouseStats
from blotter.plans.warehouse.key_map import Key, KeyMap, parse_key
from blotter.plans.warehouse.tables import (
    KEY_LEDGER_NAMESPACE,
    LEDGER_NAMESPACE,
    all_members,
    sort_by_key,
)
from blotter.schemas import DIMENSIONS, FACT_TABLE, FOREIGN_KEYS
from blotter.sources.scratch import materialize, self_contained_step
from blotter.sources.store import Release, Store, in_file_order

REKEYS_TABLE = f"{KEY_LEDGER_NAMESPACE}.rekeys"
DELETES_TABLE = f"{LEDGER_NAMESPACE}.deletes"

_MEMBER_KEY = ["dim_name", "member"]
_STRING_KEY_DIMENSIONS = [
    name for name, dimension in DIMENSIONS.items() if dimension.lettered
]

# Deletes from this dimension cascade to the facts. All others behave as ON DELETE RESTRICT.
CASCADE_DIMENSION = "crime"


def evaluate_rekeys(edits: DataFrame, members: DataFrame) -> DataFrame:
    """Return each rekey request's ``outcome`` and, if applied, its member's original key.

    Key availability depends on every earlier request for that dimension, so one task per dimension
    replays them in order. Its state holds only the keys in use, at most 10,000 per dimension.
    """
    requests = edits.select(
        "edit_id",
        "dim_name",
        "old_key",
        "new_key",
        _normalize_key(col("old_key")).alias("member"),
        _normalize_key(col("new_key")).alias("new_member"),
    )
    existing = members.select(
        "dim_name", _normalize_key(col("member")).alias("member")
    ).dropna()
    sorted_df = (
        union_by_name([existing, requests])
        .repartition("dim_name")
        .sortWithinPartitions("dim_name", asc_nulls_first("edit_id"))
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def replay_requests(batches):
        original_keys = {}

        def apply_request(dim_name, member, edit_id, new_member, **_):
            old_key = (dim_name, member)
            new_key = (dim_name, new_member)
            if edit_id is None:
                original_keys[old_key] = member
                return None, None
            if member is None or new_member is None:
                return "malformed_key", None
            if old_key not in original_keys:
                return "not_found", None
            if new_key in original_keys:
                return "key_taken", None
            original_keys[new_key] = original_keys.pop(old_key)
            return "applied", original_keys[new_key]

        for batch in batches:
            results = [apply_request(**row) for row in batch.to_pylist()]
            for name, values in zip(("outcome", "first_key"), zip(*results)):
                batch = batch.append_column(name, pa.array(values, pa.string()))
            yield batch

    schema = f"{sorted_df.schema.toDDL()}, outcome string, first_key string"
    return sorted_df.mapInArrow(replay_requests, schema).filter(isnotnull("outcome"))


def apply_rekeys(store: Store, edits: DataFrame) -> Release:
    """Apply pending rekeys and publish, rewriting only the affected partitions and dimensions."""
    draft = store.draft()
    pending = draft.not_in(
        REKEYS_TABLE, edits.filter(col("edit_kind") == "rekey"), "edit_id"
    )
    outcomes = draft.append(REKEYS_TABLE, evaluate_rekeys(pending, all_members(draft)))
    applied = outcomes.filter(col("outcome") == "applied")
    latest_rekeys = latest_per_key(applied, ["dim_name", "first_key"], ["edit_id"])

    rekeys, key_map = KeyMap(), KeyMap.of(draft)
    for name, changes in _collect_key_changes(
        latest_rekeys, "first_key", "new_member"
    ).items():
        rekeys, key_map = rekeys.with_keys(name, changes), key_map.after(name, changes)
    key_map.keep_in(draft)

    def rekey_dimension(name: str) -> None:
        members = rekeys.on_members(name, draft.read(DIMENSIONS[name].table))
        draft.write(DIMENSIONS[name].table, sort_by_key(name, members))

    if rekeys.moves:
        map_concurrently(store.spark, rekey_dimension, rekeys.moves)
        affected = draft.read(FACT_TABLE).filter(rekeys.touches_fact())
        written = rewrite_partitions(
            draft, FACT_TABLE, affected, rekeys.on_facts, in_file_order
        )
        WarehouseStats.of(draft, written).require_sound()
    return draft.publish()


def evaluate_deletes(
    edits: DataFrame, members: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each delete request's ``outcome`` with its referencing and remaining fact counts.

    A fact is removed by the first delete request for its crime type. Counting facts per member and
    removing request in a single pass is enough to evaluate every request, whatever precedes it.
    """
    old_key = col("old_key")
    edit_id = col("edit_id")
    member = when(col("dim_name").isin(_STRING_KEY_DIMENSIONS), old_key).otherwise(
        _normalize_key(old_key)
    )
    requests = edits.select("edit_id", "dim_name", "old_key", member.alias("member"))

    cascade_key = DIMENSIONS[CASCADE_DIMENSION].fact_column
    removals = (
        requests.filter(col("dim_name") == CASCADE_DIMENSION)
        .groupBy(col("member").try_cast("smallint").alias(cascade_key))
        .agg(F.min(edit_id).alias("removed_at"))
    )
    # There are at most 10,000 crime codes, which bounds the broadcast and each collected list.
    joined = facts.join(broadcast(removals), cascade_key, "left")
    n_facts = count("*").alias("facts")
    usage = materialize(
        aggregate_by_foreign_keys(joined, FOREIGN_KEYS, n_facts, by=["removed_at"])
    )
    removal_counts = collect_list(struct("removed_at", "facts")).alias("fates")
    all_counts = (
        usage.filter(col("dim_name") == CASCADE_DIMENSION).agg(removal_counts).scalar()
    )

    def count_remaining(counts_col: str, after_request: bool) -> Column:
        def add(acc: Column, entry: Column) -> Column:
            removed = (
                entry.removed_at <= edit_id
                if after_request
                else entry.removed_at < edit_id
            )
            return acc + when(removed, 0).otherwise(entry.facts)

        return zeroifnull(aggregate(counts_col, lit(0).cast("bigint"), add))

    ref_counts = (
        requests.join(
            members.select(*_MEMBER_KEY, lit(True).alias("existed")),
            _MEMBER_KEY,
            "left",
        )
        .join(usage.groupBy(*_MEMBER_KEY).agg(removal_counts), _MEMBER_KEY, "left")
        .withColumn("referring_facts", count_remaining("fates", after_request=False))
    )
    can_delete = col("existed") & (
        (col("dim_name") == CASCADE_DIMENSION) | (col("referring_facts") == 0)
    )
    deletions = (
        ref_counts.filter(can_delete)
        .groupBy(*_MEMBER_KEY)
        .agg(F.min(edit_id).alias("deleted_at"))
    )
    outcome = (
        when(isnull("existed") | (edit_id > col("deleted_at")), "not_found")
        .when(edit_id == col("deleted_at"), "deleted")
        .otherwise("refused")
    )
    return (
        ref_counts.join(deletions, _MEMBER_KEY, "left")
        .withColumn("all_fates", all_counts)
        .select(
            *requests.columns,
            outcome.alias("outcome"),
            "referring_facts",
            count_remaining("all_fates", after_request=True).alias("facts_left"),
        )
    )


def apply_deletes(store: Store, edits: DataFrame) -> DataFrame:
    """Apply pending deletes, publish, and return the ledger of all delete requests."""
    draft = store.draft()
    facts = draft.read(FACT_TABLE)
    pending = draft.not_in(
        DELETES_TABLE, edits.filter(col("edit_kind") == "delete"), "edit_id"
    )
    with self_contained_step(store.spark):
        outcomes = draft.append(
            DELETES_TABLE, evaluate_deletes(pending, all_members(draft), facts)
        )
    deleted = outcomes.filter(col("outcome") == "deleted")
    deleted_keys = _collect_key_changes(deleted, "member", lit(None))

    def delete_members(name: str) -> None:
        dimension = DIMENSIONS[name]
        if name == CASCADE_DIMENSION:
            is_deleted = col(dimension.fact_column).isin(*deleted_keys[name])
            rewrite_partitions(
                draft,
                FACT_TABLE,
                facts.filter(is_deleted),
                lambda df: df.filter(~is_deleted),
            )
        remaining = draft.read(dimension.table).filter(
            ~col(dimension.key).isin(*deleted_keys[name])
        )
        draft.write(dimension.table, sort_by_key(name, remaining))

    if deleted_keys:
        map_concurrently(store.spark, delete_members, deleted_keys)
        for name, changes in deleted_keys.items():
            KeyMap.of(draft).after(name, changes).keep_in(draft)
        WarehouseStats.of(draft).require_sound()
    return draft.publish().read(DELETES_TABLE)


def _collect_key_changes(
    requests: DataFrame, old_col: str, new_col: str | Column
) -> dict[str, dict[Key, Key | None]]:
    """Collect old-to-new key maps per dimension from accepted requests (at most one per member)."""
    changes = defaultdict(dict)
    for name, old_key, new_key in requests.select(
        "dim_name", old_col, new_col
    ).collect():
        changes[name][parse_key(name, old_key)] = new_key and parse_key(name, new_key)
    return changes


def _normalize_key(key: Column) -> Column:
    """Normalize a key to the ``all_members`` format, or return null if it is malformed."""
    letter = when(key.rlike(r"\A[A-Z]\z"), key)
    number = when(key == trim(key), CODE.parse(key)).cast("string")
    return when(col("dim_name").isin(_STRING_KEY_DIMENSIONS), letter).otherwise(number)
