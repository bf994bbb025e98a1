"""Finding the differences between two tables, and merging changes into a stored one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, struct, when

from blotter.functions.logic import any_of, names_where
from blotter.operators.joins import stack
from blotter.operators.key_ranges import near_keys
from blotter.sources.store import Draft, rebalanced

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The keys that differ between two tables with the same columns and a unique key.

    Returns the key, the kind of ``difference``, the ``changed_columns``, and the ``old`` and
    ``new`` values as structs. Null equals null.
    """
    values = [name for name in new.columns if name != key]
    both = old.select(key, struct(*values).alias("old")).join(
        new.select(key, struct(*values).alias("new")), key, "full"
    )
    kind = when(isnull("old"), ADDED).when(isnull("new"), REMOVED).otherwise(CHANGED)
    changed = names_where(
        {name: ~equal_null(f"old.{name}", f"new.{name}") for name in values}
    )
    return both.filter(~equal_null("old", "new")).select(
        key,
        kind.alias("difference"),
        when(kind == CHANGED, changed).alias("changed_columns"),
        "old",
        "new",
    )


def replace_rows(
    draft: Draft, table: str, outgoing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Take the rows that match ``outgoing`` out of a partitioned table, and add ``incoming``.

    Rows match on all columns of ``outgoing``. Unless those include the partition, the table is
    searched near the values of the first, an integer key. Only partitions that lose or gain a row
    are written again, and their rows are returned. The frames are read often, so pass stored rows.
    """
    stored = draft.read(table)
    partition = draft.tables[table].partition_by
    losing = outgoing
    if partition not in outgoing.columns:
        nearby = stored.filter(near_keys(outgoing, outgoing.columns[0]))
        losing = nearby.join(outgoing, outgoing.columns, "left_semi")

    def exchange(rows: DataFrame) -> DataFrame:
        return stack([rows.join(outgoing, outgoing.columns, "left_anti"), incoming])

    touching = stack(rows.select(partition) for rows in (losing, incoming))
    return rewrite_partitions(draft, table, touching, exchange)


def rewrite_partitions(
    draft: Draft,
    table: str,
    touching: DataFrame,
    change: Callable[[DataFrame], DataFrame],
    lay_out: Callable[[DataFrame, str], DataFrame] = rebalanced,
) -> DataFrame:
    """Apply ``change`` to the partitions that occur in ``touching``, and return their new rows.

    A change that leaves every row in its partition can ``lay_out`` by ``in_file_order``, which
    needs no shuffle.
    """
    stored = draft.read(table)
    partition = draft.tables[table].partition_by
    touched = [
        row[partition] for row in touching.select(partition).distinct().collect()
    ]
    rows = stored.filter(col(partition).isin(touched))
    if not touched:
        return rows
    return draft.append(table, lay_out(change(rows), partition), replacing=touched)


def add_to_totals(
    draft: Draft, table: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add signed amounts to a stored table of sums, and return it. Emptied groups disappear."""
    amounts = [name for name in deltas.columns if name not in keys]
    if table in draft:
        deltas = deltas.unionByName(draft.read(table))
    totals = deltas.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in amounts))
    return draft.write(table, totals.filter(any_of(col(name) != 0 for name in amounts)))
