"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from blotter.llm.frames import unpack_columns, pack_columns

# Rows are numbered in this many pieces over all shards, which also bounds the table of offsets.
PIECES = 1 << 16

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_BITS = (1 << 32) - 1
# A key jumps about ln(shards) times. Among 2**31 shards, fewer than one in 10**30 jumps this often.
_MAX_JUMPS = 96


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key. Appending a shard moves keys only into the new one."""
    if not 0 < shards < 1 << 31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(now: Column, _: Column) -> Column:
        high, low = _next_random(now["high"], now["low"])
        target = (now["target"] + 1) * (float(1 << 31) / (shiftright(high, 1) + 1))
        moved = state(high, low, now["target"], target)
        return when(now["target"] < shards, moved).otherwise(now)

    key = key.cast("long")
    start = state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_BITS), lit(0), lit(0)
    )
    jumps = sequence(lit(1), lit(min(shards, _MAX_JUMPS)))
    return aggregate(jumps, start, jump)["shard"].cast("int")


def shard_for_key(key: Column, shards: int) -> Column:
    """The shard of a key of any type. It depends on the key's text, so 7 and '7' go together."""
    return jump_hash(xxhash64(key.cast("string")), shards)


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard``, which the key alone decides, and ``slot``, the place in the shard from 0.

    Slots have no gaps and follow a hash of the ``identity`` columns, which shuffles the shard. They
    are counted within small pieces and then offset, so neither a shard nor a common key (such as a
    host) passes through one task.

    Every row is kept as it is, whatever its text. Null is a key like any other. Rows of equal
    identity get neighbouring slots, in the order of a hash of their other columns. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    order = xxhash64(lit("slot"), *identity)
    pieces = max(1, PIECES // shards)
    piece = shiftright(shiftrightunsigned(order, 32) * pieces, 32)
    rows = pack_columns(
        docs, shard=shard_for_key(col(key), shards), piece=piece, order=order
    )

    up_to_here = Window.partitionBy("shard").orderBy("piece")
    offsets = (
        rows.groupBy("shard", "piece")
        .agg((F.sum(count("*")).over(up_to_here) - count("*")).alias("offset"))
        .filter(col("offset") > 0)
    )
    content = xxhash64(col("row").cast("string"))
    in_piece = Window.partitionBy("shard", "piece").orderBy("order", content)
    numbered = rows.withColumn("place", row_number().over(in_piece) - 1)
    placed = numbered.join(broadcast(offsets), ["shard", "piece"], "left")
    slot = coalesce("offset", lit(0)) + col("place")
    return unpack_columns(placed.withColumn("slot", slot), "shard", "slot")


def rows_to_move(
    docs: DataFrame, shards: int, grown: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that growing to more shards moves, with ``old_shard`` and the new ``shard``."""
    old = shard_for_key(col(key), shards)
    new = shard_for_key(col(key), grown)
    placed = docs.withColumns({"old_shard": old, "shard": new})
    return placed.filter(col("old_shard") != col("shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, as Parquet files in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """``x * multiplier + 1`` modulo 2**64 on 32-bit halves, since a long may not overflow.

    The multiplier's low half is taken as a negative number, which keeps every product in range.
    """
    factor_high = (_MULTIPLIER >> 32) + 1
    factor_low = (_MULTIPLIER & _LOW_BITS) - (1 << 32)
    product = low * factor_low + 1
    carried = shiftright(product, 32) + (high * factor_low).bitwiseAND(_LOW_BITS)
    return (carried + low * factor_high).bitwiseAND(_LOW_BITS), product.bitwiseAND(
        _LOW_BITS
    )
