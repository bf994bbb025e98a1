"""Tests for jump consistent hashing and slot assignment within shards."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from blotter.llm import sharding
from blotter.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = Random(1)
    shard_counts = (1, 2, 16, 17, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_cols = (jump_hash(col("key"), count) for count in shard_counts)
    expected = [
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    ]
    assert_rows_equal(
        make_df(spark, "key long", zip(keys)).select("key", *shard_cols), expected
    )


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark):
    docs_df = spark.range(34_000).toDF("doc_id")
    sharded_rows = assign_shards(docs_df, 16).collect()
    assert_contiguous_slots(sharded_rows)
    assert all(
        1950 < row_count < 2300
        for row_count in Counter(row.shard for row in sharded_rows).values()
    )
    assert_rows_equal(assign_shards(docs_df.repartition(5), 16), sharded_rows)

    moved_counts = Counter(row.shard for row in rows_to_move(docs_df, 16, 17).collect())
    assert moved_counts == {16: pytest.approx(2000, rel=0.08)}


def test_hot_key_maps_to_one_shard_without_partition_skew(uncoalesced):
    docs_df = (
        uncoalesced.range(8_000).toDF("doc_id").withColumn("host", lit("example.org"))
    )
    sharded_rows = (
        assign_shards(docs_df, 4, "host")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.shard for row in sharded_rows}) == 1
    assert max(Counter(row.task for row in sharded_rows).values()) < 8_000 / 6
    assert_contiguous_slots(sharded_rows)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "PIECES", 8)
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (1, "other"),
        (2, "x" * 3_000_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df, 3)
    assert_contiguous_slots(sharded_df.collect())
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert sharded_df.select("doc_id", "shard").distinct().count() == 3
    assert assign_shards(docs_df.limit(0), 3).isEmpty()

    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard", "slot")
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(stored_df.select(*columns), sharded_df.select(*columns))
