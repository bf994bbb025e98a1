"""Exact top-k inner-product search over a bit-sliced index of quantised vectors.

Rows are hash-partitioned into index blocks and queries into query blocks, both of bounded size.
Each block pair is searched independently and returns at most k rows per query. Nothing is
broadcast, so the number of queries can scale with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from blotter.llm.arrays import flatten_lists, list_lengths
from blotter.llm.bit_slices import to_bitmaps, to_bit_slices, top_k_rows, weighted_sums
from blotter.llm.frames import get_shuffle_partitions
from blotter.sources.scratch import materialize

SCALE = 256
BLOCK_ROWS = 8192
BLOCK_QUERIES = 8192

# Queries are batched up to this many 64-bit words per slice, so the work stays in the CPU cache.
_WORDS_PER_BATCH = 1024
_BLOCK_SCHEMA = (
    "block long, ids array<long>, lowest array<long>, bits int, slices binary"
)
_BLOCK_PAIR_KEY = ("block", "query_block")
_RESULT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "id", "score"), pa.int64()))


def quantise(
    vectors: DataFrame,
    scale: float = SCALE,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``id`` and ``vector`` for valid rows, quantised as floor(scale * component).

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors whose
    norm could overflow a 64-bit inner product. Rows are deduplicated by id, keeping the smallest
    vector. Other columns are ignored.
    """
    scaled = transform(
        vector_column, lambda component: component.cast("double") * scale
    )
    scaled_df = vectors.select(
        col(id_column).cast("long").alias("id"), scaled.alias("scaled")
    )
    # A null component makes the sum null, and Spark orders NaN above every number.
    squared_norm_bound = aggregate(
        "scaled", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = scaled_df.filter(col("id").isNotNull() & (squared_norm_bound < 2.0**63))
    quantised = transform("scaled", lambda component: floor(component))
    return valid_df.groupBy("id").agg(F.min(quantised).alias("vector"))


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index with one row per block: sorted ids and bit-sliced offsets from dimension minima."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(cls, vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> BitSlicedIndex:
        """Index the output of ``quantise``. The input is read twice, so materialize it first."""
        n_blocks = max(1, ceil(vectors.count() / block_rows))
        grouped = vectors.withColumn("block", _assign_block(n_blocks)).groupBy("block")
        return cls(
            materialize(grouped.applyInArrow(_build_index_block, _BLOCK_SCHEMA)),
            n_blocks,
        )

    def top_k(
        self, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
    ) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``id`` and ``score``.

        ``queries`` is the output of ``quantise``. The row with a query's own id is excluded, and
        ties are broken by the smaller id. Shorter vectors are zero-padded. The result is empty if
        there are no queries or the index is empty.
        """

        def search(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
            batches = (
                batch
                for row in index_table.to_pylist()
                for batch in _search_block(row, query_table, k)
            )
            return pa.Table.from_batches(batches, _RESULT_SCHEMA)

        n_query_blocks = max(1, ceil(queries.count() / block_queries))
        index_df = self.blocks.withColumn(
            "query_block", _explode_block_ids(n_query_blocks)
        )
        probe_df = queries.withColumn("query_block", _assign_block(n_query_blocks))
        probe_df = probe_df.withColumn("block", _explode_block_ids(self.n_blocks))
        left, right = (
            df.repartition(get_shuffle_partitions(df), *_BLOCK_PAIR_KEY).groupBy(
                *_BLOCK_PAIR_KEY
            )
            for df in (index_df, probe_df)
        )
        candidates_df = left.cogroup(right).applyInArrow(
            search, "query_id long, id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        ranked_df = candidates_df.select("query_id", rank.alias("rank"), "id", "score")
        return ranked_df.filter(col("rank") <= k)


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))


def _to_matrix(vectors: pa.ChunkedArray, min_width: int) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten_lists(vectors)
    return matrix


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    values = _to_matrix(rows["vector"], 1)
    min_values = values.min(axis=0)
    slices = to_bit_slices(values - min_values)
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [np.asarray(rows["id"])],
            "lowest": [min_values],
            "bits": pa.array([len(slices)], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_block(block: dict, queries: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    ids = np.array(block["ids"])
    min_values = np.array(block["lowest"])
    slices = np.frombuffer(block["slices"], "<u8").reshape(
        block["bits"], len(min_values), -1
    )
    bit_weights = 1 << np.arange(block["bits"])
    for batch in filter(
        len, queries.to_batches(max(1, _WORDS_PER_BATCH // slices.shape[2]))
    ):
        query_ids = np.asarray(batch["id"])
        weights = _to_matrix(batch["vector"], len(min_values))[:, : len(min_values)]
        candidate_mask = to_bitmaps(ids != query_ids[:, None])
        query_idx, row_idx = top_k_rows(
            weighted_sums(slices, weights), candidate_mask, k
        )
        # The sums are offset by a constant, so decode the top-k vectors to compute exact scores.
        bits = slices[:, :, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
        vectors = np.einsum("b,bar->ra", bit_weights, bits) + min_values
        scores = (vectors * weights[query_idx]).sum(axis=1)
        yield pa.record_batch(
            [query_ids[query_idx], ids[row_idx], scores], schema=_RESULT_SCHEMA
        )
