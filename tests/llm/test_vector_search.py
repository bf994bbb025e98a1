"""Tests for bit-sliced vector search against brute-force inner products."""

from __future__ import annotations

from math import floor, inf, nan
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from blotter.llm.bit_slices import to_bitmaps, to_bit_slices, top_k_rows, weighted_sums
from blotter.llm.vector_search import BitSlicedIndex, quantise
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], k: int, query_stride: int = 1) -> list[tuple]:
    quantised = {vec_id: [floor(256 * x) for x in vector] for vec_id, vector in rows}
    expected = []
    for query_id in (vec_id for vec_id in quantised if vec_id % query_stride == 0):
        candidate_ids = (vec_id for vec_id in quantised if vec_id != query_id)
        scores = [
            (-sum(x * y for x, y in zip(quantised[query_id], quantised[i])), i)
            for i in candidate_ids
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, neighbour_id, -score)
            for rank, (score, neighbour_id) in top_k
        ]
    return expected


@pytest.mark.parametrize("seed", range(30))
def test_top_k_rows_selects_highest_sums_and_breaks_ties_by_row_order(seed):
    rng = np.random.default_rng(seed)
    num_rows = rng.integers(1, 200)
    num_dims = rng.integers(1, 9)
    value_range = 2 ** (seed % 10)
    values = rng.integers(0, value_range, (num_rows, num_dims))
    weights = rng.integers(-value_range, value_range + 1, (4, num_dims)) * (
        seed % 7 > 0
    )
    candidate_mask = rng.random((4, num_rows)) < 0.9

    query_idx, row_idx = top_k_rows(
        weighted_sums(to_bit_slices(values), weights), to_bitmaps(candidate_mask), 5
    )
    for i in range(4):
        order = np.argsort(-(values @ weights[i]), kind="stable")
        assert sorted(row_idx[query_idx == i]) == sorted(
            order[candidate_mask[i][order]][:5]
        )


def test_top_k_matches_brute_force_across_row_and_query_blocks(spark):
    rng = Random(1)
    unique_vectors = [[rng.gauss(0, 0.2) for _ in range(12)] for _ in range(300)]
    rows = [
        (i - 40, unique_vectors[0] if i % 3 == 0 else rng.choice(unique_vectors))
        for i in range(600)
    ]
    vectors_df = quantise(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    index = BitSlicedIndex.build(vectors_df, block_rows=130)
    result_df = index.top_k(vectors_df.filter(col("id") % 20 == 0), 5, block_queries=8)
    assert_rows_equal(result_df, brute_force_knn(rows, 5, 20))


def test_excludes_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [1e6, 3e5]),
        (3, []),
        (4, [-1.0]),
        (5, [0.0, 0.0, 2.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [nan]),
        (9, [-inf]),
        (10, [1e30]),
        (None, [1.0]),
    ]
    rows = [*valid_rows, *invalid_rows, valid_rows[0], (4, [7.0])]
    vectors_df = quantise(
        with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    )
    assert_rows_equal(
        BitSlicedIndex.build(vectors_df, 2).top_k(vectors_df, 9, 1),
        brute_force_knn(valid_rows, 9),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_top_k_is_empty_without_candidates(spark, rows):
    vectors_df = quantise(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert BitSlicedIndex.build(vectors_df).top_k(vectors_df, 5).isEmpty()
