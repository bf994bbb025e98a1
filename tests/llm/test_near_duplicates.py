"""Tests for the prefix-tree Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import near_duplicates, prefix_tree, shingle_sets
from blotter.llm.near_duplicates import drop_near_duplicates, jaccard_join
from blotter.llm.words import WHITESPACE, Words, iter_text_blocks
from tests.llm.support import (
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows_equal


def brute_force_near_duplicates(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    tokenized_docs = [tokenize(text, r"[^\x20\x09-\x0D]+") for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    return [
        (
            rows[i][0],
            len(shingles[i]),
            min(rows[member][0] for member in components[i]),
            degrees[i],
        )
        for i in range(len(rows))
    ]


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate chains of lightly edited copies so that many pairs are near the similarity threshold."""
    rng = Random(seed)
    shared_prefix = generate_text(rng, 40)
    texts = [generate_text(rng, rng.randrange(1, 120)) for _ in range(25)]
    texts += [
        f"{shared_prefix} {generate_text(rng, suffix_len)}"
        for suffix_len in range(0, 30, 2)
    ]
    for _ in range(260):
        words = rng.choice(texts[:3] if rng.random() < 0.4 else texts).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = generate_text(
                rng, rng.randrange(1, 3), 5
            )
        texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \t\n",
        "Ünï CODE",
        "Ünï code",
        "ünï code",
        "a b",
        "a b",
        "x " * 50,
        "x",
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "tile_symbols"), [(5, 75, 400_000), (2, 60, 2_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, tile_symbols
):
    monkeypatch.setattr(shingle_sets, "LARGEST_BLOCK", 5_000)
    monkeypatch.setattr(shingle_sets, "BUCKET_BYTES", 5_000)
    rows = generate_near_duplicate_corpus(width)
    result_df = jaccard_join(
        documents(spark, rows), width, percent / 100, tile_symbols=tile_symbols
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(rows, width, percent))


@pytest.mark.parametrize(
    ("width", "percent", "tile_symbols"), [(5, 75, 600), (3, 90, 1_500)]
)
def test_components_match_brute_force_without_link_counts(
    spark, width, percent, tile_symbols
):
    rows = generate_near_duplicate_corpus(width)
    result_df = jaccard_join(
        documents(spark, rows),
        width,
        percent / 100,
        tile_symbols=tile_symbols,
        count_links=False,
    )
    assert_rows_equal(
        result_df,
        [row[:3] for row in brute_force_near_duplicates(rows, width, percent)],
    )


def test_large_duplicate_cluster_uses_few_tiles_per_set(spark, monkeypatch):
    original_link_tiles = near_duplicates._link_tiles
    max_tile_counts = []

    def link_tiles_spy(tiles, ratio):
        max_tile_counts.append(
            tiles.groupBy("anchor", "node").count().agg({"count": "max"}).first()[0]
        )
        return original_link_tiles(tiles, ratio)

    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    words = generate_text(Random(4), 300).split()
    texts = [" ".join(words[:i] + words[i + 1 :]) for i in range(len(words))]
    result_df = jaccard_join(
        documents(spark, enumerate(texts)), tile_symbols=6_000, count_links=False
    )
    assert_rows_equal(result_df.select("component_id"), [(0,)] * len(texts))
    assert max_tile_counts == [4, None]


def test_handles_threshold_ties_long_texts_duplicates_nulls_and_conflicting_columns(
    spark,
):
    long_text = generate_text(Random(1), 200_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f g h i"),
        (4, long_text),
        (5, long_text[: len(long_text) * 8 // 10]),
        (6, long_text[: len(long_text) // 2] + generate_text(Random(2), 100_000)),
        *[(7, "said twice")] * 2,
        (7, "the same id"),
        (8, None),
    ]
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, [*rows, (None, "said twice")]))
    )
    expected = brute_force_near_duplicates(rows)
    assert expected[:3] == [(1, 3, 1, 1), (2, 4, 1, 2), (3, 5, 1, 1)]
    assert_rows_equal(result_df, expected)


def test_templated_pages_link_only_when_similarity_meets_threshold(spark):
    rng = Random(3)
    similar, transitive, dissimilar = (generate_text(rng, 84) for _ in range(3))
    specs = [(similar, 3), (transitive, 20), (dissimilar, 20)] * 30
    texts = [
        transitive,
        *(
            f"{template} {generate_text(rng, suffix_len, 10**9)}"
            for template, suffix_len in specs
        ),
    ]
    expected = brute_force_near_duplicates(list(enumerate(texts)))
    assert [row[2:] for row in expected[-3:]] == [(1, 29), (0, 1), (90, 0)]
    assert_rows_equal(jaccard_join(documents(spark, enumerate(texts))), expected)


def test_drop_near_duplicates_keeps_one_document_per_component_with_all_columns(spark):
    retained_rows = [(1, "a b"), (3, "c"), (5, None), (6, None), (7, ""), (None, "a b")]
    duplicate_rows = [(2, "A  b"), (3, "c"), (4, "c"), (4, "c")]
    docs_df = with_conflicting_columns(documents(spark, retained_rows + duplicate_rows))
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        with_conflicting_columns(documents(spark, retained_rows)),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_no_links(spark, rows):
    assert_rows_equal(
        jaccard_join(documents(spark, rows)), brute_force_near_duplicates(rows)
    )


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_yields_each_similar_pair_once(monkeypatch, seed):
    monkeypatch.setattr(prefix_tree, "PROBE_CELLS", 200)
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 5, 12)
    start_mask = rng.random(12) < 0.7
    paths = sorted(np.flatnonzero(rng.random(12) < 0.8).tolist() for _ in range(60))
    sizes = np.array([weights[path].sum() + rng.integers(3) for path in paths])

    def is_match(a: int, b: int) -> bool:
        intersection = sorted({*paths[a]} & {*paths[b]})
        overlap = weights[intersection].sum()
        return (
            4 * overlap >= 3 * (sizes[a] + sizes[b] - overlap)
            and start_mask[intersection[0]]
        )

    matches = prefix_tree.PrefixTree(paths, sizes, weights).matches(
        60, Fraction(3, 4), start_mask
    )
    pairs = [(a, b) for left, right in matches for a in left for b in range(60)[right]]
    assert sorted(pairs) == [
        pair for pair in combinations(range(60), 2) if is_match(*pair)
    ]


def test_word_hashes_are_equal_iff_words_are_equal():
    rng = Random(1)
    texts = [
        "".join(rng.choices("aAé\0 \v", [30, 30, 1, 1, 2, 1], k=400))
        for _ in range(300)
    ]
    words = Words(pa.array([None, *texts]), WHITESPACE)
    expected = [word for text in texts for word in tokenize(text, r"[^ \v]+")]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len({*hashes}) == len({*expected}) == len({*zip(hashes, expected)})


def test_text_blocks_are_size_bounded_and_preserve_all_rows_in_order():
    texts = ["x" * size for size in (10, 500, 0, 60, 60, 60, 5)]
    batches = pa.table({"text": texts}).to_batches(2)
    blocks = [block["text"].to_pylist() for block in iter_text_blocks(batches, 220)]
    assert blocks == [texts[:1], texts[1:2], texts[2:5], texts[5:]]
