"""Tests for the positional index and benchmark decontamination against a brute-force search."""

from __future__ import annotations

from random import Random

import pytest

from blotter.llm.decontamination import drop_contaminated, measure_contamination
from blotter.llm.inverted_index import PositionalIndex
from tests.llm.support import (
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows_equal, make_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id long, text string"


def find_phrase_matches(
    words: list[str], phrase: list[str], slop: int = 0
) -> list[tuple[int, int]]:
    spans = []
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            matched += word == phrase[matched]
            if matched == len(phrase):
                spans.append((start, end))
                break
    return spans


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(spark, tmp_path, slop):
    rng = Random(slop)
    rows = [(i, generate_text(rng, rng.randrange(40), 5)) for i in range(60)]
    phrases = [
        (i, tokenize(generate_text(rng, 1 + i % 6, 6), WORD_PATTERN)) for i in range(40)
    ]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=700
    )

    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    queries_df = make_df(
        spark, "phrase_id long, terms array<string>", [*phrases, (40, []), (41, None)]
    )
    matches_df = index.search(queries_df, slop, block_phrases=15).select(
        "id", "phrase_id", "start", "end"
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in rows
        for phrase_id, phrase in phrases
        for span in find_phrase_matches(tokenize(text, WORD_PATTERN), phrase, slop)
    ]
    assert len(expected) > 500
    assert_rows_equal(matches_df, expected)


def test_measure_contamination_handles_edge_case_rows(spark, tmp_path):
    item_text = "one two three four five six seven eight nine ten eleven twelve"
    benchmark_rows = [
        (9, item_text),
        (10, item_text),
        (10, item_text),
        (2, "Émile, X2!"),
        (3, "?!"),
        (4, None),
    ]
    rows = [
        (1, f"So: {item_text.upper().replace(' ', ',-')}."),
        (2, item_text.rpartition(" ten")[0]),
        (3, "ten eleven twelve émile x2"),
        *[(4, "Émile x2 and Émile_x2 Émile")] * 2,
        (5, f"{generate_text(Random(1), 700_000)} {item_text[4:]}"),
        (None, "Émile x2"),
        (6, None),
        (7, ""),
        (8, "nameless"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    index = PositionalIndex.build(docs_df, str(tmp_path / "index"))
    benchmark_df = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, [*benchmark_rows, (None, "nameless")])
    )
    assert_rows_equal(
        measure_contamination(index, benchmark_df),
        [
            (1, 13, 12, ["10", "9"], [(1, 13)]),
            (2, 9, 0, [], []),
            (3, 5, 0, [], []),
            *[(4, 6, 4, ["2"], [(0, 2), (3, 5)])] * 2,
            (5, 700_011, 11, ["10", "9"], [(700_000, 700_011)]),
            (None, 2, 2, ["2"], [(0, 2)]),
            (6, 0, 0, [], []),
            (7, 0, 0, [], []),
            (8, 1, 1, [], [(0, 1)]),
        ],
    )


def test_drops_only_contaminated_documents_without_cross_document_matches(spark):
    clean_rows = [
        (1, "ends in secret"),
        (2, "answer starts"),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    contaminated_rows = [(5, "Secret answer"), (None, "secret answer")]
    docs_df = make_df(spark, "doc_id long, text string", clean_rows + contaminated_rows)
    decontaminated_df = drop_contaminated(
        with_conflicting_columns(docs_df.coalesce(1)),
        make_df(spark, BENCHMARK_SCHEMA, [(1, "secret answer")]),
    )
    assert_rows_equal(
        decontaminated_df, with_conflicting_columns(documents(spark, clean_rows))
    )


def test_drop_contaminated_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "text")])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "text")])
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df)
    assert_rows_equal(drop_contaminated(docs_df.limit(0), benchmark_df), [])
