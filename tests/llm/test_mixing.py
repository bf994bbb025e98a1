"""Tests for per-source mixture targets and the rounding of copy counts to meet them."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from blotter.llm import mixing
from blotter.llm.mixing import plan_mixture, apply_mixture_plan
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def test_targets_follow_weights_and_redistribute_excess(spark):
    sizes = {"B": 10, "a": 500, "é": 200, None: 290}
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(size, source, "w " * size) for source, size in sizes.items()],
    )
    # B is capped first, é and null only once its excess is redistributed; "a" gets the rest of the 1,500 words.
    expected = [
        ("B", 10, 20.0),
        ("a", 500, 500.0),
        ("é", 200, 400.0),
        (None, 290, 580.0),
    ]
    plan_df = plan_mixture(docs_df, (3, 1, 2), 1.5, 2)
    assert_rows_equal(plan_df.select("source", "source_size", "target"), expected)

    named_weights_df = plan_mixture(docs_df, {"a": 3, None: 1}, 0.4).select(
        "source", "target"
    )
    assert_rows_equal(
        named_weights_df, [("B", 0.0), ("a", 300.0), ("é", 0.0), (None, 100.0)]
    )


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = Random(1)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "b", "c", None]), "w " * rng.randrange(60))
        for doc_id in range(3000)
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    plan_rows = plan_mixture(docs_df, (3, 1, 2), 1.1, 2, fan_in=16).collect()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    assert len(plan_rows) == len(rows)
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 30
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 for row in source_rows if row.size
        )

    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 1)
    assert_rows_equal(
        plan_mixture(docs_df.repartition(7), (3, 1, 2), 1.1, 2, fan_in=16), plan_rows
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    text_col = repeat(lit("w "), when(col("id") % 2 == 0, 2).otherwise(40))
    docs_df = spark.range(20_000).select(col("id").alias("doc_id"), lit("s"), text_col)
    plan_df = plan_mixture(docs_df.toDF("doc_id", "source", "text"), (1,), 0.3)
    sampling_rates = [row[1] for row in plan_df.groupBy("size").avg("copies").collect()]
    assert sampling_rates == pytest.approx([0.3, 0.3], abs=0.015)


def test_replicates_edge_case_rows_intact_and_drops_empty_documents(spark):
    nonempty = [
        (None, None, "a\vb c"),
        (1, "s", "a"),
        (1, "s", "a"),
        (1, "s", "w " * 500_000),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*nonempty, (2, "s", None), (3, "t", " ")])
    )
    plan_df = plan_mixture(docs_df, (1,), 5, 2)
    assert_rows_equal(
        plan_df.select("id", "size", "rows", "copies"),
        [(None, 3, 1, 2), (1, 1, 2, 2), (1, 500_000, 1, 2), (2, 0, 1, 0), (3, 0, 1, 0)],
    )
    assert_rows_equal(
        apply_mixture_plan(docs_df, plan_df),
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, nonempty * 2)),
    )


def test_handles_empty_corpus_and_rejects_empty_weights(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert apply_mixture_plan(docs_df, plan_mixture(docs_df, (1,))).isEmpty()
    with pytest.raises(ValueError, match="needs weights"):
        plan_mixture(docs_df, ())
