"""Tests for the quality and toxicity models on synthetic texts and held-out sample documents."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, lit

from blotter.llm import classifier_chain, jobs
from blotter.llm.classifier_chain import ClassifierChain
from blotter.llm.factorisation import FactorisationMachine
from blotter.llm.quality import QualityClassifier
from blotter.llm.sparse import SparseRows, sample_labelled_docs, sigmoid
from blotter.llm.toxicity import ToxicityClassifier
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    return SparseRows(
        np.count_nonzero(dense, 1), columns, dense[rows, columns].astype(np.float32)
    )


def test_factorisation_machine_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=7), rng.normal(size=(7, 3)))
    dense = rng.normal(size=(30, 7)) * (rng.random((30, 7)) < 0.3)
    interactions = sum(
        model.factors[i] @ model.factors[j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(7), 2)
    )
    expected = sigmoid(0.3 + dense @ model.weights + interactions)
    assert model.predict(to_sparse_rows(dense)) == pytest.approx(expected, abs=1e-5)


def test_factorisation_machine_learns_xor():
    x1, x2 = np.random.default_rng(1).integers(0, 2, (2, 400))
    features = to_sparse_rows(np.column_stack((x1, 1 - x1, x2, 1 - x2)))
    model = FactorisationMachine.fit(features, x1 ^ x2, 4)
    assert (model.predict(features).round() == x1 ^ x2).all()


def test_classifier_chain_trains_on_out_of_fold_predictions(monkeypatch):
    fit_link = classifier_chain._fit_link
    fit_calls = []

    def fit_link_spy(folds):
        fit_calls.append((folds, fit_link(folds)))
        return fit_calls[-1][1]

    monkeypatch.setattr(classifier_chain, "_fit_link", fit_link_spy)
    dense = np.random.default_rng(1).random((900, 6)) < 0.1
    labels = np.column_stack((dense[:, 0], dense[:, 0] | dense[:, 1])).astype(float)
    chain = ClassifierChain.fit(to_sparse_rows(dense), labels, 6)

    (first_folds, _), *cv_fits, (second_folds, second_link) = fit_calls
    for held_out, augmented, (train_folds, link) in zip(
        first_folds, second_folds, cv_fits, strict=True
    ):
        assert held_out not in train_folds
        assert augmented.earlier[:, 0] == pytest.approx(
            link.predict(held_out.rows, held_out.earlier, 6)
        )
    assert second_link.earlier_weights[0] > 0
    assert (chain.predict(to_sparse_rows(dense)).round() == labels).all()


def test_labelled_sample_respects_limit_and_deduplicates_ids(spark):
    docs = documents(
        spark, [*((i, "text") for i in range(50)), (1, "again"), (None, "text")]
    )
    label_rows = [*((i, 0) for i in range(1, 80)), (1, 1), (0, None), (None, 1)]
    docs = docs.toDF("id", "text")
    labels_df = make_df(spark, "id long, label int", label_rows)
    assert sample_labelled_docs(docs, labels_df, 10).count() == 10
    expected = [(1, "again", 1), *((i, "text", 0) for i in range(2, 50))]
    assert_rows_equal(sample_labelled_docs(docs, labels_df, 100), expected)


@pytest.mark.parametrize(
    ("job", "decision", "label", "accuracy"),
    [
        (jobs.score_quality, "predicted", "quality", 0.98),
        (jobs.score_toxicity, "toxic", "toxic", 0.97),
    ],
)
def test_held_out_accuracy(spark, large_corpus, job, decision, label, accuracy):
    labels_df = spark.read.parquet(f"{large_corpus}/labels.parquet").select(
        "doc_id", label
    )
    held_out_df = job(spark, large_corpus).filter("held_out")
    scored_df = held_out_df.join(labels_df.toDF("doc_id", "truth"), "doc_id")
    is_correct = col(decision).cast("int") == col("truth")
    assert scored_df.agg(avg(is_correct.cast("int"))).first()[0] >= accuracy


@pytest.fixture(scope="module")
def labelled(spark):
    """Return docs and labels. Every fourth text repeats one word, and every fifth is toxic."""
    rng, rows = Random(1), []
    for i in range(400):
        text = (
            f"{generate_text(rng, 1)} " * 80 if i % 4 == 0 else generate_text(rng, 80)
        )
        rows.append((i, text + {0: " blockhead", 5: " clobber"}.get(i % 10, "")))
    label_rows = [(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(400)]
    edge_case_rows = [(None, "x"), (400, None), rows[1]]
    edge_case_labels = [(None, 0, 1), (400, None, None)]
    docs = documents(spark, rows + edge_case_rows).withColumn("n_chars", length("text"))
    return with_conflicting_columns(docs), make_df(
        spark, LABELS_SCHEMA, label_rows + edge_case_labels + label_rows[:5]
    )


def test_quality_scores_full_text_and_handles_edge_cases(spark, labelled):
    model = QualityClassifier.fit(*labelled, metadata=["n_chars", "size"])
    good_text = generate_text(Random(2), 80)
    texts = [good_text, good_text, good_text + " la" * 500_000, None, ""]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    docs = docs.withColumn("n_chars", lit(None).cast("int"))
    good, duplicate, repetitive, null, empty = (
        row.score for row in sorted(model.score(docs).collect())
    )
    assert good == duplicate > 0.9 and repetitive < 0.3 and 0 <= null == empty <= 1
    assert_rows_equal(model.keep(docs).filter("doc_id < 3"), docs.filter("doc_id < 2"))


def test_detects_toxicity_by_category_at_end_of_long_text(spark, labelled):
    seed_words = {"insult": ["blockhead"], "threat": ["clobber"]}
    model = ToxicityClassifier.fit(*labelled, seed_words=seed_words)
    long_text = generate_text(Random(2), 300_000)
    rows = [
        (1, f"{long_text} BLOCKHEAD!"),
        (2, "clobbering"),
        (3, long_text),
        (None, None),
        (4, ""),
        (4, ""),
    ]
    scored_df = model.score(with_conflicting_columns(documents(spark, rows)))
    flags_df = scored_df.select(
        "doc_id", *(F.round(f"toxicity.{name}") for name in model.categories)
    )
    non_toxic_rows = [(doc_id, 0.0, 0.0, 0.0) for doc_id in (3, None, 4, 4)]
    assert_rows_equal(
        flags_df, [(1, 1.0, 0.0, 1.0), (2, 0.0, 1.0, 1.0), *non_toxic_rows]
    )


def test_classifiers_reject_nothing_with_empty_labels_or_documents(spark, labelled):
    docs, all_labels_df = labelled
    for corpus_df, labels_df in (
        (docs, all_labels_df.limit(0)),
        (docs.limit(0), all_labels_df),
    ):
        scores_df = (
            QualityClassifier.fit(corpus_df, labels_df).score(corpus_df).select("score")
        )
        assert_rows_equal(scores_df, [(0.5,)] * corpus_df.count())
        toxicity_df = ToxicityClassifier.fit(corpus_df, labels_df).score(corpus_df)
        assert toxicity_df.filter("toxicity.toxic >= 0.5").isEmpty()
