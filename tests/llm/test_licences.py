"""Tests for licence classification on reworded notices in prose and synthetic hard negatives."""

from __future__ import annotations

from random import Random

import pytest

from blotter.llm.licences import LicenceClassifier
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

LICENCE_NOTICES = [
    ("mit", "Released under the MIT Licence."),
    ("apache", "# Licensed under the Apache License,\n# Version 2.0 (the 'License')"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("lgpl", "The library is licensed under the GNU LESSER GENERAL PUBLIC LICENSE."),
    ("agpl", "Our server is licensed under the GNU Affero General Public License v3."),
    ("cc-by", "Photos licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Content is licensed under CC-BY-SA 4.0 unless noted."),
    ("proprietary", "(c) 2031 Example Ltd. All Rights Reserved."),
    (
        "unknown",
        "The general manager renewed the public bar's license in version 3 of the plan.",
    ),
    (
        "unknown",
        "Apache scouts reserved all of their strength, and the MIT team had rights too.",
    ),
    ("unknown", "Licensed under the Example Company Evaluation License."),
]


@pytest.fixture(scope="module")
def model(spark) -> LicenceClassifier:
    rng = Random(1)
    corpus = [
        *(generate_text(rng, 30) for _ in range(50)),
        *(["All rights reserved."] * 50),
        None,
    ]
    return LicenceClassifier.fit(
        with_conflicting_columns(documents(spark, enumerate(corpus)))
    )


def test_scan_identifies_licence_families_and_labels_hard_negatives_unknown(
    spark, model
):
    texts = [
        f"A first paragraph.\n{notice}\n\nA last one." for _, notice in LICENCE_NOTICES
    ]
    results = sorted(model.scan(documents(spark, enumerate(texts))).collect())
    assert [row.licence for row in results] == [family for family, _ in LICENCE_NOTICES]
    assert all(row.probability > 0.5 for row in results if row.licences)


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs_df = documents(spark, [(1, "Intro.\nMozilla Public v. 2.0 source code form")])
    (prediction,) = model.classify_paragraphs(docs_df).collect()
    assert (prediction.paragraph, prediction.family) == (1, "mpl")
    assert prediction.unknown < prediction.probability and prediction.containment < 0.7
    assert_rows_equal(model.scan(docs_df), [(1, "unknown", None, [], ["mpl"])])


def test_scan_handles_edge_case_rows(spark, model):
    notices = "All rights reserved.\nLicensed under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, notices),
        (3, notices),
        (None, notices),
        (4, "w. " * 400_000 + notices),
    ]
    results = model.scan(with_conflicting_columns(documents(spark, rows))).collect()
    expected_matches = [(doc_id, ["mit", "proprietary"]) for doc_id in (3, None, 4)]
    assert_rows_equal(
        [(row.doc_id, row.licences) for row in results],
        [(1, []), (2, []), *expected_matches],
    )
    assert len({row.probability for row in results if row.licences}) == 1


def test_fit_and_scan_handle_empty_corpus(spark):
    docs_df = documents(spark, [])
    assert LicenceClassifier.fit(docs_df).scan(docs_df).isEmpty()
