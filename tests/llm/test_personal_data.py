"""Tests for detecting and masking plain and obfuscated PII. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from blotter.llm import identifiers
from blotter.llm.deobfuscation import DeobfuscatedText
from blotter.llm.personal_data import find_pii, mask_pii
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_rows_equal

PLAIN_PII = [
    ("email", "Jo.Doe+x@mail.example.com"),
    ("ip", "192.0.2.0255"),
    ("card", "4111 1111-1111 1111"),
    ("phone", "+1 (555) 010-0199"),
]
OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)example.org"),
    ("email", "jo dot doe at mail dot example dot com"),
    ("email", "jo＠ехаmрlе．com"),
    ("email", "jo@exam​ple.c­om"),
    ("email", "&#74;o&#x40;example&period;co&#109;"),
    ("email", "jo&#xFF20;exam&shy;ple.com"),
    ("email", "jo%40example%2Ecom"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("email", "jo [arroba] example [punto] es"),
    ("email", "jo(ät)example(Punkt)de"),
    ("phone", "%2B1%20555%20010%200199"),
    ("phone", "plus one triple five, oh one oh, oh one double-nine"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one " + "one-" * 11 + "ONE"),
    ("card", "４１１１ 𝟏𝟏𝟏𝟏 ١١١١ 1111"),
    ("phone", "plus one five five five, zero one zero, zero one nine nine"),
    ("phone", "+1 (555) zero one zero-0199"),
]
NON_PII_TEXTS = [
    "Look at example.com, or at the dot on the map.",
    "Oh, a double room for one is 100%25 off &#38; costs &#0;&#9999999; from a b c d e f g @ noon.",
    "Someone gave one or two phones to nine of them at noon.",
    "Version 1.2.3, the address 256.1.1.1 and the card 4111111111111112 are no such things.",
    "+1 555 is too short, 4111 1111 1111 1111 1111 too long, and Привет is a greeting.",
]
FILLERS = [
    "a",
    "7",
    "1.",
    "a@",
    "+1",
    "one ",
    "x dot ",
    "x at ",
    "x @ ",
    "&#64;",
    "double one ",
]


def test_pii_spans_use_source_text_offsets(spark):
    cases = [*PLAIN_PII, *OBFUSCATED_PII]
    texts = [f"😀 ﬁ Ünï: {identifier}; end" for _, identifier in cases] + NON_PII_TEXTS
    results = sorted(find_pii(documents(spark, enumerate(texts))).collect())
    detected = [
        [(s.kind, row.text[s.start : s.end], s.disguised) for s in row.spans]
        for row in results
    ]
    assert detected == [[(*case, case in OBFUSCATED_PII)] for case in cases] + [
        []
    ] * len(NON_PII_TEXTS)


def test_fast_detectors_match_reference_regexes():
    email_pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip_pattern = re.compile(r"[0-9]+(\.[0-9]+){3}")
    rng = Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("a@._- é\n", [8, 3, 4, 1, 1, 1, 1, 1], k=30))
        assert list(identifiers.emails(text)) == [
            match.span() for match in email_pattern.finditer(text)
        ]
        text = "".join(rng.choices("0256. ٣", [3, 3, 3, 1, 6, 1, 1], k=30))
        valid_matches = (
            m
            for m in ip_pattern.finditer(text)
            if max(map(int, m[0].split("."))) <= 255
        )
        assert list(identifiers.ip_addresses(text)) == [
            match.span() for match in valid_matches
        ]


def test_source_offsets_are_monotonic_and_in_bounds():
    rng = Random(2)
    fragments = [
        "a",
        "1",
        " ",
        "one",
        " dot ",
        "[at]",
        "​",
        "ﬃ",
        "é",
        "о",
        "two ",
        "plus ",
    ]
    fragments += ["&#64;", "&#1;", "%2e", "double ", "oh ", "a @ b . c d "]
    for _ in range(2000):
        source = "".join(rng.choices(fragments, k=15))
        deobfuscated = DeobfuscatedText(source)
        spans = [
            deobfuscated.source_span(i, i + 1) for i in range(len(deobfuscated.text))
        ]
        assert spans == sorted(spans) and all(
            0 <= start < end <= len(source) for start, end in spans
        )


@pytest.mark.parametrize("filler", FILLERS)
def test_detects_pii_after_long_repetitive_prefix(spark, filler):
    row = find_pii(documents(spark, [(1, filler * 200_000 + "; jo@b.io")], 1)).first()
    assert ("email", len(row.text) - 7, len(row.text), False) in row.spans


def test_masks_pii_and_handles_edge_case_rows(spark):
    rows = [
        (1, "Ask jо@example.com or +1 555 010 0199."),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    masked_rows = [(1, "Ask <EMAIL> or <PHONE>."), *rows[1:]]
    assert_rows_equal(
        mask_pii(docs_df), with_conflicting_columns(documents(spark, masked_rows))
    )
    span_counts_df = find_pii(docs_df).selectExpr("doc_id", "size(spans)")
    assert_rows_equal(span_counts_df, [(1, 2), (None, 0), (2, 0), (2, 0)])
    assert find_pii(docs_df.limit(0)).isEmpty()
