"""Test column functions against hand-computed results and pure Python implementations."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from blotter import rules
from blotter.functions import dates, labels, parsing, text
from blotter.functions.ratios import relative_change
from tests.support import make_df


def apply_column_function(spark, function, values, dtype="string") -> dict:
    df = make_df(spark, f"value {dtype}", zip(values))
    return dict(df.select("value", function(col("value"))).collect())


def check(spark, function, expected: dict, dtype="string") -> None:
    assert apply_column_function(spark, function, expected, dtype) == expected


def test_only_null_empty_or_all_space_values_are_blank(spark):
    check(
        spark,
        text.blank_to_null,
        {"": None, "  ": None, None: None, " a ": " a ", "\t": "\t"},
    )
    check(spark, text.is_blank, {"": True, "  ": True, None: True, "\xa0": False})


def test_title_case_capitalises_after_separators_but_not_apostrophes(spark):
    expected = {
        "O'NEIL-SMITH/JR (WEST)X": "O'neil-Smith/Jr (West)x",
        "1ST ST": "1st St",
        "a;b:c!d?e,f.g_h&i": "A;B:C!D?E,F.G_H&I",
        "ÉTANG  ÑU\tX": "Étang  Ñu\tx",
        "": "",
        None: None,
    }
    check(spark, text.title_case, expected)


def test_title_case_matches_python_reference_on_random_strings(spark):
    def reference_title_case(value: str) -> str:
        lower = value.lower()
        pairs = zip(" " + lower, lower)
        return "".join(
            c.upper() if prev in rules.WORD_SEPARATORS else c for prev, c in pairs
        )

    rng = Random(3)
    alphabet = rules.WORD_SEPARATORS + "aBz1'\t\n\\]^éÖßǆİ\U0001f333"
    values = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(200), 20_000]
    ]
    check(
        spark, text.title_case, {value: reference_title_case(value) for value in values}
    )


def test_collapsed_title_case_matches_collapse_spaces_then_title_case(spark):
    rng = Random(5)
    values = [None, *(f" {char}Ib{char}iB   {char}" for char in map(chr, range(256)))]
    for alphabet in ("   aBiI1'#\t\n", "   aB-./ßǆİΣ"):
        values += ["".join(rng.choices(alphabet, k=length)) for length in range(100)]
    expected = apply_column_function(
        spark, lambda value: text.title_case(text.collapse_spaces(value)), values
    )
    check(spark, text.collapsed_title_case, expected)


def test_collapse_spaces_preserves_other_whitespace(spark):
    check(
        spark,
        text.collapse_spaces,
        {"  700   W  7TH ST ": "700 W 7TH ST", "a\t\tb": "a\t\tb"},
    )


@pytest.mark.parametrize(
    "notation, expected",
    [
        (
            parsing.REPORT_NUMBER,
            {" 007 ": 7, "9" * 18: int("9" * 18), "9" * 19: None, "1e3": None},
        ),
        (
            parsing.CODE,
            {"0143": 143, "12345": None, "+1": None, "1\n": None, "١": None, "": None},
        ),
        (
            parsing.COORDINATE,
            {"-41.5": -41.5, "0": 0.0, "31.": None, "NaN": None, "1000": None},
        ),
        (parsing.MEASUREMENT, {"12.25": 12.25, "-1": None, "n/a": None, None: None}),
    ],
)
def test_parsers_are_stricter_than_cast(spark, notation, expected):
    check(spark, notation.parse, expected)


def test_age_parser_accepts_only_minus_255_to_255(spark):
    raw_ages = [f"{age:0{width}d}" for age in range(-999, 1000) for width in (1, 3)]
    check(
        spark,
        parsing.AGE.parse,
        {s: int(s) if abs(int(s)) <= 255 else None for s in raw_ages},
    )


def test_report_timestamp_parser_accepts_only_valid_calendar_dates(spark):
    def to_iso_date(year: int, month: int, day: int) -> str | None:
        try:
            return date(year, month, day).isoformat()
        except ValueError:
            return None

    days = [
        *product((0, 2020, 2021), range(14), range(33)),
        *((y, 2, 29) for y in range(10_000)),
    ]
    expected = {
        f"{m:02d}/{d:02d}/{y:04d} 11:59:59 PM": to_iso_date(y, m, d) for y, m, d in days
    }
    check(
        spark,
        lambda value: parsing.REPORT_TIMESTAMP.parse(value).cast("string"),
        expected,
    )


def test_age_groups_include_both_bounds(spark):
    expected = {
        0: None,
        1: "1-10",
        10: "1-10",
        11: "11-20",
        70: "61-70",
        71: "70+",
        None: None,
    }
    check(
        spark, lambda age: labels.bucketise(age, rules.AGE_GROUPS), expected, "smallint"
    )


def test_format_compact_count_selects_tier_before_rounding_half_up(spark):
    crimes = {
        None: None,
        999: "999",
        1_000: "1.00K",
        1_125: "1.13K",
        9_999: "10.00K",
        10_050: "10.1K",
        99_999: "100.0K",
        100_500: "101K",
        999_999: "1000K",
        1_000_000: "1.0M",
        1_250_000: "1.3M",
        500_000_000_000: "500000.0M",
    }
    check(
        spark,
        lambda n: labels.format_compact_count(n, rules.CRIME_CARD_TIERS),
        crimes,
        "bigint",
    )
    arrests = {1_250_000: "1250K"}
    check(
        spark,
        lambda n: labels.format_compact_count(n, rules.ARREST_CARD_TIERS),
        arrests,
        "bigint",
    )


def test_relative_change_is_minus_one_for_null_current_and_null_for_null_prior(spark):
    check(
        spark,
        lambda current: relative_change(current, lit(4)),
        {6: 0.5, None: -1.0},
        "bigint",
    )
    check(spark, lambda prior: relative_change(lit(3), prior), {None: None}, "bigint")


def test_no_date_maps_to_leap_day_in_prior_year(spark):
    expected = {
        date(2019, 2, 28): [date(2020, 2, 28), date(2020, 2, 29)],
        date(2020, 2, 28): [date(2021, 2, 28)],
        date(2020, 2, 29): [],
        date(2020, 3, 1): [date(2021, 3, 1)],
    }
    check(spark, dates.days_looking_back_to, expected, "date")


def test_prior_year_range_shifts_each_date_and_includes_leap_day_for_full_february(
    spark,
):
    def get_february_boundary_dates(year: int) -> list[date]:
        return [
            date(year, 2, 1) + timedelta(days) for days in (-1, 0, 1, 26, 27, 28, 29)
        ]

    cases = [
        (day, first, last)
        for year in (2020, 2021)
        for day in get_february_boundary_dates(year - 1)
        for first, last in product(get_february_boundary_dates(year), repeat=2)
    ]
    df = make_df(spark, "day date, first date, last date", cases)
    result_df = df.withColumn(
        "answer", dates.in_prior_year_range(*map(col, df.columns))
    )

    for day, first, last, actual in result_df.collect():
        range_dates = [
            first + timedelta(days) for days in range((last - first).days + 1)
        ]
        prior_dates = {
            date(d.year - 1, d.month, min(d.day, 28 if d.month == 2 else 31))
            for d in range_dates
        }
        if {date(2021, 2, 1), date(2021, 2, 28)} <= set(range_dates):
            prior_dates.add(date(2020, 2, 29))
        assert actual == (day in prior_dates), (day, first, last)


def test_seconds_between_ignores_dst_transition(spark):
    start = lit("2025-03-30 01:30:00").cast("timestamp_ntz")
    expected = {
        datetime(2025, 3, 30, 2, 30): 3600,
        datetime(2025, 3, 30, 4, 0, 0, 500_000): 9000.5,
    }
    check(
        spark, lambda end: dates.seconds_between(start, end), expected, "timestamp_ntz"
    )
