"""Boundary tests for the analyses, using hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

from blotter.plans.analysis import addresses, places, trends
from blotter.plans.reporting.model import ReportModel
from tests.support import assert_rows_equal, make_df


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def test_count_exactly_three_stddevs_above_mean_is_not_a_spike(spark):
    # Two crimes every other day give a mean of 1 and a stddev of 1, so the threshold is 4.
    baseline = [(district, day(n)) for district in (1, 2) for n in range(0, 28, 2)] * 2
    crimes = baseline + [(1, day(28))] * 4 + [(2, day(28))] * 5 + [(3, day(27))] * 9
    model = ReportModel(
        make_df(spark, "district smallint, report_date date", crimes), {}
    )
    assert_rows_equal(trends.detect_spikes(model), [(2, day(28), 5, 1.0, 1.0)])


def test_repeat_history_lookback_is_exactly_365_days(spark):
    facts = [(key, day(n), 1, "Elm St") for key, n in enumerate((0, 365, 366, 366))]
    schema = (
        "crime_key bigint, report_date date, district smallint, rounded_street string"
    )
    assert_rows_equal(
        addresses.repeat_history(make_df(spark, schema, facts)),
        [(0, None, 0, 0), (1, 365, 1, 0), (2, 1, 1, 1), (3, 1, 1, 1)],
    )


def test_crime_series_links_adjacent_cells_until_time_or_distance_gap(spark):
    offsets = [
        (0, 0, 0),
        (3, 1, 1),
        (6, 0, 2),
        (9, 0, 1),
        (12, 0, 1),
        (16, 0, 1),
        (16, 0, 3),
    ]
    facts = [
        (
            key,
            day(n),
            31 + y / places.CELLS_PER_DEGREE,
            -41 + x / places.CELLS_PER_DEGREE,
        )
        for key, (n, y, x) in enumerate(offsets)
    ]
    schema = "crime_key bigint, report_date date, latitude float, longitude float"
    series_df = places.find_crime_series(make_df(spark, schema, facts))
    assert_rows_equal(series_df, [(key, 0, 5, day(0), day(12)) for key in range(5)])
