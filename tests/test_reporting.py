"""Tests for labels and measures on hand-computed cases, and for reports on a published model."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.errors import IntegrityError
from blotter.plans.reporting import dashboard, jobs
from blotter.plans.reporting.ad_hoc import MEASURES, MeasureQuery
from blotter.plans.reporting.lookups import build_lookup, with_display_names
from blotter.plans.reporting.model import CALENDAR_TABLE, ReportModel
from blotter.registry import discover_jobs
from blotter.sources.store import Store
from tests.support import assert_rows_equal, run_reference_sql, make_df

CRIME_NAMES = {1: "Arson", 2: "Bribery", 3: "Conspiracy", 4: "Drunk Roll"}
AREAS = {1: "North", 2: "South", 3: "East", 4: None}
STATUSES = [
    (1, "Arrest", "Adult"),
    (2, "Arrest", "Juvenile"),
    (4, "No Arrest", "Juvenile"),
    (5, "Investigation", None),
]


def crimes(
    n: int, day: str = "2020-06-01", code: int = 1, status: int = 5
) -> list[tuple]:
    """Return ``n`` identical fact rows, using ``code`` as both the crime and district key."""
    return [(date.fromisoformat(day), code, code, status)] * n


def make_report_model(spark, facts, crime_names=CRIME_NAMES) -> ReportModel:
    districts = [(code, area, None) for code, area in AREAS.items()]
    dimensions = {
        "crime": make_df(
            spark, "crime smallint, crime_name string", crime_names.items()
        ),
        "district": make_df(
            spark, "district smallint, area string, bureau string", districts
        ),
        "status": make_df(
            spark, "status smallint, status_name string, person_type string", STATUSES
        ),
    }
    schema = "report_date date, main_crime smallint, district smallint, status smallint"
    lookups = {name: build_lookup(name, dim_df) for name, dim_df in dimensions.items()}
    return ReportModel(make_df(spark, schema, facts), lookups)


@pytest.fixture(scope="module")
def five_five_three_one(spark):
    counts = {1: 5, 2: 5, 3: 3, 4: 1}
    return make_report_model(
        spark, [fact for code, n in counts.items() for fact in crimes(n, code=code)]
    )


def test_first_keyword_match_sets_cluster_and_cluster_sets_violent_label(spark):
    cases = [
        ("Battery - Simple Assault", "Assault", True),
        ("Battery On Officer", "Battery", True),
        ("Theft Of Identity", "Identity Theft", False),
        ("Theft, Person", "Theft", False),
        ("Shoplifting - Attempt", "Theft", False),
        ("Till Tap - Petty", "Shoplifting", False),
        ("Bunco, Petty Theft", "Bunco", False),
        ("Dishonest Employee - Grand Theft", "Employee Theft", False),
        ("Robbery", "Robbery", False),
        ("Grape Picking", "Grape Picking", False),
        ("Letters, Lewd  -  Telephone Calls, Lewd", "Lewd Letters or Calls", False),
        ("Lascivious Act With Child", "Lascivious Act With Child", True),
    ]
    names_df = make_df(
        spark, "crime int, crime_name string", enumerate(case[0] for case in cases)
    )
    lookup_rows = sorted(build_lookup("crime", names_df).collect())
    actual = [(row.crime_cluster, row.violent == "Violent") for row in lookup_rows]
    assert actual == [case[1:] for case in cases]


def test_firearm_type_covers_code_range_and_two_extra_codes(spark):
    weapons = [(code, "") for code in (100, 101, 125, 126, 500, 501, 505)]
    lookup_df = build_lookup(
        "weapon", make_df(spark, "weapon int, weapon_description string", weapons)
    )
    firearms_df = lookup_df.filter("weapon_type = 'Firearm'").select("weapon")
    assert_rows_equal(firearms_df, zip((101, 125, 500, 505)))


def test_measure_predicate_overrides_grouping_or_filter_on_same_column(spark):
    model = make_report_model(
        spark, [fact for status in (1, 2, 4, 5) for fact in crimes(1, status=status)]
    )
    measures = ["crimes", "arrests", "juvenile_arrests"]

    by_status_df = MeasureQuery(measures, by=["status"]).evaluate(model)
    assert_rows_equal(by_status_df, [(status, 1, 2, 1) for status in (1, 2, 4, 5)])
    for where, expected in [
        ({"status": [5]}, (1, 2, 1)),
        ({"person_type": ["adult"]}, (1, 1, 1)),
        ({"status_name": ["No Arrest"]}, (1, None, None)),
    ]:
        assert_rows_equal(
            MeasureQuery(measures, where=where).evaluate(model), [expected]
        )


def test_prior_year_is_exactly_one_year_back_and_reads_outside_date_filter(spark):
    facts = crimes(4, "2016-05-01") + crimes(6, "2017-06-01") + crimes(3, "2019-01-01")
    model = make_report_model(spark, facts)
    measures = ["crimes", "prior_crimes", "crimes_change"]
    assert_rows_equal(
        MeasureQuery(measures, grain="year").evaluate(model),
        [
            (2016, 4, None, None),
            (2017, 6, 4, 0.5),
            (2018, None, 6, -1.0),
            (2019, 3, None, None),
        ],
    )
    query_2017 = MeasureQuery(measures, where={"report_year": [2017]})
    assert_rows_equal(query_2017.evaluate(model), [(6, 4, 0.5)])


def test_prior_year_handles_leap_days_at_month_and_day_grain(spark):
    facts = (
        crimes(1, "2019-02-28") + crimes(10, "2020-02-29") + crimes(100, "2021-12-31")
    )
    model = make_report_model(spark, facts)
    monthly_query = MeasureQuery(["prior_crimes"], grain="month")
    assert_rows_equal(monthly_query.evaluate(model), [(2020, 2, 1), (2021, 2, 10)])
    daily_query = MeasureQuery(["prior_crimes"], grain="day")
    assert_rows_equal(
        daily_query.evaluate(model), [(date(2020, 2, 28), 1), (date(2020, 2, 29), 1)]
    )
    date_filter = {"report_date": col("report_date") >= "2021-02-02"}
    assert_rows_equal(
        MeasureQuery(["prior_crimes"], where=date_filter).evaluate(model), []
    )


def test_date_range_filter_applies_to_current_and_prior_year(spark):
    counts = {
        "2019-03-09": 1,
        "2019-03-10": 2,
        "2019-04-02": 4,
        "2020-03-10": 8,
        "2020-04-01": 16,
    }
    model = make_report_model(
        spark, [fact for day, count in counts.items() for fact in crimes(count, day)]
    )
    for bounds, expected in [
        ({"from": "2020-03-10", "to": "2020-04-01"}, (24, 2)),
        ({"from": date(2020, 3, 11), "to": None}, (16, 4)),
        ({"to": "2019-03-10"}, (3, None)),
    ]:
        query = MeasureQuery(["crimes", "prior_crimes"], where={"report_date": bounds})
        assert_rows_equal(query.evaluate(model), [expected])


def test_totals_option_returns_detail_and_total_rows(five_five_three_one):
    query = MeasureQuery(
        ["top_areas_crimes"], by=["area"], grain="year", top_n=1, totals=True
    )
    expected = [
        (False, 2020, "North", 5),
        (False, 2020, "South", 5),
        (True, 2020, None, 14),
    ]
    assert_rows_equal(query.evaluate(five_five_three_one), expected)


def test_top_areas_use_dense_rank_and_total_includes_all_areas(five_five_three_one):
    detail_query = MeasureQuery(["top_areas_crimes"], by=["area"], top_n=2)
    assert_rows_equal(
        detail_query.evaluate(five_five_three_one),
        [("North", 5), ("South", 5), ("East", 3)],
    )
    total_query = MeasureQuery(["top_areas_crimes"], top_n=2)
    assert_rows_equal(total_query.evaluate(five_five_three_one), [(14,)])


def test_top_clusters_rank_within_filter_but_use_unfiltered_denominator(
    five_five_three_one,
):
    total_query = MeasureQuery(["top_clusters_frequency"], top_n=2)
    assert_rows_equal(total_query.evaluate(five_five_three_one), [(10 / 14,)])
    filtered_query = MeasureQuery(
        ["top_clusters_frequency", "crimes_share"],
        by=["crime_cluster"],
        where={"crime_cluster": ["conspiracy", "Drunk Roll"]},
        top_n=1,
    )
    expected = [("Conspiracy", 3 / 14, 0.75), ("Drunk Roll", None, 0.25)]
    assert_rows_equal(filtered_query.evaluate(five_five_three_one), expected)


def test_top_clusters_rank_by_crime_count_but_return_arrest_share(spark):
    facts = (
        crimes(9)
        + crimes(1, status=1)
        + crimes(1, code=2)
        + crimes(3, code=2, status=1)
    )
    query = MeasureQuery(["top_clusters_arrests"], by=["crime_cluster"], top_n=1)
    assert_rows_equal(
        query.evaluate(make_report_model(spark, facts)), [("Arson", 0.25)]
    )


def test_partner_assaults_share_label_but_are_counted_separately(spark):
    crime_names = {
        1: "Intimate Partner - Simple Assault",
        2: "Intimate Partner - Aggravated Assault",
        3: "Robbery",
    }
    facts = (
        crimes(3)
        + crimes(3, code=2)
        + crimes(4, code=3)
        + crimes(1, "2021-01-01", code=2)
    )
    model = make_report_model(spark, facts, crime_names)
    result_df = MeasureQuery(["most_common_crime"], grain="year").evaluate(model)
    assert_rows_equal(
        result_df, [(2020, "ROBBERY"), (2021, "Intimate Partner - Assault")]
    )


def test_calendar_covers_full_years(spark):
    model = make_report_model(spark, crimes(1, "2016-03-05") + crimes(1, "2017-02-01"))
    days = sorted(row.calendar_date for row in model.calendar().collect())
    assert (len(days), days[0], days[-1]) == (731, date(2016, 1, 1), date(2017, 12, 31))


@pytest.mark.parametrize(
    "arguments",
    [
        {"measures": []},
        {"measures": ["thefts"]},
        {"by": ["colour"]},
        {"grain": "fortnight"},
    ],
)
def test_measure_query_rejects_invalid_arguments_on_init(arguments):
    with pytest.raises(ValueError):
        MeasureQuery(**{"measures": ["crimes"], **arguments})


def test_ad_hoc_query_with_all_measures_matches_predefined_report(spark, odd_city):
    rows = jobs.ad_hoc_measure_query(
        spark, odd_city, measures=MEASURES, grain="year"
    ).collect()
    top_areas = [
        (
            row.report_year,
            row.area,
            row.crimes,
            row.arrests,
            row.prior_crimes,
            row.crimes_change,
        )
        for row in rows
        if row.top_areas_crimes
    ]
    expected = run_reference_sql(odd_city, "top_areas_by_year").select(
        "* EXCLUDE (area_rank)"
    )
    assert_rows_equal(top_areas, expected.fetchall())


def test_star_join_raises_on_missing_lookup_key(spark, sample_store):
    model = ReportModel.published_in(Store(spark, sample_store).current())
    lookups = {**model.lookups, "sex": model.lookups["sex"].filter("victim_sex <> 'X'")}
    with pytest.raises(IntegrityError, match="joining the lookups"):
        ReportModel(model.crimes, lookups).checked_star()


@pytest.mark.parametrize(
    "name",
    [
        "crime_star",
        "top_areas_by_year",
        "measures_by_status",
        "daily_prior_year",
        "district_density",
        "crime_grid",
        "burglary_series",
    ],
)
def test_reports_run_from_published_model_without_raw_inputs(
    spark, sample_city, sample_store, tmp_path, name
):
    result_df = discover_jobs()[name](spark, str(tmp_path), sample_store)
    assert_rows_equal(result_df, run_reference_sql(sample_city, name).fetchall())


def test_calendar_is_persisted_and_columns_have_display_names(
    spark, sample_city, sample_store
):
    release = Store(spark, sample_store).current()
    expected = run_reference_sql(sample_city, "dim_calendar").fetchall()
    assert_rows_equal(release.read(CALENDAR_TABLE), expected)
    location_types_df = with_display_names(release.read("model.location_type_lookup"))
    assert location_types_df.columns == ["Location Type", "Loc. Type Description"]


def test_lookup_label_counts_match_star_join(spark, odd_city):
    labels_df = jobs.model_lookups(spark, odd_city)
    totals_df = (
        labels_df.groupBy("attribute", "label")
        .agg(F.sum("crimes").alias("n"))
        .dropna(subset="n")
    )
    attributes = {row.attribute for row in totals_df.collect()}
    star = run_reference_sql(odd_city, "crime_star")
    pairs_sql = ", ".join(f"('{name}', {name})" for name in attributes)
    expected = star.select(f"unnest([{pairs_sql}]) AS pair").aggregate(
        "pair[1], pair[2], count(*)"
    )
    assert len(attributes) == 16
    assert_rows_equal(totals_df, expected.fetchall())


def test_dashboard_visuals_reconcile_with_selection_totals(
    spark, sample_city, sample_store, tmp_path
):
    store_dir = str(shutil.copytree(sample_store, tmp_path / "store"))
    index = jobs.dashboard_page_extracts(spark, sample_city, store_dir).collect()
    release = Store(spark, store_dir).current()
    assert len(index) == len(dashboard.FEATURES) + len(dashboard.BREAKDOWNS)
    assert all(
        release.read(row.table_name).count() == row.row_count > 0 for row in index
    )

    totals = run_reference_sql(sample_city, "selection_measures")
    assert_rows_equal(
        release.read("dashboard.overview_cards").select(totals.columns),
        totals.fetchall(),
    )
    expected = (
        totals.filter("crimes > 0")
        .select("selection_id, crimes, 1.0::DOUBLE")
        .fetchall()
    )
    for page, visual in dashboard.BREAKDOWNS:
        by_selection = release.read(f"dashboard.{page}_{visual}").groupBy(
            "selection_id"
        )
        assert_rows_equal(by_selection.sum("crimes", "crimes_share"), expected)
