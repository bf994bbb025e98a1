"""Saved questions and dashboard layouts, checked against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from blotter.plans.reporting import jobs, questions
from blotter.plans.reporting.ad_hoc import MeasureQuery
from blotter.plans.workspace import Workspace
from tests.support import assert_rows_equal, listed, report, write_inputs

REPORTS = [
    report(1, "2020-05-10"),
    report(2, "2021-05-10"),
    report(3, "2021-05-20", vict_sex="M"),
    report(4, "2021-08-01", area="02", area_name="Dale", rpt_dist_no="0201"),
]
INPUT_TABLES = {
    "reports_recent": REPORTS,
    "reporting_districts": [listed(108), listed(201, 2)],
}


def make_question(
    measures: str, group_by: str = "", grain: str = "none", **fields
) -> dict:
    return {
        "measures": measures.split(),
        "group_by": group_by.split(),
        "time_grain": grain,
        **fields,
    }


def only(column: str | None, *members: str | None) -> dict:
    return {"column_name": column, "members": members}


def test_each_question_uses_its_own_grouping_date_range_and_filters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(questions, "QUESTIONS_PER_SCAN", 4)
    combined_filters = [
        only("area", "HILL", "Dale", None),
        only("area", "hill"),
        only(None, "x"),
        None,
    ]
    saved_questions = [
        make_question(
            "crimes crimes most_common_crime juvenile_share", filters=[only("area")]
        ),
        make_question(
            "crimes prior_crimes", grain="quarter", date_from=date(2021, 4, 1)
        ),
        make_question("crimes_share", "district victim_sex", filters=combined_filters),
        make_question("top_areas_with_total", "area"),
        make_question(
            "crimes",
            grain="day",
            date_to=date(2021, 5, 19),
            filters=[only("district", "108")],
        ),
        make_question("crimes", filters=[only("area", None)]),
        make_question("crimes", date_from=date(2021, 6, 1), date_to=date(2021, 1, 1)),
    ]
    rows = [
        {"question_id": index, "top_n": 1, **question}
        for index, question in enumerate(saved_questions)
    ]
    data_dir = write_inputs(tmp_path, measure_questions=rows, **INPUT_TABLES)
    expected = [
        (0, False, None, [], "crimes", 4.0, None),
        (0, False, None, [], "most_common_crime", None, "BURGLARY"),
        (1, False, date(2021, 4, 1), [], "crimes", 2.0, None),
        (1, False, date(2021, 4, 1), [], "prior_crimes", 1.0, None),
        (1, False, date(2021, 7, 1), [], "crimes", 1.0, None),
        (2, False, None, ["108", "F"], "crimes_share", 2 / 3, None),
        (2, False, None, ["108", "M"], "crimes_share", 1 / 3, None),
        (3, False, None, ["Hill"], "top_areas_with_total", 3.0, None),
        (3, True, None, [], "top_areas_with_total", 4.0, None),
        (4, False, date(2020, 5, 10), [], "crimes", 1.0, None),
        (4, False, date(2021, 5, 10), [], "crimes", 1.0, None),
    ]
    assert_rows_equal(jobs.answer_saved_questions(spark, data_dir), expected)


def test_dashboard_filter_applies_to_all_visuals(spark, tmp_path):
    layout = [
        make_question(
            "crimes_title crimes", visual_id=1, page_name="front", visual_name="card"
        ),
        make_question(
            "crimes", "area", "month", visual_id=2, page_name="map", visual_name="card"
        ),
    ]
    data_dir = write_inputs(tmp_path, dashboard_visuals=layout, **INPUT_TABLES)
    expected = [
        (1, "front", "card", False, None, [], "crimes", 1.0, None),
        (
            1,
            "front",
            "card",
            False,
            None,
            [],
            "crimes_title",
            None,
            "2020 Total Crimes",
        ),
        (2, "map", "card", False, date(2020, 5, 1), ["Hill"], "crimes", 1.0, None),
    ]
    result = jobs.fill_dashboard_layout(spark, data_dir, where={"report_year": [2020]})
    assert_rows_equal(result, expected)


def test_result_is_empty_without_questions_or_reports(spark, tmp_path):
    layout = [
        make_question(
            "crimes_change", "area", "year", visual_id=1, page_name="a", visual_name="b"
        )
    ]
    data_dir = write_inputs(tmp_path, dashboard_visuals=layout)
    assert jobs.answer_saved_questions(spark, data_dir).isEmpty()
    assert jobs.fill_dashboard_layout(spark, data_dir).isEmpty()


def test_summaries_for_multiple_questions_share_one_scan(
    spark, sample_store, rows_read
):
    model = Workspace(spark, "", sample_store).model()
    total_count = model.crimes.count()
    groupings = (["area"], ["violent", "victim_sex"], ["rounded_street"])
    required_summaries = [
        MeasureQuery(["crimes"], group_by).summary_needed(model)
        for group_by in groupings
    ]
    rows_read()
    model.summaries(required_summaries)
    assert rows_read() == pytest.approx(total_count, abs=5)
