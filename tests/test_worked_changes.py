"""Tests for maintenance and streaming jobs on small, hand-computed cases."""

from __future__ import annotations

from datetime import date, datetime

from blotter.plans.maintenance import jobs
from blotter.streaming import jobs as streams
from tests.support import (
    assert_rows_equal,
    make_dimension_edits,
    listed,
    report,
    upsert,
    make_withdrawal,
    write_inputs,
)

MARCH, APRIL = date(2021, 3, 1), date(2021, 4, 1)


def test_cascade_deletes_count_facts_as_of_each_request(spark, tmp_path):
    weapon_fields = {"weapon_used_cd": "400", "weapon_desc": "FISTS"}
    weapon = ("weapon", "400")
    crime = ("crime", "0310")
    requests = [
        weapon,
        crime,
        weapon,
        weapon,
        ("sex", "f"),
        ("sex", "F"),
        ("crime", " 110"),
    ]
    data_dir = write_inputs(
        tmp_path,
        reports_recent=[
            report(1, **weapon_fields),
            report(2, **weapon_fields),
            report(3, crm_cd="110"),
        ],
        dimension_edits=make_dimension_edits("delete", *requests),
    )
    assert_rows_equal(
        jobs.cascade_member_deletes(spark, data_dir).drop("dim_name", "old_key"),
        [
            (1, "refused", 2, 3),
            (2, "deleted", 2, 1),
            (3, "deleted", 0, 1),
            (4, "not_found", 0, 1),
            (5, "not_found", 0, 1),
            (6, "refused", 1, 1),
            (7, "not_found", 0, 1),
        ],
    )


def test_key_updates_chain_and_rejected_updates_are_noops(spark, tmp_path):
    requests = [
        ("sex", "F", "X"),
        ("sex", "F", "w"),
        ("crime", "310", "00005"),
        ("crime", "310", None),
        ("crime", "110", "5"),
        ("crime", "005", "6"),
        ("crime", "110", "7"),
        ("status", "5", "9"),
        ("status", "9", "5"),
    ]
    data_dir = write_inputs(
        tmp_path,
        reports_recent=[report(1), report(2, crm_cd="110")],
        dimension_edits=make_dimension_edits("rekey", *requests),
    )
    assert_rows_equal(
        jobs.cascade_key_updates(spark, data_dir),
        [
            (1, 108, 310, "F", "W", 101, 0, 5, False),
            (2, 108, 6, "F", "W", 101, 0, 5, True),
        ],
    )


def test_inserts_apply_defaults_and_report_first_rejection_reason(spark, tmp_path):
    def make_insert(insert_id: int, key: int, **overrides) -> dict:
        values = {
            "crime_key": key,
            "report_date": MARCH,
            "main_crime": 310,
            **overrides,
        }
        return {"insert_id": insert_id, "named_columns": list(values), **values}

    statements = [
        make_insert(1, 1),
        make_insert(2, 2, status=None, main_crime=5),
        make_insert(3, 2, victim_sex="f"),
        make_insert(4, 2),
        make_insert(5, 2, district=108),
    ]
    data_dir = write_inputs(
        tmp_path, reports_recent=[report(1)], fact_inserts=statements
    )
    columns = ("insert_id", "outcome", "district", "victim_sex", "status", "victim_age")
    assert_rows_equal(
        jobs.insert_with_defaults(spark, data_dir).select(*columns),
        [
            (1, "duplicate_key", 0, "X", 6, None),
            (2, "null_required", 0, "X", None, None),
            (3, "unknown_member", 0, "f", 6, None),
            (4, "inserted", 0, "X", 6, None),
            (5, "duplicate_key", 108, "X", 6, None),
        ],
    )


def test_history_collapses_unchanged_states_and_keeps_zero_duration_versions(
    spark, tmp_path
):
    updates = [
        upsert(1, "2025-01-01", 0, report(1, vict_age="9")),
        upsert(3, "2025-01-02", 0, report(1, status_cd="AA")),
        make_withdrawal(2, "2025-01-02", 5, 1),
        make_withdrawal(4, "2025-01-03", 0, 2),
    ]
    data_dir = write_inputs(
        tmp_path, reports_recent=[report(1)], report_updates=updates * 2
    )
    jan_2 = datetime(2025, 1, 2)
    jan_3 = datetime(2025, 1, 3)
    assert_rows_equal(
        jobs.status_history(spark, data_dir),
        [
            (1, 1, 5, 310, None, jan_2, False),
            (1, 2, None, None, jan_2, jan_2, False),
            (1, 3, 1, 310, jan_2, None, True),
            (2, 1, None, None, jan_3, None, True),
        ],
    )


def test_date_correction_restates_both_months_and_superseded_update_is_ignored(
    spark, tmp_path
):
    updates = [
        upsert(2, "2025-01-02", 0, report(1, "2021-04-01", status_cd="JA")),
        upsert(1, "2025-01-01", 1, report(1, "2021-05-01")),
        make_withdrawal(3, "2025-01-03", 2, 2),
        make_withdrawal(4, "2025-01-03", 2, 99),
    ]
    data_dir = write_inputs(
        tmp_path, reports_recent=[report(1), report(2)], report_updates=updates
    )
    week_0 = date(2025, 1, 6)
    week_2 = date(2025, 1, 20)
    assert_rows_equal(
        jobs.restated_monthly_counts(spark, data_dir),
        [
            (week_0, MARCH, 1, 0, -1, 0),
            (week_0, APRIL, 1, 1, 1, 1),
            (week_2, MARCH, 0, 0, -1, 0),
        ],
    )


def test_days_to_arrest_uses_first_arrest_of_reports_still_in_arrest_status(
    spark, tmp_path
):
    changes = [
        (1, "2025-01-20", "AA"),
        (2, "2025-01-12", "JA"),
        (2, "2025-01-30", "AA"),
        (3, "2025-01-09", "AA"),
        (4, "2025-01-14 23:59", "AA"),
        (5, "2025-01-11", "AA"),
        (5, "2025-01-12", "IC"),
        (9, "2025-01-11", "AA"),
    ]
    updates = [
        upsert(i, event_time, 5, report(key, "2025-01-10", status_cd=status))
        for i, (key, event_time, status) in enumerate(changes)
    ]
    updates.append(upsert(20, "2025-01-11", 5, report(6, crm_cd="110")))
    data_dir = write_inputs(
        tmp_path, reports_recent=[report(9)], report_updates=updates
    )
    expected = [(310, 5, 4, 2, 10, 4.0), (110, 1, 0, None, None, None)]
    assert_rows_equal(jobs.days_to_arrest(spark, data_dir), expected)


def test_monthly_totals_reflect_corrections_withdrawals_and_model_start_date(
    spark, tmp_path
):
    extract = [report(1), report(2), report(3, "2015-12-31"), report(4, "2016-01-01")]
    updates = [
        upsert(
            2, "2025-01-02", 0, report(1, "2021-04-30", status_cd="JA", rpt_dist_no="")
        ),
        upsert(1, "2025-01-01", 1, report(1, status_cd="AA")),
        make_withdrawal(3, "2025-01-03", 1, 2),
        upsert(4, "2025-01-03", 2, report(3, "2016-01-31", status_cd="AA")),
    ]
    data_dir = write_inputs(
        tmp_path, reports_recent=extract, report_updates=updates * 2
    )
    expected = [(APRIL, 0, 1, 1, 1), (date(2016, 1, 1), 108, 2, 1, 0)]
    assert_rows_equal(streams.stream_monthly_totals(spark, data_dir), expected)


def test_activity_is_late_from_day_eight_and_unknown_district_has_null_area(
    spark, tmp_path
):
    firearm, non_firearm = (
        {"weapon_used_cd": code, "weapon_desc": "ANY"} for code in ("125", "126")
    )
    updates = [
        upsert(1, "2025-01-06 00:00", 1, report(1, status_cd="JA", **firearm)),
        upsert(2, "2025-01-06 23:59", 2, report(1, status_cd="JO", **non_firearm)),
        upsert(3, "2025-01-05 23:59", 1, report(2, rpt_dist_no="109")),
        make_withdrawal(4, "2025-01-06", 1, 1),
    ]
    data_dir = write_inputs(
        tmp_path,
        reports_recent=[report(1)],
        reporting_districts=[listed(108)],
        report_updates=updates * 2,
    )
    expected = [
        (date(2025, 1, 6), "Hill", 2, 1, 1, 1),
        (date(2025, 1, 5), None, 1, 0, 0, 1),
    ]
    assert_rows_equal(streams.stream_daily_area_activity(spark, data_dir), expected)


def test_report_counts_once_in_each_of_four_sliding_windows(spark, tmp_path):
    sunday = "2025-01-26 23:59"
    monday = "2025-01-27 00:00"
    changes = [(1, sunday, "1"), (1, monday, "1"), (2, monday, "1"), (3, sunday, "2")]
    updates = [
        upsert(i, event_time, 4 + i, report(key, rpt_dist_no=district))
        for i, (key, event_time, district) in enumerate([*changes, (4, monday, "")])
    ]
    top_districts_df = streams.stream_top_districts(
        spark, write_inputs(tmp_path, report_updates=updates)
    )
    shared_window_starts = [date(2025, 1, day) for day in (6, 13, 20)]
    assert_rows_equal(
        top_districts_df,
        [
            *((date(2024, 12, 30), district, 1, 1) for district in (1, 2)),
            *(
                row
                for start in shared_window_starts
                for row in ((start, 1, 2, 1), (start, 2, 1, 2))
            ),
            (date(2025, 1, 27), 1, 2, 1),
        ],
    )


def test_late_update_splits_previously_counted_transition(spark, tmp_path):
    updates = [
        upsert(1, "2025-01-31 20:00", 4, report(1)),
        upsert(2, "2025-02-01 02:00", 4, report(1, status_cd="AA")),
        make_withdrawal(3, "2025-01-31 21:30", 6, 1),
        upsert(4, "2025-01-01 00:00", 5, report(2)),
        upsert(5, "2025-01-02 00:00", 5, report(2)),
        make_withdrawal(6, "2025-01-02 00:30", 6, 2),
    ]
    transitions_df = streams.stream_status_transitions(
        spark, write_inputs(tmp_path, report_updates=updates)
    )
    assert_rows_equal(
        transitions_df,
        [(date(2025, 1, 1), 5, 0, 2, 1.0), (date(2025, 2, 1), 0, 1, 1, 4.5)],
    )
