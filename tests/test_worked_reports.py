"""Tests for quality, reporting and analysis jobs against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from blotter.plans.analysis import jobs as analysis
from blotter.plans.quality import jobs as quality
from blotter.plans.reporting import jobs as reporting
from tests.support import assert_rows_equal, listed, report, write_inputs

DAY = date(2021, 3, 7)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on reports built from (count, day, overrides) tuples."""

    def run_job(job, *report_specs: tuple[int, str, dict], **tables):
        rows = [
            (day, overrides)
            for count, day, overrides in report_specs
            for _ in range(count)
        ]
        reports = [
            report(key, day, **overrides) for key, (day, overrides) in enumerate(rows)
        ]
        districts = [listed(108), listed(109), listed(110), listed(300, None, None)]
        inputs = {"reports_recent": reports, "reporting_districts": districts, **tables}
        return job(spark, write_inputs(tmp_path, **inputs))

    return run_job


def test_primary_key_check_normalizes_keys_but_counts_raw_versions(run):
    archive = [report(1), report(2), report(2), report(3), report("PENDING")]
    recent = [report(" 01"), report(1, cross_street=None), report(1, cross_street=" ")]
    duplicates = run(
        quality.check_primary_keys, reports_archive=archive, reports_recent=recent
    )
    assert_rows_equal(duplicates, [(1, 1, 3, 3), (2, 2, 0, 1), (None, 1, 0, 1)])


def test_column_profile_counts_null_blank_malformed_and_distinct_values(run):
    ages = [None, "", "     ", "255", "255", " 255", "256", "😀"]
    profile = run(
        quality.check_column_values, *((1, "2021-03-07", {"vict_age": a}) for a in ages)
    )
    assert profile.count() == 40
    assert_rows_equal(
        profile.filter("column_name IN ('vict_age', 'status_cd')"),
        [
            ("recent", "vict_age", False, 8, 1, 2, 2, 4, 5),
            ("recent", "status_cd", True, 8, 0, 0, 0, 1, 2),
            ("archive", "vict_age", False, 0, 0, 0, 0, 0, None),
            ("archive", "status_cd", True, 0, 0, 0, 0, 0, None),
        ],
    )


def test_foreign_key_check_finds_orphans_before_repairs(run):
    weapon = {"weapon_used_cd": "400", "weapon_desc": "FISTS"}
    orphans = run(
        quality.check_foreign_keys,
        (
            1,
            "2012-01-01",
            {**weapon, "rpt_dist_no": "0177", "vict_sex": "m ", "status_cd": "aa"},
        ),
        (
            1,
            "2021-03-07",
            {**weapon, "rpt_dist_no": "177", "vict_sex": "h", "vict_descent": "-"},
        ),
        (1, "2021-03-07", {"premis_cd": "7", "premis_desc": "", "status_cd": "CC"}),
    )
    seen_once = [
        ("sex", "H"),
        ("ethnicity", "-"),
        ("location_type", "7"),
        ("status", "CC"),
    ]
    expected = [(*orphan, 1, DAY, DAY) for orphan in (*seen_once, ("weapon", None))]
    assert_rows_equal(
        orphans, [("district", "177", 2, date(2012, 1, 1), DAY), *expected]
    )


def test_label_conflicts_ignore_case_and_trailing_spaces(run):
    archive = [
        report(1, area_name="HILL "),
        report(None, crm_cd="0310", crm_cd_desc="Break-in"),
    ]
    recent = [
        report(2, crm_cd_desc=" "),
        report(3),
        report(4, premis_cd="x", premis_desc="PARK"),
    ]
    conflicts = run(
        quality.label_conflicts, reports_archive=archive, reports_recent=recent
    )
    expected = [
        ("crime", 310, "BURGLARY", 1, 2, 2),
        ("crime", 310, "BREAK-IN", 1, 0, 2),
    ]
    assert_rows_equal(conflicts, expected)


def test_repair_audit_counts_only_changed_values(run):
    unchanged = {
        "vict_sex": "x ",
        "vict_descent": "X",
        "lat": "0.0",
        "lon": "",
        "premis_cd": "0",
    }
    repairs = run(
        quality.audit_repairs,
        (1, "2021-03-07", unchanged),
        (
            2,
            "2021-03-07",
            {"vict_age": "-1", "vict_sex": "", "weapon_used_cd": "400", "lon": "0"},
        ),
        (1, "2021-12-31", {"vict_age": "0", "vict_descent": "-", "premis_desc": ""}),
        (1, "2010-01-01", {"rpt_dist_no": "", "status_cd": "CC"}),
    )
    applied_twice = (
        "age_negative",
        "sex_replaced",
        "weapon_dropped",
        "coordinate_zero",
    )
    applied_once = ("age_zero", "ethnicity_replaced", "location_type_dropped")
    assert_rows_equal(
        repairs,
        [
            *((2021, name, 2, 0.5) for name in applied_twice),
            *((2021, name, 1, 0.25) for name in applied_once),
            *((2010, name, 1, 1.0) for name in ("district_missing", "status_unknown")),
        ],
    )


def test_area_mismatch_rate_uses_only_comparable_rows(run):
    mismatches = run(
        quality.area_mismatches,
        (2, "2021-03-07", {"area": "1", "area_name": "Other"}),
        (1, "2011-01-01", {"area": "02"}),
        (1, "2021-03-07", {"area": "2"}),
        (3, "2021-03-07", {"area": ""}),
        (1, "2021-03-07", {"area": "2", "rpt_dist_no": "300"}),
        (1, "2021-03-07", {"area": "2", "rpt_dist_no": "177"}),
    )
    assert_rows_equal(mismatches, [(108, 2, 1, 2, date(2011, 1, 1), DAY, 0.5)])


def test_captions_use_calendar_years_and_omit_them_for_empty_ranges(run):
    date_ranges = [
        (None, None),
        (date(2021, 12, 31), date(2030, 1, 1)),
        (DAY, date(2021, 3, 6)),
    ]
    selections = [
        {
            "selection_id": index,
            "date_from": start,
            "date_to": end,
            "areas": ["Nowhere"],
        }
        for index, (start, end) in enumerate(date_ranges)
    ]
    reports = ((1, day, {}) for day in ("2015-12-31", "2018-06-01", "2021-03-07"))
    titles = ("2021 Total Crimes", "2021 Juvenile Arrests")
    assert_rows_equal(
        run(reporting.period_captions, *reports, report_selections=selections),
        [
            (0, 2018, 2021, *titles, "CRIME TREND [2018-2021]"),
            (1, 2021, 2021, *titles, "CRIME TREND [2021-2021]"),
            (2, None, None, " Total Crimes", " Juvenile Arrests", "CRIME TREND [-]"),
        ],
    )


def test_city_rank_has_gaps_after_ties_and_area_rank_is_dense(run):
    crime_counts = {
        2016: {108: 2, 109: 2, 110: 1},
        2017: {108: 1, 110: 2, 0: 3},
        2019: {108: 1},
    }
    reports = (
        (count, f"{year}-01-01", {"rpt_dist_no": str(district)})
        for year, counts in crime_counts.items()
        for district, count in counts.items()
    )
    assert_rows_equal(
        run(reporting.rank_districts, *reports),
        [
            (2016, 108, "Hill", 2, 1, 1, None),
            (2016, 109, "Hill", 2, 1, 1, None),
            (2016, 110, "Hill", 1, 2, 3, None),
            (2017, 0, None, 3, 1, 1, None),
            (2017, 110, "Hill", 2, 1, 2, 1),
            (2017, 108, "Hill", 1, 2, 3, -2),
            (2019, 108, "Hill", 1, 1, 1, None),
        ],
    )


def test_year_to_date_uses_latest_report_day_as_cutoff_for_every_year(run):
    days = {
        "2018-03-07": 4,
        "2018-03-08": 9,
        "2020-02-29": 2,
        "2020-12-31": 9,
        "2021-03-07": 3,
    }
    change = run(
        reporting.year_to_date_change,
        *((count, day, {}) for day, count in days.items()),
    )
    assert_rows_equal(
        change.drop("area", "crime_cluster"),
        [
            (2018, 4, None, None),
            (2019, None, 4, -1.0),
            (2020, 2, None, None),
            (2021, 3, 2, 0.5),
        ],
    )


def test_address_concentration_thresholds_are_inclusive(run):
    streets = {"1 A ST": 2, " 1  a st": 1, "2 B ST": 2, "3 C ST": 2, "": 5}
    streets |= {f"{number} D ST": 1 for number in range(4)}
    reports = [
        (n, "2021-03-07", {"street_location": street}) for street, n in streets.items()
    ]
    other_district = (
        1,
        "2021-03-07",
        {"street_location": "1 A ST", "rpt_dist_no": "109"},
    )
    concentration = run(analysis.address_concentration, *reports, other_district)
    assert_rows_equal(concentration, [(2021, "Non Violent", 12, 8, 1, 3, 0.25)])


def test_hotspots_connect_diagonally_and_include_cells_at_twice_the_mean(run):
    cell_counts = {(1, -3): 4, (2, -4): 4, (3, -3): 4, (1, -1): 4, (1, -2): 3}
    cell_counts |= {(9, x): 1 for x in range(-9, 0)}
    reports = (
        (
            count,
            "2021-03-07",
            {"lat": f"{(y + 0.5) / 256:.5f}", "lon": f"{(x + 0.5) / 256:.5f}"},
        )
        for (y, x), count in cell_counts.items()
    )
    assert_rows_equal(
        run(analysis.hotspot_regions, *reports),
        [
            *((2021, y, x, 1, -3, 3, 12) for y, x in ((1, -3), (2, -4), (3, -3))),
            (2021, 1, -1, 1, -1, 1, 4),
        ],
    )


def test_juvenile_shares_count_arrests_only_and_keep_the_null_bureau(run):
    robbery = {"crm_cd": "210", "crm_cd_desc": "ROBBERY"}
    shares = run(
        reporting.juvenile_share_by_cluster,
        (3, "2021-03-07", {"status_cd": "JA"}),
        (1, "2021-03-07", {"status_cd": "JA", **robbery}),
        (5, "2021-03-07", {"status_cd": "JO", **robbery}),
        (5, "2020-03-07", {"status_cd": "AA"}),
        (2, "2021-03-07", {"status_cd": "JA", "rpt_dist_no": "300"}),
    )
    expected = [
        ("Up", "Burglary", 3, 0.75),
        ("Up", "Robbery", 1, 0.25),
        (None, "Burglary", 2, 1.0),
    ]
    assert_rows_equal(shares, [(2021, *row) for row in expected])


def test_juvenile_quarterly_change_extends_to_end_of_calendar(run):
    days = {"2020-03-31": 2, "2020-04-01": 1, "2021-01-01": 3}
    arrests = {"status_cd": "JA", "rpt_dist_no": "300"}
    change = run(
        reporting.juvenile_change_by_quarter,
        *((n, d, arrests) for d, n in days.items()),
    )
    assert_rows_equal(
        change.drop("violent"),
        [
            (2020, 1, None, 2, None, None),
            (2020, 2, None, 1, None, None),
            (2021, 1, None, 3, 2, 0.5),
            (2021, 2, None, None, 1, -1.0),
        ],
    )
