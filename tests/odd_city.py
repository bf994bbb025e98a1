"""Generate a small city dataset that covers the edge cases the input schemas allow.

All data, including the corrupted text, is synthetic. Values are drawn from small pools so that
ties, duplicates, chains and leap days are common.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from blotter.schemas import DIMENSIONS, EXTRACT_SCHEMA, FACT_COLUMNS
from tests.support import listed, report, upsert, make_withdrawal, write_inputs

BLANK_VALUES = (None, "", "  ")
INVALID_NUMBERS = ("x", "1.0", "+1", "1\t", "1\n", "1 1", "١٢", "1e2")

# 2018 has no reports at all.
DAYS = tuple(
    str(date.fromisoformat(start) + timedelta(days))
    for start in (
        "2012-06-01",
        "2015-12-28",
        "2016-02-25",
        "2017-02-25",
        "2019-02-25",
        "2020-02-25",
        "2020-11-01",
        "2021-02-25",
    )
    for days in (0, 1, 3, 4, 5, 8, 12)
)

CRIMES = {
    "310": ("BURGLARY", "burglary", "BURGLARY, ATTEMPTED"),
    "320": ("BURGLARY FROM SHED",),
    "522": ("SCOOTER STOLEN",),
    "626": ("INTIMATE PARTNER - SIMPLE ASSAULT",),
    "236": ("INTIMATE PARTNER - AGGRAVATED ASSAULT",),
    "210": ("ROBBERY",),
    "211": ("ROBBERY", "ROBBERY "),
    "956": ("LETTERS, LEWD  -  TELEPHONE CALLS, LEWD",),
    "760": ("LASCIVIOUS ACT WITH CHILD",),
    "999": ("",),
    "0": ("ÉCLAIR THEFT-GRAND",),
}

STREETS = (
    "100 ELM ST",
    " 100   elm  st ",
    "200 ELM ST",
    "ELMM ST",
    "ELMMM ST",
    "LM ST",
    "ÉLM ST",
    "E\U0001f333M ST",
    "14TH ST",
    "15TH ST",
    "300 14TH SST",
    "O'NEIL-SMITH/JR (WEST)X",
    "A\tB\xa0C",
    'THE "OLD" MILL, \\ REAR',
    "A",
    "B",
    "7",
    "SEE REMARK " * 60 + "A",
    "SEE REMARK " * 60 + "B",
)

# Maps each raw column to (common values, rare values).
COLUMN_VALUE_POOLS = {
    "area": (("01", "1", "02", "03"), ("9", "10000", *INVALID_NUMBERS)),
    "rpt_dist_no": (
        (
            "0108",
            "108",
            " 180 ",
            "100",
            "199",
            "205",
            "250",
            "305",
            "399",
            "450",
            "9999",
        ),
        ("0000", "12345", *INVALID_NUMBERS),
    ),
    "vict_age": (
        ("0", "1", "10", "11", "-3", "070", "71", "255"),
        ("-0", "-255", "256", "999", "-", "0001", *INVALID_NUMBERS),
    ),
    "vict_sex": (("M", "F", "X", "m", "F "), ("H", "-", " M", "MM")),
    "vict_descent": (
        ("A", "H", "W", "B", "L", "k ", "X", "-"),
        ("Q", "- ", " W", "WW", "é"),
    ),
    "premis_cd": (("101", "0101", "102", "103"), ("0", "104", *INVALID_NUMBERS)),
    "premis_desc": (("STREET", "street", "BAR/CLUB", ""), ("  SHOP  (FOOD)",)),
    "weapon_used_cd": (
        ("", "", "100", "101", "125", "126", "500", "505"),
        ("0", *INVALID_NUMBERS),
    ),
    "weapon_desc": (("", "GUN", "STICK"), ("gun ",)),
    "status_cd": (("AA", "JA", "AO", "JO", "IC", "ja "), ("CC", " AA")),
    "street_location": (STREETS, ("\t",)),
    "cross_street": (("", "", *STREETS[:6]), ("\t",)),
    "lat": (
        ("31.2", "31.2", "31.204", "31.208", "31.212", "31.3", " 31.25 "),
        ("0", " 0 ", "0.0", "-31.2", "999", "31.", ".5", "NaN"),
    ),
    "lon": (
        ("-41.5", "-41.5", "-41.5001", "-41.504", "-41.6"),
        ("0", "-0", "41.5", "-1000"),
    ),
}

INVALID_TIMESTAMPS = (
    "02/29/2021 12:00:00 AM",
    "02/29/1900 12:00:00 AM",
    "13/01/2021 12:00:00 AM",
    "04/31/2021 12:00:00 AM",
    "01/01/0000 12:00:00 AM",
    "03/07/2021 00:00:00 AM",
    "03/07/2021 13:00:00 PM",
    "03/07/2021 12:60:00 AM",
    "03/07/2021 12:00:00 am",
    "03/07/2021 12:00:00 AM\n",
    "3/7/2021 12:00:00 AM",
    "2021-03-07",
)


def write_edge_case_inputs(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    archive = _generate_extract(rng, range(900))
    recent = _generate_extract(rng, range(880, 1400)) + rng.sample(archive, 20)
    revised = [_maybe_revise_report(rng, row) for row in recent if rng.random() > 0.03]
    return write_inputs(
        folder,
        reports_archive=archive,
        reports_recent=recent,
        reports_refreshed=revised + _generate_extract(rng, range(1390, 1430)),
        report_updates=_generate_updates(rng),
        extract_lines=_generate_extract_lines(rng),
        fact_inserts=_generate_inserts(rng),
        reporting_districts=_district_list(),
        dimension_edits=_edits(rng),
        report_selections=_generate_selections(rng),
    )


def _generate_report(rng: Random, number: int) -> dict:
    code = rng.choice((*CRIMES, "310", "310"))
    row = report(
        number, rng.choice(DAYS), crm_cd=code, crm_cd_desc=rng.choice(CRIMES[code])
    )
    for column, (common, rare) in COLUMN_VALUE_POOLS.items():
        row[column] = rng.choice(
            rng.choices((common, rare, BLANK_VALUES), (95, 2, 3))[0]
        )
    names = {"02": ("Dale", "Dale", "DALE"), "03": ("Étang",)}.get(
        row["area"], ("Hill", "")
    )
    row["area_name"] = rng.choice(names)
    invalid_values = {
        "dr_no": ("1" * 19, *INVALID_NUMBERS),
        "date_rptd": INVALID_TIMESTAMPS,
        "crm_cd": INVALID_NUMBERS,
    }
    for column, values in invalid_values.items():
        if rng.random() < 0.03:
            row[column] = rng.choice((*values, *BLANK_VALUES))
    return row


def _generate_extract(rng: Random, report_numbers: range) -> list[dict]:
    rows = [_generate_report(rng, number) for number in report_numbers]
    for row in rng.sample(rows, len(rows) // 10):
        reformatted = {
            "dr_no": f" 0{row['dr_no']}",
            "weapon_desc": row["weapon_desc"] or None,
        }
        swapped = {
            "street_location": row["cross_street"],
            "cross_street": row["street_location"],
        }
        overrides = rng.choice(({}, reformatted, swapped, {"status_desc": "Shut"}))
        rows.append({**row, **overrides})
    rng.shuffle(rows)
    return rows


def _maybe_revise_report(rng: Random, row: dict) -> dict:
    new_values = _generate_report(rng, 0)
    columns = rng.sample(list(EXTRACT_SCHEMA)[1:], rng.choice((0, 0, 0, 0, 1, 3)))
    return {**row, **{column: new_values[column] for column in columns}}


def _generate_updates(rng: Random) -> list[dict]:
    new_dim_members = (
        {},
        {},
        {},
        {"crm_cd": "777", "crm_cd_desc": rng.choice(("NEW CRIME", ""))},
        {"rpt_dist_no": "177"},
        {"rpt_dist_no": "277"},
        {"premis_cd": "888", "premis_desc": "NEW PLACE", "weapon_used_cd": "889"},
    )
    updates = []
    for update_id in rng.sample(range(1000), 500):
        # Whole-day and half-hour offsets produce tied timestamps and gaps of exactly 72 hours.
        offset = timedelta(days=rng.randrange(80), minutes=rng.choice((0, 0, 30)))
        changed_at = str(datetime(2025, 2, 1, 2, 15) + offset)
        week = offset.days // 7 + rng.choice((4, 4, 4, 5, 12))
        number = rng.choice((rng.randrange(1360, 1480), rng.randrange(1397, 1403)))
        if rng.random() < 0.15:
            dr_no = rng.choice((number, f"0{number} ", number, "", "x"))
            updates.append(
                {
                    **_generate_report(rng, 0),
                    **make_withdrawal(update_id, changed_at, week, dr_no),
                }
            )
        else:
            address = {"street_location": rng.choice(STREETS[:3])}
            row = {**_generate_report(rng, number), **rng.choice(({}, address))}
            updates.append(
                upsert(
                    update_id, changed_at, week, {**row, **rng.choice(new_dim_members)}
                )
            )
    return updates + rng.sample(updates, 40)


def _generate_extract_lines(rng: Random) -> list[dict]:
    def make_csv_line(number: int) -> str:
        buffer = io.StringIO()
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        values = [
            (value or "").replace("\n", "")
            for value in _generate_report(rng, number).values()
        ]
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue()

    header = ",".join(EXTRACT_SCHEMA)
    edge_case_lines = [
        "",
        "   ",
        "\t",
        "," * 19,
        "," * 20,
        "," * 19 + '"cut',
        "#" + "," * 19,
        header,
    ]
    files = {
        "001": [make_csv_line(number) for number in range(40)]
        + edge_case_lines
        + [make_csv_line(1)[:30]],
        "_week 2+%41=.csv": [make_csv_line(7)] * 3 + ['"",' * 19 + '""""'],
        "broken.csv": ['"never closed'],
        "empty.csv": [],
        "blank.csv": [""],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def _generate_inserts(rng: Random) -> list[dict]:
    pools = {
        "crime_key": (*range(1385, 1415), None),
        "report_date": (date(2021, 5, 1), date(2009, 1, 1)),
        "district": (108, 108, 199, 0, 100, 180, 777, None),
        "main_crime": (310, 310, 522, 210, 999, 5),
        "victim_age": (-4, 30, None),
        "victim_sex": (*"MFXMFXm", None),
        "victim_ethnicity": (*"WHBAX", "W "),
        "location_type": (101, 102, 0),
        "weapon": (0, 0, 0, 500, 500, 7),
        "status": (1, 2, 3, 5, 6, 7),
        "rounded_street": ("not  cleaned", None),
        "cross_street": ("",),
        "latitude": (0.0, 31.25),
        "longitude": (-41.5, None),
    }
    return [
        {
            "insert_id": insert_id,
            "named_columns": [c for c in FACT_COLUMNS if rng.random() < 0.9]
            + [None, "STATUS"],
            **{column: rng.choice(pool) for column, pool in pools.items()},
        }
        for insert_id in rng.sample(range(1000), 200)
    ]


def _district_list() -> list[dict]:
    return [
        listed(108),
        listed(180, bureau="up bureau"),
        listed(205, 2, "EAST  BUREAU"),
        listed(260, 2, "WEST"),
        listed(305, " 03 ", " ODD BUREAU"),
        listed(420, 3, " ODD BUREAU"),
        listed(610, "x", "  "),
        listed(710, 7, None),
        {**listed(110), "shape_area": "0", "shape_length": "n/a"},
        {**listed(111), "shape_area": "-5", "shape_length": ""},
    ]


def _edits(rng: Random) -> list[dict]:
    keys = {
        "crime": ("310", "0310", "210", "522", "999", "9000", " 320", "x"),
        "district": ("108", "0", "710", "610", "9000", "9001"),
        "ethnicity": ("W", "Q", "Y", "w", "WW"),
        "location_type": ("101", "104", "105"),
        "sex": ("X", "U", "M"),
        "status": ("5", "7", "00007"),
        "weapon": ("500", "505", "9000"),
    }
    edits = []
    for edit_id in rng.sample(range(1000), 150):
        name = rng.choice(list(DIMENSIONS))
        kind = rng.choice(("rekey", "rekey", "delete"))
        new_key = rng.choice((*keys[name], None)) if kind == "rekey" else None
        request = {"edit_id": edit_id, "dim_name": name, "edit_kind": kind}
        edits.append({**request, "old_key": rng.choice(keys[name]), "new_key": new_key})
    return edits


def _generate_selections(rng: Random) -> list[dict]:
    date_ranges = [
        (None, None),
        ("2021-02-01", "2021-02-28"),
        ("2021-02-02", "2021-03-31"),
        ("2020-02-29", "2020-02-29"),
        ("2020-02-28", "2020-02-29"),
        ("2020-02-29", "2020-02-28"),
        ("2018-01-01", "2018-12-31"),
        ("2010-01-01", "2017-02-27"),
        ("2021-06-01", "2030-01-01"),
        ("2022-01-01", None),
        (None, "2015-12-31"),
    ]
    filter_options = {
        "areas": (None, None, [], ["HILL", "hill", None], ["étang", "Dale"], [None]),
        "clusters": (None, None, [], ["robbery", "ASSAULT", "Stolen"], ["Nothing"]),
        "victim_sexes": (None, None, ["m", "F"], ["X"]),
    }
    return [
        {
            "selection_id": selection_id,
            "date_from": start and date.fromisoformat(start),
            "date_to": end and date.fromisoformat(end),
            **{name: rng.choice(options) for name, options in filter_options.items()},
            "top_n_areas": rng.randint(1, 3),
            "top_n_crimes": rng.randint(1, 4),
        }
        for selection_id, (start, end) in enumerate(date_ranges * 4)
    ]
