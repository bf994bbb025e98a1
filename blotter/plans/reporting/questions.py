"""Saved questions and page layouts from config tables, evaluated together with a shared scan.

The queries return different columns, so all results are unpivoted to a common long format with
one row per measure value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, inline, lit, make_date, struct, when

from blotter.concurrency import map_concurrently
from blotter.operators.joins import union_by_name
from blotter.plans.reporting.ad_hoc import MeasureQuery
from blotter.plans.reporting.model import ReportModel
from blotter.sources.constants import create_literal_df
from blotter.sources.scratch import materialize

# Maximum number of queries that share a scan, which limits the width of the query plan.
QUESTIONS_PER_SCAN = 32

# Measure aliases used by report authors, mapped to their canonical names.
ALIASES = {
    "juvenile_share": "juvenile_arrests_share",
    "juvenile_change": "juvenile_arrests_change",
    "top_areas_with_total": "top_areas_crimes",
}

_ANSWER_SCHEMA = (
    "id bigint, is_total boolean, period_start date, members array<string>, "
    "measure string, value double, label string"
)


def read_questions(questions: DataFrame) -> dict[int, MeasureQuery]:
    """Parse ``measure_questions`` into queries keyed by id.

    This is a config table, so it is collected to the driver in full.
    """
    df = questions.withColumns(
        {c: col(c).cast("string") for c in ("date_from", "date_to")}
    )
    return {
        row.question_id: _parse_query(row, _parse_filters(row), row.top_n)
        for row in df.collect()
    }


def read_visuals(
    visuals: DataFrame, where: Mapping, top_n: int
) -> dict[int, MeasureQuery]:
    """Parse ``dashboard_visuals`` into queries keyed by id, all with the same report filters."""
    return {row.visual_id: _parse_query(row, where, top_n) for row in visuals.collect()}


def model_columns(queries: Mapping[int, MeasureQuery]) -> list[str]:
    """Return the model columns required to evaluate all the queries."""
    return sorted({name for query in queries.values() for name in query.model_columns})


def answer_all(model: ReportModel, queries: Mapping[int, MeasureQuery]) -> DataFrame:
    """Evaluate the queries in batches and union their results.

    Returns one row per query ``id``, group and ``measure`` that has a ``value`` or a ``label``.
    A group is identified by ``period_start``, if the query has a time grain, and by ``members``,
    its grouping values as strings in group-by order. ``is_total`` rows omit the last member.
    """
    spark = model.crimes.sparkSession
    query_ids = sorted(queries)

    def evaluate_query(task: tuple[int, ReportModel]) -> DataFrame:
        query_id, summary = task
        unpivoted = _unpivot_measures(
            queries[query_id], queries[query_id].answer_from(summary)
        )
        return materialize(unpivoted.withColumn("id", lit(query_id).cast("bigint")))

    results = [create_literal_df(spark, [], _ANSWER_SCHEMA)]
    for start in range(0, len(query_ids), QUESTIONS_PER_SCAN):
        batch = query_ids[start : start + QUESTIONS_PER_SCAN]
        summaries = model.summaries(
            [queries[query_id].summary_needed(model) for query_id in batch]
        )
        results += map_concurrently(spark, evaluate_query, zip(batch, summaries))
    return union_by_name(results).replace(
        {name: alias for alias, name in ALIASES.items()}, subset="measure"
    )


def _parse_query(row: Row, where: Mapping, top_n: int) -> MeasureQuery:
    measures = [ALIASES.get(name, name) for name in row.measures]
    grain = None if row.time_grain == "none" else row.time_grain
    include_totals = "top_areas_with_total" in row.measures and row.group_by[-1:] == [
        "area"
    ]
    return MeasureQuery(measures, row.group_by, where, grain, top_n, include_totals)


def _parse_filters(question: Row) -> dict[str, Sequence | Mapping]:
    """Parse a question's filters and date range into a mapping keyed by column.

    Value lists on the same column are intersected. An empty list applies no filter, and a null
    value matches nothing.
    """
    where = {}
    for column, values in filter(None, question.filters or ()):
        if column and values:
            allowed = {value.lower() for value in values if value is not None}
            where[column] = sorted(allowed.intersection(where.get(column, allowed)))
    if question.date_from or question.date_to:
        where["report_date"] = {"from": question.date_from, "to": question.date_to}
    return where


def _unpivot_measures(query: MeasureQuery, result: DataFrame) -> DataFrame:
    def build_measure_struct(name: str) -> Column:
        is_text = dict(result.dtypes)[name] == "string"
        value, label = (lit(None), col(name)) if is_text else (col(name), lit(None))
        fields = (
            value.cast("double").alias("value"),
            label.cast("string").alias("label"),
        )
        return struct(lit(name).alias("measure"), *fields)

    is_total = col("is_total") if query.totals else lit(False)
    return result.select(
        is_total.alias("is_total"),
        _period_start(query.grain).alias("period_start"),
        when(is_total, _to_string_array(query.by[:-1]))
        .otherwise(_to_string_array(query.by))
        .alias("members"),
        inline(array(*map(build_measure_struct, dict.fromkeys(query.measures)))),
    ).dropna(how="all", subset=["value", "label"])


def _to_string_array(columns: Iterable[str]) -> Column:
    return array(*(col(name).cast("string") for name in columns)).cast("array<string>")


def _period_start(grain: str | None) -> Column:
    start_months = {
        "year": 1,
        "quarter": 3 * col("report_quarter") - 2,
        "month": col("report_month"),
    }
    if grain in start_months:
        return make_date("report_year", lit(start_months[grain]), lit(1))
    return col("report_date") if grain else lit(None).cast("date")
