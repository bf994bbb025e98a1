"""Compute measures for all saved filter selections in one run.

Crimes are pre-aggregated by month and filter column, keeping daily grain only for months that a
selection partially covers. This bounds the work regardless of the number of reports. Each
selection is then joined only to the counts for the months it covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_union,
    coalesce,
    collect_set,
    count_if,
    date_add,
    dayofmonth,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    nullifzero,
    size,
    transform,
    when,
    year,
)

from blotter.functions.dates import in_prior_year_range, month_start, months_in_range
from blotter.functions.ratios import relative_change
from blotter.operators.totals import aggregate_levels
from blotter.plans.reporting import top_n
from blotter.plans.reporting.measures import COUNTS, counts, year_titles
from blotter.plans.reporting.model import ReportModel
from blotter.sources.scratch import materialize

# Maps each list filter in a selection to the model column it applies to.
LIST_FILTERS = {
    "areas": "area",
    "clusters": "crime_cluster",
    "victim_sexes": "victim_sex",
}
MODEL_COLUMNS = (*LIST_FILTERS.values(), "status")
MEASURES = ("crimes", "arrests", "juvenile_arrests")

_BASE_COLUMNS = ("report_date", *LIST_FILTERS.values())


@dataclass(frozen=True)
class DatedCounts:
    """Base counts by date and filter column, with the selections that set their date grain."""

    counts: DataFrame
    selections: DataFrame

    @classmethod
    def of(cls, model: ReportModel, selections: DataFrame) -> DatedCounts:
        ranges = _clip_to_calendar(model, selections)
        return cls(
            counts(_coarsen_dates(model, ranges), MEASURES, _BASE_COLUMNS), ranges
        )

    @classmethod
    def by_each(
        cls,
        model: ReportModel,
        selections: DataFrame,
        breakdowns: Sequence[Sequence[str]],
    ) -> list[DatedCounts]:
        """Build counts for several distinct sets of extra grouping columns in a single scan."""
        ranges = _clip_to_calendar(model, selections)
        levels = {
            level: [*_BASE_COLUMNS, *columns]
            for level, columns in enumerate(breakdowns)
        }
        star_df = _coarsen_dates(model, ranges).star(
            chain(["status"], *levels.values())
        )
        aggs = (
            nullifzero(count_if(COUNTS[name].condition())).alias(name)
            for name in MEASURES
        )
        counts_df = materialize(
            aggregate_levels(star_df, levels, "level", *aggs), "level"
        )
        return [
            cls(counts_df.filter(F.col("level") == level), ranges) for level in levels
        ]

    def selected(self, by: Sequence[str], all_clusters: bool = False) -> DataFrame:
        """Return the base counts per selection and group.

        If ``all_clusters`` is set, the cluster filter is skipped. Include ``is_chosen`` in ``by``
        to see which clusters match it.
        """
        months = months_in_range(F.col("first_day"), F.col("last_day"))
        df = self._matching_days(months).filter(_in_range())
        grouped = (df if all_clusters else df.filter("is_chosen")).groupBy(
            "selection_id", *by
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in MEASURES))

    def totals(self) -> DataFrame:
        """Return each selection's base counts and its year-over-year change in crimes."""
        first_day = F.col("first_day")
        last_day = F.col("last_day")
        months = array_union(
            months_in_range(first_day, last_day),
            months_in_range(add_months(first_day, -12), add_months(last_day, -12)),
        )
        is_prior_year = in_prior_year_range(F.col("report_date"), first_day, last_day)
        totals = (
            self._matching_days(months)
            .filter("is_chosen")
            .groupBy("selection_id")
            .agg(
                *(
                    F.sum(when(_in_range(), F.col(name))).alias(name)
                    for name in MEASURES
                ),
                F.sum(when(is_prior_year, F.col("crimes"))).alias("prior_crimes"),
            )
        )
        return (
            self.selections.select("selection_id")
            .join(totals, "selection_id", "left")
            .withColumn(
                "crimes_change", relative_change(F.col("crimes"), F.col("prior_crimes"))
            )
        )

    def top_areas(self) -> DataFrame:
        """Return each selection's top areas, plus a total across all of its selected areas."""
        areas = self.selected(["top_n_areas", "area"])
        return top_n.top_areas(areas, ["selection_id"], F.col("top_n_areas"))

    def top_clusters(self, measures: Sequence[str]) -> DataFrame:
        """Return the given ``measures`` for each selection's top clusters and their total."""
        clusters = self.selected(
            ["top_n_crimes", "crime_cluster", "is_chosen"], all_clusters=True
        )
        return top_n.top_clusters(
            clusters, ["selection_id"], F.col("top_n_crimes")
        ).select("selection_id", "is_total", "crime_cluster", "cluster_rank", *measures)

    def _matching_days(self, months: Column) -> DataFrame:
        """Join each selection to the counts in ``months`` and apply its area and sex filters."""
        lowered = {name: transform(name, lower) for name in LIST_FILTERS}
        exploded = self.selections.withColumns(lowered).withColumn(
            "month_start", explode(months)
        )
        return (
            self.counts.withColumn("month_start", month_start("report_date"))
            .withColumns(
                {f"{name}_entry": lower(col) for name, col in LIST_FILTERS.items()}
            )
            .join(exploded, "month_start")
            .filter(
                _matches_list_filter("areas") & _matches_list_filter("victim_sexes")
            )
            .withColumn("is_chosen", _matches_list_filter("clusters"))
        )


def build_titles(model: ReportModel, selections: DataFrame) -> DataFrame:
    """Return each selection's first and last calendar year and the titles derived from them."""
    first_year = year("first_day")
    last_year = year("last_day")
    titles = year_titles(first_year, last_year)
    return _clip_to_calendar(model, selections).select(
        "selection_id",
        first_year.alias("first_year"),
        last_year.alias("last_year"),
        *(title.alias(name) for name, title in titles.items()),
    )


def _clip_to_calendar(model: ReportModel, selections: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day``, clipped to the calendar (null if there is no overlap)."""
    start = model.calendar_start
    end = model.calendar_end
    first_day = greatest("date_from", start)
    last_day = least("date_to", end)
    has_overlap = start.isNotNull() & (first_day <= last_day)
    return selections.withColumns(
        {
            "first_day": when(has_overlap, first_day),
            "last_day": when(has_overlap, last_day),
        }
    )


def _coarsen_dates(model: ReportModel, ranges: DataFrame) -> ReportModel:
    """Truncate report dates to the month, unless a range or its prior year partially covers it."""
    bounds = ranges.select(
        explode(array("first_day", date_add("last_day", 1))).alias("day")
    )
    month = month_start("day")
    partial_months = bounds.filter(dayofmonth("day") > 1).agg(
        array_union(collect_set(month), collect_set(add_months(month, -12)))
    )
    day = F.col("report_date")
    truncated = month_start("report_date")
    date_col = when(array_contains(partial_months.scalar(), truncated), day).otherwise(
        truncated
    )
    return replace(model, crimes=model.crimes.withColumn("report_date", date_col))


def _matches_list_filter(name: str) -> Column:
    in_list = coalesce(array_contains(name, F.col(f"{name}_entry")), lit(False))
    return isnull(name) | (size(name) == 0) | in_list


def _in_range() -> Column:
    return F.col("report_date").between(F.col("first_day"), F.col("last_day"))
