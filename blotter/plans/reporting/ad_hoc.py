"""Ad hoc queries over named measures, with configurable grouping, filters and top-N limit."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    dayofmonth,
    explode,
    last_day,
    lit,
    lower,
    try_divide,
    when,
)

from blotter.errors import InvalidQueryError
from blotter.functions.dates import is_leap_day
from blotter.functions.logic import all_of, any_of
from blotter.functions.ratios import relative_change
from blotter.operators.joins import union_by_name
from blotter.plans.reporting import top_n
from blotter.plans.reporting.measures import (
    CARD_TIERS,
    COUNTS,
    STATUS_COLUMNS,
    Filters,
    card_labels,
    counts,
    most_common_crime,
    year_titles,
)
from blotter.plans.reporting.model import (
    DATE_PARTS,
    STAR_COLUMNS,
    ReportModel,
    SummaryRequest,
    with_date_parts,
)

GRAINS = {
    "year": ("report_year",),
    "quarter": ("report_year", "report_quarter"),
    "month": ("report_year", "report_month"),
    "day": ("report_date",),
}

# Maps each measure that ranks the members of a column to that column.
MEMBER_MEASURES = {
    "most_common_crime": "crime_description",
    "top_areas_crimes": "area",
    "top_clusters_frequency": "crime_cluster",
    "top_clusters_arrests": "crime_cluster",
}

TITLES = ("crimes_title", "juvenile_title", "trend_title")

MEASURES = (
    *(
        fmt.format(name)
        for name in COUNTS
        for fmt in ("{}", "{}_share", "prior_{}", "{}_change")
    ),
    *(f"{name}_label" for name in CARD_TIERS),
    *MEMBER_MEASURES,
    *TITLES,
)

_CALENDAR_COLUMNS = ("report_date", *DATE_PARTS)
# Some measures override filters on these columns, so those filters cannot be pushed down.
_OVERRIDABLE_COLUMNS = (*_CALENDAR_COLUMNS, *STATUS_COLUMNS, "crime_cluster")
_RANGE_OPERATORS = {"from": operator.ge, "to": operator.le}


@dataclass(frozen=True)
class MeasureQuery:
    """An ad hoc query against the reporting model.

    Attributes:
        measures: names from ``MEASURES``. A share is a fraction of the filtered total. A top-N
            measure is returned per member if its column is in ``by``, and as a total otherwise.
            A title names the selected years, and is the same in all groups.
        by: model columns to group by.
        where: for each filtered column, a condition, a list of allowed values, or a range such as
            ``{"from": "2021-03-01", "to": "2021-06-30"}``. Listed strings are matched
            case-insensitively. Range bounds are inclusive, and either may be omitted.
        grain: a key of ``GRAINS``, to group by time as well.
        top_n: the number of ranks that the top-N measures include.
        totals: whether to add rollup rows, flagged by ``is_total``. These are the query's results
            without its last ``by`` column, or without its grain if ``by`` is empty.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Mapping[str, Column | Sequence | Mapping] = field(default_factory=dict)
    grain: str | None = None
    top_n: int = 5
    totals: bool = False

    def __post_init__(self) -> None:
        if not self.measures:
            raise InvalidQueryError("name at least one measure")
        _validate_names("measure", self.measures, MEASURES)
        _validate_names("column", [*self.by, *self.where], [*STAR_COLUMNS, *DATE_PARTS])
        _validate_names("grain", [self.grain] if self.grain else [], list(GRAINS))
        for spec in self.where.values():
            _validate_names(
                "end", list(spec) if isinstance(spec, Mapping) else [], _RANGE_OPERATORS
            )

    @property
    def groups(self) -> list[str]:
        return list(dict.fromkeys([*GRAINS.get(self.grain, ()), *self.by]))

    @property
    def model_columns(self) -> list[str]:
        """The model columns required to evaluate the query."""
        query_cols = [*self.groups, *self.where]
        member_cols = [
            MEMBER_MEASURES[name] for name in self.measures if name in MEMBER_MEASURES
        ]
        uses_status = any(name in STATUS_COLUMNS for name in query_cols)
        return [
            *query_cols,
            *member_cols,
            *(STATUS_COLUMNS if uses_status else ["status"]),
        ]

    def evaluate(self, model: ReportModel) -> DataFrame:
        """Return one row per group that has at least one non-null measure.

        The crimes are aggregated once, and all measures and totals are derived from that summary.
        """
        (summary,) = model.summaries([self.summary_needed(model)])
        return self.answer_from(summary)

    def summary_needed(self, model: ReportModel) -> SummaryRequest:
        """Build the query's summary request, pushing down filters that apply to all measures."""
        deferred = self._conditions(set_aside=True)
        pushdown = self._conditions(set_aside=False)
        if date_filters := _get_date_filters(deferred):
            pushdown["report_year"] = col("report_year").isin(
                self._years_read(model, date_filters)
            )
        return SummaryRequest(replace(self, where=deferred).model_columns, pushdown)

    def answer_from(self, summary: ReportModel) -> DataFrame:
        """Evaluate the query against the pre-aggregated model built for ``summary_needed``."""
        deferred = self._conditions(set_aside=True)
        detail = self._answer(summary, deferred)
        if not self.totals:
            return detail
        rollup_query = (
            replace(self, by=self.by[:-1]) if self.by else replace(self, grain=None)
        )
        levels = {False: detail, True: rollup_query._answer(summary, deferred)}
        return union_by_name(
            df.select(lit(is_total).alias("is_total"), "*")
            for is_total, df in levels.items()
        )

    @property
    def _compared(self) -> list[str]:
        """The count measures that require prior-year values."""
        return [
            n
            for n in COUNTS
            if {f"prior_{n}", f"{n}_change"}.intersection(self.measures)
        ]

    def _conditions(self, set_aside: bool) -> Filters:
        names = (
            name for name in self.where if (name in _OVERRIDABLE_COLUMNS) == set_aside
        )
        return {name: _build_filter_condition(name, self.where[name]) for name in names}

    def _years_read(self, model: ReportModel, date_filters: Filters) -> list[int]:
        years = (
            _selected_days(model, date_filters)
            .select(F.year("report_date"))
            .distinct()
            .collect()
        )
        return sorted(
            {year - offset for (year,) in years for offset in (0, bool(self._compared))}
        )

    def _answer(self, model: ReportModel, where: Filters) -> DataFrame:
        unioned = union_by_name(
            [*self._counts(model, where), *self._member_measures(model, where)]
        )
        measure_cols = [name for name in unioned.columns if name not in self.groups]
        result = unioned.groupBy(*self.groups).agg(
            *(F.max(name).alias(name) for name in measure_cols)
        )

        derived_cols = card_labels()
        if any(name in TITLES for name in self.measures):
            days = _selected_days(model, _get_date_filters(where))
            year = F.year("report_date")
            derived_cols |= year_titles(
                *(days.agg(fn(year)).scalar() for fn in (F.min, F.max))
            )
        for name in COUNTS:
            if f"{name}_share" in self.measures:
                filtered_total = counts(model, [name], where=where).scalar()
                derived_cols[f"{name}_share"] = try_divide(name, filtered_total)
            if f"{name}_change" in self.measures:
                derived_cols[f"{name}_change"] = relative_change(
                    col(name), col(f"prior_{name}")
                )
        measures = list(dict.fromkeys(self.measures))
        output_df = result.withColumns(derived_cols).select(*self.groups, *measures)
        return output_df.dropna(how="all", subset=measures)

    def _counts(self, model: ReportModel, where: Filters) -> Iterator[DataFrame]:
        yield counts(model, list(COUNTS), self.groups, where)
        if yoy_measures := self._compared:
            date_filters = _get_date_filters(where)
            other_filters = {
                name: cond for name, cond in where.items() if name not in date_filters
            }
            prior_model = _shift_prior_year(
                model, date_filters, by_day="report_date" in self.groups
            )
            prior_counts = counts(prior_model, yoy_measures, self.groups, other_filters)
            yield prior_counts.withColumnsRenamed(
                {name: f"prior_{name}" for name in yoy_measures}
            )

    def _member_measures(
        self, model: ReportModel, where: Filters
    ) -> Iterator[DataFrame]:
        member_cols = {MEMBER_MEASURES.get(name) for name in self.measures}
        if "crime_description" in member_cols:
            top_crimes = most_common_crime(model, self.groups, where)
            yield top_crimes.select(*self.groups, "most_common_crime")
        if "area" in member_cols:
            partition_cols = [name for name in self.groups if name != "area"]
            areas = counts(model, ["crimes"], [*partition_cols, "area"], where)
            top_areas = top_n.top_areas(areas, partition_cols, lit(self.top_n))
            yield self._at_own_level(top_areas, "area", top_areas_crimes="crimes")
        if "crime_cluster" in member_cols:
            partition_cols = [name for name in self.groups if name != "crime_cluster"]
            other_filters = {
                name: cond for name, cond in where.items() if name != "crime_cluster"
            }
            clusters = counts(
                model,
                ["crimes", "arrests"],
                [*partition_cols, "crime_cluster"],
                other_filters,
            )
            flagged = clusters.withColumn(
                "is_chosen", where.get("crime_cluster", lit(True))
            )
            yield self._at_own_level(
                top_n.top_clusters(flagged, partition_cols, lit(self.top_n)),
                "crime_cluster",
                top_clusters_frequency="frequency",
                top_clusters_arrests="arrests_share",
            )

    def _at_own_level(
        self, top_df: DataFrame, member_col: str, **aliases: str
    ) -> DataFrame:
        df = top_df.filter(col("is_total") == (member_col not in self.groups))
        return df.select(
            *self.groups, *(col(old).alias(new) for new, old in aliases.items())
        )


def _validate_names(
    kind: str, names: Sequence[str], valid_names: Collection[str]
) -> None:
    for name in names:
        if name not in valid_names:
            choices = ", ".join(sorted({*valid_names}))
            raise InvalidQueryError(f"unknown {kind} {name!r}; choose from {choices}")


def _build_filter_condition(name: str, spec: Column | Sequence | Mapping) -> Column:
    if isinstance(spec, Column):
        return spec
    if isinstance(spec, Mapping):
        bounds = {key: bound for key, bound in spec.items() if bound is not None}
        return all_of(
            _RANGE_OPERATORS[key](col(name), bound) for key, bound in bounds.items()
        )
    values = spec if isinstance(spec, (list, tuple, set)) else [spec]
    return any_of(
        (
            lower(col(name).cast("string")) == value.lower()
            if isinstance(value, str)
            else col(name).eqNullSafe(value)
        )
        for value in values
    )


def _get_date_filters(where: Filters) -> Filters:
    return {name: cond for name, cond in where.items() if name in _CALENDAR_COLUMNS}


def _selected_days(model: ReportModel, date_filters: Filters) -> DataFrame:
    days = model.calendar().select(col("calendar_date").alias("report_date"))
    return with_date_parts(days, date_filters).filter(all_of(date_filters.values()))


def _shift_prior_year(
    model: ReportModel, date_filters: Filters, by_day: bool
) -> ReportModel:
    """Return a model of the prior year's crimes, shifted forward to the selected dates."""
    selected_days = _selected_days(model, date_filters)
    day = col("report_date")
    prior_day = add_months(day, -12)
    if by_day:
        date_mapping = selected_days.select(prior_day.alias("prior_day"), day)
    else:
        # Include the prior year's leap day for a full February, and count each prior day only once.
        month_window = Window.partitionBy(last_day(day))
        is_full_month = count("*").over(month_window) == dayofmonth(last_day(day))
        leap_day = when(
            is_full_month & is_leap_day(last_day(prior_day)), last_day(prior_day)
        )
        date_mapping = (
            selected_days.select(array(prior_day, leap_day).alias("prior_days"), day)
            .select(explode("prior_days").alias("prior_day"), day)
            .groupBy("prior_day")
            .agg(F.min(day).alias("report_date"))
        )
    prior_crimes = model.crimes.drop(*DATE_PARTS).withColumnRenamed(
        "report_date", "prior_day"
    )
    return replace(model, crimes=prior_crimes.join(date_mapping, "prior_day"))
