"""Report measures, each with explicit grouping columns (``by``) and filters (``where``).

Filters are keyed by the column they apply to, because some measures override a filter: an arrest
count ignores a status filter, and a prior-year count ignores a date filter.
Zero counts are always returned as null, so that reports show an empty cell.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    equal_null,
    explode,
    lit,
    nullifzero,
    struct,
    upper,
    when,
)

from blotter import rules
from blotter.functions.counting import count_reports
from blotter.functions.labels import format_compact_count, decode
from blotter.functions.logic import all_of
from blotter.functions.ratios import relative_change
from blotter.operators.periods import with_prior_year
from blotter.plans.reporting.lookups import LOOKUP_COLUMNS
from blotter.plans.reporting.model import ReportModel
from blotter.plans.warehouse.fact import is_arrest, is_juvenile_arrest

Filters = Mapping[str, Column]


@dataclass(frozen=True)
class CountMeasure:
    """A count of the crimes whose status meets a condition.

    The condition overrides any filter or grouping on the columns in ``replaces``.
    """

    condition: Callable[[], Column]
    replaces: tuple[str, ...] = ()


COUNTS = {
    "crimes": CountMeasure(lambda: lit(True)),
    "arrests": CountMeasure(is_arrest, replaces=("status",)),
    "no_arrests": CountMeasure(lambda: ~is_arrest(), replaces=("status",)),
    "juvenile_arrests": CountMeasure(
        is_juvenile_arrest, replaces=("status", "person_type")
    ),
}

CARD_TIERS = {"crimes": rules.CRIME_CARD_TIERS, "arrests": rules.ARREST_CARD_TIERS}

STATUS_COLUMNS = ("status", *LOOKUP_COLUMNS["status"])


def counts(
    model: ReportModel,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Compute the given ``COUNTS`` measures per group in a single scan.

    Groups whose measures are all null are dropped unless ``keep_empty`` is set.
    """
    where = where or {}
    if any(name in STATUS_COLUMNS for name in (*by, *where)):
        result = _counts_by_status(model, measures, by, where)
    else:
        status_columns = (
            ["status"] if any(COUNTS[name].replaces for name in measures) else []
        )
        df = model.star([*by, *where, *status_columns]).filter(all_of(where.values()))
        aggregations = (
            nullifzero(count_reports(df, COUNTS[name].condition())).alias(name)
            for name in measures
        )
        result = df.groupBy(*by).agg(*aggregations)
    return result if keep_empty else result.dropna(how="all", subset=list(measures))


def _counts_by_status(
    model: ReportModel, measures: Sequence[str], by: Sequence[str], where: Filters
) -> DataFrame:
    """Pre-aggregate by status, then sum the counts that apply to each group and measure."""
    status_by = [name for name in by if name in STATUS_COLUMNS]
    status_filters = {
        name: cond for name, cond in where.items() if name in STATUS_COLUMNS
    }
    other_by = [name for name in by if name not in status_by]
    other_filters = {
        name: cond for name, cond in where.items() if name not in status_filters
    }
    df = model.star([*other_by, *other_filters, "status"]).filter(
        all_of(other_filters.values())
    )
    grouped = df.groupBy(*other_by, col("status").alias("counted_status"))
    status_counts = grouped.agg(count_reports(df).alias("count"))

    def is_included_in(measure: CountMeasure) -> Column:
        matches = [(name, equal_null(name, f"member.{name}")) for name in status_by]
        conditions = [
            cond
            for name, cond in (*matches, *status_filters.items())
            if name not in measure.replaces
        ]
        return measure.condition() & all_of(conditions)

    # There are six statuses, so this table has at most 36 rows.
    statuses = model.lookups["status"]
    if status_by:
        members = statuses.filter(all_of(status_filters.values())).agg(
            collect_set(struct(*status_by))
        )
        statuses = statuses.withColumn("members", members.scalar())
        statuses = statuses.withColumn("member", explode("members"))
    inclusion_flags = statuses.select(
        col("status").alias("counted_status"),
        *(f"member.{name}" for name in status_by),
        *(is_included_in(COUNTS[name]).alias(name) for name in measures),
    )
    return (
        status_counts.join(broadcast(inclusion_flags), "counted_status")
        .groupBy(*by)
        .agg(*(F.sum(when(col(name), col("count"))).alias(name) for name in measures))
    )


def year_over_year(
    model: ReportModel,
    measure: str,
    period: str,
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Compute a count per full period, with ``prior_<measure>`` and ``<measure>_change``.

    ``period`` is ``year_start``, ``quarter_start``, ``month_start`` or ``report_date``. The
    same filters apply to both years. Periods run to the end of the calendar.
    """
    current = counts(model, [measure], [period, *by], where)
    change = relative_change(col(measure), col(f"prior_{measure}"))
    comparison = with_prior_year(current, period, measure, model.calendar_end)
    return comparison.withColumn(f"{measure}_change", change)


def most_common_crime(
    model: ReportModel, by: Sequence[str] = (), where: Filters | None = None
) -> DataFrame:
    """Return each group's most common crime, its count (``top_crimes``) and the group total."""
    group_columns = list(dict.fromkeys([*by, "crime_description"]))
    return get_most_common_crime(counts(model, ["crimes"], group_columns, where), by)


def get_most_common_crime(crime_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the most common crime, given ``crimes`` counts per group and ``crime_description``.

    Ties are broken alphabetically. Captions are applied afterwards, so the counts of crimes that
    share a caption are not combined.
    """
    top_crime = F.min(struct(-col("crimes"), upper("crime_description").alias("name")))[
        "name"
    ]
    crime_name = col("most_common_crime")
    captions = {
        name.upper(): caption for name, caption in rules.TOP_CRIME_CAPTIONS.items()
    }
    return (
        crime_counts.groupBy(*by)
        .agg(
            top_crime.alias("most_common_crime"),
            F.max("crimes").alias("top_crimes"),
            F.sum("crimes").alias("crimes"),
        )
        .withColumn("most_common_crime", decode(crime_name, captions, crime_name))
    )


def card_labels() -> dict[str, Column]:
    """Return ``crimes_label`` and ``arrests_label``, the compact counts shown on KPI cards."""
    return {
        f"{name}_label": format_compact_count(col(name), CARD_TIERS[name])
        for name in CARD_TIERS
    }


def year_titles(first_year: Column, last_year: Column) -> dict[str, Column]:
    """Build the three report titles for a year range. A null year renders as an empty string."""

    def concat_text(*parts: Column | str) -> Column:
        return concat_ws("", *(lit(part).cast("string") for part in parts))

    return {
        "crimes_title": concat_text(last_year, " Total Crimes"),
        "juvenile_title": concat_text(last_year, " Juvenile Arrests"),
        "trend_title": concat_text("CRIME TREND [", first_year, "-", last_year, "]"),
    }
