"""The reporting model: recent facts, labelled lookups and a calendar."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_from_unix_date,
    explode,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    trunc,
    unix_date,
    when,
)

from blotter import rules
from blotter.concurrency import map_concurrently
from blotter.errors import IntegrityError
from blotter.functions.counting import WEIGHT_COLUMN, count_reports
from blotter.functions.dates import year_month_key, month_start
from blotter.functions.labels import bucketise
from blotter.functions.logic import all_of, any_of
from blotter.operators.joins import join_letter_codes
from blotter.plans.reporting.lookups import LOOKUP_COLUMNS, build_lookup
from blotter.plans.warehouse.dimensions import build_dimension, source_columns
from blotter.plans.warehouse.fact import RULE_DIMENSIONS, stage_and_clean
from blotter.plans.warehouse.key_map import MODEL_KEYS, KeyMap
from blotter.plans.warehouse.tables import FACT_PARTITION
from blotter.schemas import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, STAGED_COLUMNS
from blotter.sources.scratch import materialize
from blotter.sources.store import Release, Store

CRIMES_TABLE = "model.crimes"
CALENDAR_TABLE = "model.calendar"
LOOKUP_TABLES = {name: f"model.{name}_lookup" for name in DIMENSIONS}

COORDINATES = ("latitude", "longitude")
CRIME_COLUMNS = (
    *(name for name in FACT_COLUMNS if name not in COORDINATES),
    "victim_age_group",
)
STAR_COLUMNS = (
    *CRIME_COLUMNS,
    "report_year",
    "report_quarter",
    "report_month",
    *(name for names in LOOKUP_COLUMNS.values() for name in names),
)

# Columns derived from the report date.
DATE_PARTS = {
    "report_year": F.year,
    "report_quarter": quarter,
    "report_month": month,
    "month_start": month_start,
    "quarter_start": lambda date: trunc(date, "quarter"),
    "year_start": lambda date: trunc(date, "year"),
}


def in_model_period() -> Column:
    """Return a predicate for facts reported on or after the model's start date."""
    return col("report_date") >= lit(rules.MODEL_START.isoformat()).cast("date")


def lookups_for(columns: Iterable[str]) -> list[str]:
    """Return the names of the lookups that contain any of the given columns."""
    requested = set(columns)
    return [
        name
        for name, labels in LOOKUP_COLUMNS.items()
        if requested.intersection(labels)
    ]


def with_date_parts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Derive any requested date-part columns that are missing, using ``report_date``."""
    missing = [
        name for name in columns if name in DATE_PARTS and name not in df.columns
    ]
    return df.withColumns({name: DATE_PARTS[name]("report_date") for name in missing})


@dataclass(frozen=True)
class SummaryRequest:
    """A request for crime counts, filtered by ``where`` and grouped by ``columns``.

    Report dates are truncated to the month unless ``report_date`` is one of the columns.
    """

    columns: Sequence[str]
    where: Mapping[str, Column]

    @property
    def kept(self) -> list[str]:
        """The requested columns of the crimes table, plus the join keys of the required lookups."""
        join_keys = [DIMENSIONS[name].fact_column for name in lookups_for(self.columns)]
        return [name for name in CRIME_COLUMNS if name in (*self.columns, *join_keys)]


@dataclass(frozen=True)
class ReportModel:
    """The crimes table and its lookups, keyed by dimension name. All measures are defined on it.

    ``key_map`` records which keys differ from the source codes. In a pre-aggregated summary,
    ``whole`` is the full model that it was built from, whose calendar it reuses.
    """

    crimes: DataFrame
    lookups: Mapping[str, DataFrame]
    key_map: KeyMap = field(default_factory=KeyMap)
    whole: ReportModel | None = None

    @classmethod
    def from_warehouse(cls, release: Release) -> ReportModel:
        """Build the model as a view over a stored warehouse, retaining the coordinates.

        Dimension members are classified by their source codes, so remapping keys changes no label.
        """
        first_month = year_month_key(lit(rules.MODEL_START.isoformat()).cast("date"))
        facts = release.read(FACT_TABLE).filter(col(FACT_PARTITION) >= first_month)
        year = (col(FACT_PARTITION) / 100).cast("int").alias("report_year")
        key_map = KeyMap.of(release)

        def load_lookup(name: str) -> DataFrame:
            source_keyed = key_map.inverse().on_members(
                name, release.read(DIMENSIONS[name].table)
            )
            return key_map.on_members(name, build_lookup(name, source_keyed))

        lookups = {name: load_lookup(name) for name in DIMENSIONS}
        return cls(_model_facts(facts.select(*FACT_COLUMNS, year)), lookups, key_map)

    @classmethod
    def published_in(cls, release: Release) -> ReportModel:
        """Load the model from a release written by ``publish``."""
        lookups = {name: release.read(table) for name, table in LOOKUP_TABLES.items()}
        return cls(release.read(CRIMES_TABLE), lookups, KeyMap.of(release, MODEL_KEYS))

    @classmethod
    def from_extracts(
        cls,
        raw_reports: DataFrame,
        columns: Sequence[str],
        district_list: DataFrame | None = None,
    ) -> ReportModel:
        """Build a partial model with the given columns from raw extracts, without a warehouse.

        Staging runs once, and only the required columns are shuffled.
        """
        lookup_names = lookups_for(columns)
        required = {"report_date", *columns, *source_columns(lookup_names)}
        if "victim_age_group" in required:
            required.add("victim_age")
        # The source reports' status_name is distinct from the lookup column of the same name.
        required.discard("status_name")
        reports = materialize(
            stage_and_clean(raw_reports, [c for c in STAGED_COLUMNS if c in required])
        )

        def materialize_lookup(name: str) -> DataFrame:
            return materialize(
                build_lookup(name, build_dimension(name, reports, district_list))
            )

        lookups = map_concurrently(
            raw_reports.sparkSession, materialize_lookup, lookup_names
        )
        facts = reports.select(*(name for name in FACT_COLUMNS if name in required))
        return cls(_model_facts(facts), dict(zip(lookup_names, lookups)))

    def publish(self, store: Store) -> Release:
        """Publish the crimes table, the seven lookups and the calendar as one release."""
        tables = {
            CRIMES_TABLE: self.star([*CRIME_COLUMNS, "report_year"]),
            CALENDAR_TABLE: self.calendar(),
            **{table: self.lookups[name] for name, table in LOOKUP_TABLES.items()},
        }
        draft = store.draft()
        draft.write_all(tables, partition_by={CRIMES_TABLE: "report_year"})
        self.key_map.keep_in(draft, MODEL_KEYS)
        return draft.publish()

    def for_measures(self) -> ReportModel:
        """Return the model with source codes restored in the dimensions that business rules use."""
        inverse_map = self.key_map.only(RULE_DIMENSIONS).inverse()
        lookups = {
            name: inverse_map.on_members(name, df) for name, df in self.lookups.items()
        }
        remaining_map = self.key_map.only(
            name for name in DIMENSIONS if name not in RULE_DIMENSIONS
        )
        return ReportModel(inverse_map.on_facts(self.crimes), lookups, remaining_map)

    def summaries(self, requests: Sequence[SummaryRequest]) -> list[ReportModel]:
        """Materialize a pre-aggregated model per request in a single scan, preserving counts."""
        fact_columns = list(
            dict.fromkeys(name for request in requests for name in request.kept)
        )
        df = self.star(
            [
                "report_date",
                *fact_columns,
                *(name for request in requests for name in request.where),
            ]
        )
        predicates = [all_of(request.where.values()) for request in requests]
        summary_ids = array(
            *(when(cond, index) for index, cond in enumerate(predicates))
        )

        def null_unless_requested(name: str) -> Column:
            indices = [
                index for index, request in enumerate(requests) if name in request.kept
            ]
            return when(col("summary").isin(indices), col(name))

        group_keys = {name: null_unless_requested(name) for name in fact_columns}
        group_keys["report_date"] = null_unless_requested("report_date").otherwise(
            month_start("report_date")
        )
        aggregated = (
            df.filter(any_of(predicates))
            .withColumn("summary", explode(summary_ids))
            .filter(col("summary").isNotNull())
            .groupBy(
                "summary", *(column.alias(name) for name, column in group_keys.items())
            )
            .agg(count_reports(df).alias(WEIGHT_COLUMN))
        )
        materialized = materialize(aggregated, "summary")

        def select_summary(index: int, request: SummaryRequest) -> DataFrame:
            columns = dict.fromkeys(["report_date", *request.kept, WEIGHT_COLUMN])
            return materialized.filter(col("summary") == index).select(*columns)

        return [
            replace(self, crimes=select_summary(*item), whole=self)
            for item in enumerate(requests)
        ]

    def star(self, columns: Iterable[str] = STAR_COLUMNS) -> DataFrame:
        """Return one row per crime with the given columns, joining only the required lookups."""
        columns = list(dict.fromkeys(columns))
        df = with_date_parts(self.crimes, columns)
        for name in lookups_for(columns):
            dimension = DIMENSIONS[name]
            lookup = self.lookups[name].withColumnRenamed(
                dimension.key, dimension.fact_column
            )
            if dimension.lettered:
                df = join_letter_codes(df, lookup, dimension.fact_column, "report_date")
            else:
                # Safe to broadcast: four-digit codes limit a lookup to 10,000 rows.
                df = df.join(broadcast(lookup), dimension.fact_column)
        return df.select(*columns, *({WEIGHT_COLUMN} & {*self.crimes.columns}))

    def checked_star(self) -> DataFrame:
        """Return the full star join, raising ``IntegrityError`` if it changes the row count."""
        star = self.star()
        before, after = map_concurrently(
            star.sparkSession, DataFrame.count, (self.crimes, star)
        )
        if before != after:
            raise IntegrityError(
                f"joining the lookups turns {before} crimes into {after}"
            )
        return star

    @cached_property
    def report_dates(self) -> tuple[Column, Column]:
        """The earliest and latest report dates as literals, or nulls if there are no crimes."""
        if self.whole:
            return self.whole.report_dates
        epoch_days = unix_date("report_date")
        bounds = self.crimes.agg(F.min(epoch_days), F.max(epoch_days)).first()
        min_date, max_date = (
            date_from_unix_date(lit(day).cast("int")) for day in bounds
        )
        return min_date, max_date

    @property
    def calendar_start(self) -> Column:
        """1 January of the first year with crimes."""
        return trunc(self.report_dates[0], "year")

    @property
    def calendar_end(self) -> Column:
        """31 December of the last year with crimes."""
        return make_date(F.year(self.report_dates[1]), lit(12), lit(31))

    @property
    def calendar_years(self) -> Column:
        """The calendar's years as an array."""
        return sequence(*map(F.year, self.report_dates))

    def calendar(self) -> DataFrame:
        """Return one row per day of the calendar's full years, including days with no crimes."""
        year, day = col("year"), col("calendar_date")
        days = sequence(
            make_date(year, lit(1), lit(1)), make_date(year, lit(12), lit(31))
        )
        return (
            self.crimes.sparkSession.range(1, numPartitions=1)
            .select(explode(self.calendar_years).alias("year"))
            .select(explode(days).alias("calendar_date"))
            .select(
                day,
                F.year(day).alias("calendar_year"),
                quarter(day).alias("calendar_quarter"),
                month(day).alias("calendar_month"),
            )
        )


def _model_facts(facts: DataFrame) -> DataFrame:
    recent = facts.filter(in_model_period())
    if "victim_age" not in facts.columns:
        return recent
    return recent.withColumn(
        "victim_age_group", bucketise(col("victim_age"), rules.AGE_GROUPS)
    )
