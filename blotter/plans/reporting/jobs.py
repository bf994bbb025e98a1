"""Jobs that publish the reporting model and compute reports from it.

A report reads the model published in ``store_dir``. If there is none, it builds only the part of
the model that it needs from the raw inputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.reporting import dashboard, measures, questions, reports, selections
from blotter.plans.reporting.ad_hoc import MeasureQuery
from blotter.plans.reporting.lookups import (
    LOOKUP_COLUMNS,
    build_lookup,
    with_display_names,
)
from blotter.plans.reporting.model import (
    CRIME_COLUMNS,
    CRIMES_TABLE,
    STAR_COLUMNS,
    ReportModel,
)
from blotter.plans.warehouse.dimensions import build_dimension, source_columns
from blotter.plans.warehouse.rebuild import Rebuild
from blotter.plans.workspace import Workspace
from blotter.sources.csv_files import export_csv

YEARLY_REPORT_TABLE = "report.yearly_summary"
DRILL_THROUGH_TABLE = "report.top_cluster_arrests"


def refresh_report_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    display_names: bool = False,
) -> DataFrame:
    """Build the reporting tables from the stored warehouse and publish them.

    The tables are the crimes since 2016 with their age group, seven lookups and the calendar.
    Returns the crimes, with human-readable column names if ``display_names`` is set.
    """
    store = Workspace(spark, data_dir, store_dir).warehouse()
    release = ReportModel.from_warehouse(store.current()).publish(store)
    crimes = release.read(CRIMES_TABLE).select(*CRIME_COLUMNS)
    return with_display_names(crimes) if display_names else crimes


def publish_crime_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full pipeline, from the raw extracts to the published yearly report.

    The warehouse, model and report are each persisted and read back before they are used. A
    failure in any stage aborts the run.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    store = workspace.store
    warehouse = Rebuild(
        store, workspace.raw_reports(), workspace.district_list(), run_id
    ).finish()
    model = ReportModel.published_in(
        ReportModel.from_warehouse(warehouse).publish(store)
    )
    release = store.publish({YEARLY_REPORT_TABLE: reports.yearly_summary(model)})
    return release.read(YEARLY_REPORT_TABLE)


def model_lookups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the labels of all seven lookups with their crime counts, to populate report filters.

    Returns one row per dimension member and attribute. A member with no crimes has a null count.
    """
    label_columns = (name for names in LOOKUP_COLUMNS.values() for name in names)
    return reports.lookup_labels(
        Workspace(spark, data_dir, store_dir).model(*label_columns)
    )


def dim_calendar(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the calendar dimension: one row per day with its year, quarter and month.

    It covers full years without gaps, so that periods with no crimes can still be shown.
    """
    return Workspace(spark, data_dir, store_dir).model().calendar()


def cluster_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map crime codes to a small set of clusters for charting.

    Returns one row per code with its short name and cluster. A name that matches no keyword
    becomes its own cluster.
    """
    facts = Workspace(spark, data_dir).extract_facts(*source_columns(["crime"]))
    return build_lookup("crime", build_dimension("crime", facts)).drop("violent")


def flag_violent_crimes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each cluster's size and whether it is classified as violent."""
    return reports.cluster_sizes(Workspace(spark, data_dir, store_dir).model("violent"))


def crime_star(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Denormalise the model to one row per crime with every label, for export or exploration.

    The job fails if the joins change the row count by dropping or duplicating crimes.
    """
    return Workspace(spark, data_dir, store_dir).model(*STAR_COLUMNS).checked_star()


def top_areas_by_year(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Compute the main report: the areas with the most crimes each year, and their trend.

    Returns the areas in each year's top ``n`` ranks, ties included, with their arrests and
    year-over-year change.
    """
    model = Workspace(spark, data_dir, store_dir).model("area", "status")
    return reports.yearly_top_areas(model, n)


def totals_by_geography(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count crimes and their outcomes for drilling down from the city to a district.

    Returns one row per year and city, bureau, area or district. ``geo_level`` distinguishes a
    rollup total from an unknown area or bureau.
    """
    return reports.geography_totals(
        Workspace(spark, data_dir, store_dir).model("area", "status")
    )


def crime_share_by_victim(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down crimes by victim demographics for each year and area.

    Returns one row per ethnicity group, sex and age group. Shares sum to 1 per year and area.
    """
    model = Workspace(spark, data_dir, store_dir).model("area", *reports.VICTIM_GROUPS)
    return reports.victim_shares(model)


def arrest_share_by_place(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down arrests for violent crimes by location type and firearm use.

    The share's denominator is the year's arrests for violent crimes. It is not an arrest rate.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    model = workspace.model("violent", "loc_type_description", "weapon_type", "status")
    return reports.violent_arrest_shares(model)


def juvenile_share_by_cluster(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down juvenile arrests by crime cluster for each year and bureau.

    Returns one row per cluster. Shares sum to 1 per year and bureau.
    """
    model = Workspace(spark, data_dir, store_dir).model(
        "bureau", "crime_cluster", "status"
    )
    return reports.juvenile_shares(model)


def measures_by_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the yearly counts for each status, person type and outcome.

    A measure defined by one of these columns ignores grouping on that column, so every status
    shows all arrests and every person type shows all juvenile arrests.
    """
    model = Workspace(spark, data_dir, store_dir).model(*measures.STATUS_COLUMNS)
    return reports.status_breakdown(model)


def crimes_change_by_district(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the year-over-year change in crimes for each district and cluster.

    Returns one row per year, district and cluster with crimes in that year or the prior year.
    """
    by = ("district", "crime_cluster")
    return reports.yearly_change(Workspace(spark, data_dir, store_dir).model(*by), by)


def year_to_date_change(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the year-to-date change per area and cluster, for the current and earlier years.

    Every year is counted only up to the month and day of the latest report, so that a partial
    year does not look like a drop in crime.
    """
    by = ("area", "crime_cluster")
    return reports.year_to_date_change(
        Workspace(spark, data_dir, store_dir).model(*by), by
    )


def arrests_change_by_month(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each area's monthly arrests year over year, which controls for seasonality."""
    model = Workspace(spark, data_dir, store_dir).model("area", "status")
    return measures.year_over_year(model, "arrests", "month_start", ["area"])


def juvenile_change_by_quarter(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each bureau's quarterly juvenile arrests year over year.

    Violent and non-violent crimes are reported separately.
    """
    by = ("bureau", "violent")
    model = Workspace(spark, data_dir, store_dir).model(*by, "status")
    return reports.quarterly_juvenile_change(model, by)


def daily_prior_year(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each area's daily crime counts alongside the prior year's, for the daily chart.

    29 February is compared with 28 February of the prior year.
    """
    model = Workspace(spark, data_dir, store_dir).model("area")
    daily_counts = measures.year_over_year(model, "crimes", "report_date", ["area"])
    return daily_counts.withColumnRenamed("report_date", "calendar_date").drop(
        "crimes_change"
    )


def most_common_crime(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the most common crime for each area, victim sex and age group.

    Returns the top crime with its count and the group total. Ties are broken alphabetically.
    """
    by = ("area", "victim_sex", "victim_age_group")
    model = Workspace(spark, data_dir, store_dir).model(*by, "crime_description")
    return measures.most_common_crime(model, by)


def kpi_cards(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the headline crime and arrest counts, with compact labels such as ``1.13K``.

    ``card_scope`` indicates whether a row covers a year and area, a year, an area or all crimes.
    """
    return reports.cards(Workspace(spark, data_dir, store_dir).model("area", "status"))


def rank_districts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank districts by yearly crime count, within their area and citywide.

    ``places_gained`` is positive for a district that moved towards rank 1 since the prior year.
    """
    return reports.district_ranks(Workspace(spark, data_dir, store_dir).model("area"))


def drill_through_top_clusters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    n: int = 3,
    csv_dir: str | None = None,
) -> DataFrame:
    """Export one row per arrest in the ``n`` largest clusters of each year and area.

    CSV files are written to the new directory ``csv_dir``, or by default under ``exports`` in the
    store.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    model = workspace.model(
        "crime_key", "area", "crime_cluster", *reports.ARREST_DETAILS
    )
    store = workspace.store
    release = store.publish(
        {DRILL_THROUGH_TABLE: reports.arrests_in_top_clusters(model, n)}
    )
    arrests = release.read(DRILL_THROUGH_TABLE)
    default_dir_name = f"top_cluster_arrests-{release.number:08d}"
    export_csv(arrests, csv_dir or store.folder.path("exports", default_dir_name))
    return arrests


def selection_measures(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count crimes and arrests for each saved selection of report filters.

    Returns one row per selection, with its change from the same dates in the prior year. All
    selections share a single scan of the crimes table.
    """
    return _selected_counts(spark, data_dir, store_dir).totals()


def top_areas_with_total(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the top areas table for each saved selection.

    The total row covers all selected areas, including those that are not shown.
    """
    return _selected_counts(spark, data_dir, store_dir).top_areas()


def top_clusters_frequency(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the chart data for the most frequent clusters of each saved selection.

    Each cluster, and the total of those shown, is expressed as a fraction of the crimes in all
    clusters, including clusters that the selection filters out.
    """
    return _selected_counts(spark, data_dir, store_dir).top_clusters(
        ["crimes", "frequency"]
    )


def top_clusters_arrests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the share of arrests for the most frequent clusters of each saved selection.

    Clusters are ranked by crime count, so this chart lines up with the frequency chart.
    """
    return _selected_counts(spark, data_dir, store_dir).top_clusters(
        ["arrests", "arrests_share"]
    )


def period_captions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the report titles for the year range of each saved selection.

    The years come from the calendar, so they do not depend on the other filters.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return selections.build_titles(
        workspace.model(), workspace.input("report_selections")
    )


def ad_hoc_measure_query(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    measures: Sequence[str] = (
        "crimes",
        "arrests_share",
        "crimes_change",
        "top_areas_crimes",
    ),
    by: Sequence[str] = ("area",),
    where: Mapping[str, Sequence | Mapping] | None = None,
    grain: str | None = "quarter",
    top_n: int = 5,
    totals: bool = False,
) -> DataFrame:
    """Run an ad hoc measure query that no predefined report covers.

    See ``MeasureQuery`` for the arguments. The defaults return each area's crimes, share of arrests
    and change per quarter, and repeat the crime count for each quarter's top areas.
    """
    query = MeasureQuery(measures, by, where or {}, grain, top_n, totals)
    return query.evaluate(
        Workspace(spark, data_dir, store_dir).model(*query.model_columns)
    )


def answer_saved_questions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate all the analyst queries saved in ``measure_questions``, using a shared scan.

    Returns one row per question, period, group and measure, with a ``value`` or a text ``label``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    queries = questions.read_questions(workspace.input("measure_questions"))
    model = workspace.model(*questions.model_columns(queries))
    return questions.answer_all(model, queries).withColumnRenamed("id", "question_id")


def fill_dashboard_layout(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    where: Mapping[str, Sequence | Mapping] | None = None,
    top_n: int = 5,
) -> DataFrame:
    """Compute the visuals configured in ``dashboard_visuals``, so that a new page needs no code.

    ``where`` and ``top_n`` apply to every visual. Returns one row per visual, period, group and
    measure, with a ``value`` or a text ``label``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    layout = workspace.input("dashboard_visuals")
    queries = questions.read_visuals(layout, where or {}, top_n)
    model = workspace.model(*questions.model_columns(queries))
    results = questions.answer_all(model, queries).withColumnRenamed("id", "visual_id")
    return layout.select("visual_id", "page_name", "visual_name").join(
        results, "visual_id"
    )


def dashboard_page_extracts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Precompute every visual for every saved selection, so that pages load quickly.

    Run this after refreshing the model. Returns one row per stored table with its page and size.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    model = workspace.model(*dashboard.MODEL_COLUMNS)
    return dashboard.publish_extracts(
        workspace.store, model, workspace.input("report_selections")
    )


def _selected_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> selections.DatedCounts:
    workspace = Workspace(spark, data_dir, store_dir)
    model = workspace.model(*selections.MODEL_COLUMNS)
    return selections.DatedCounts.of(model, workspace.input("report_selections"))
