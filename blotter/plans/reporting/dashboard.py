"""Data for the dashboard's visuals, precomputed per saved selection so that pages load quickly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from blotter.operators.joins import union_by_name
from blotter.operators.ranking import share_within
from blotter.plans.reporting import selections as selected
from blotter.plans.reporting.measures import card_labels, get_most_common_crime
from blotter.plans.reporting.model import ReportModel
from blotter.plans.reporting.selections import DatedCounts
from blotter.sources.scratch import self_contained_step
from blotter.sources.store import Store

# Visuals with a dedicated measure, as (page, name) pairs.
CARDS, TOP_AREAS, TOP_CLUSTERS, MOST_COMMON_CRIME = FEATURES = (
    ("overview", "cards"),
    ("overview", "top_areas"),
    ("crimes", "top_clusters"),
    ("crimes", "most_common_crime"),
)

_BY_MONTH = ("month_start",)

# Visuals that show the base counts and their shares, mapped to their grouping columns.
BREAKDOWNS = {
    ("overview", "monthly_trend"): _BY_MONTH,
    ("crimes", "violence_and_weapons"): ("violent", "weapon_type"),
    ("arrests", "bureaus"): ("bureau",),
    ("arrests", "places"): ("loc_type_description",),
    ("victims", "sex_and_age"): ("sex_description", "victim_age_group"),
    ("victims", "ethnicity"): ("ethnicity_group",),
}

MODEL_COLUMNS = (
    *selected.MODEL_COLUMNS,
    "crime_description",
    *(name for by in BREAKDOWNS.values() for name in by),
)


def build_visuals(
    model: ReportModel, selections: DataFrame
) -> dict[tuple[str, str], DataFrame]:
    """Build each visual's DataFrame for all selections from a single aggregation of the crimes."""
    grouping_sets = [
        (),
        ("crime_description",),
        *(by for by in BREAKDOWNS.values() if by != _BY_MONTH),
    ]
    counts = dict(
        zip(grouping_sets, DatedCounts.by_each(model, selections, grouping_sets))
    )
    base_counts = counts[_BY_MONTH] = counts[()]

    cards = base_counts.totals().withColumns(card_labels())
    description_counts = counts["crime_description",].selected(["crime_description"])
    shares = {
        f"{name}_share": share_within(name, ["selection_id"])
        for name in selected.MEASURES
    }
    return {
        CARDS: cards.join(selected.build_titles(model, selections), "selection_id"),
        TOP_AREAS: base_counts.top_areas(),
        TOP_CLUSTERS: base_counts.top_clusters(
            ["crimes", "frequency", "arrests", "arrests_share"]
        ),
        MOST_COMMON_CRIME: get_most_common_crime(description_counts, ["selection_id"]),
        **{
            name: counts[by].selected(by).withColumns(shares)
            for name, by in BREAKDOWNS.items()
        },
    }


def publish_extracts(
    store: Store, model: ReportModel, selections: DataFrame
) -> DataFrame:
    """Publish all visuals in a single release and return an index of their tables."""
    tables = {
        f"dashboard.{page}_{name}": (page, name)
        for page, name in (*FEATURES, *BREAKDOWNS)
    }
    with self_contained_step(store.spark):
        visual_dfs = build_visuals(model, selections)
        release = store.publish(
            {table: visual_dfs[visual] for table, visual in tables.items()}
        )
    return union_by_name(
        release.read(table).agg(
            lit(page).alias("page"),
            lit(visual).alias("visual"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("selection_id").alias("selections"),
        )
        for table, (page, visual) in tables.items()
    )
