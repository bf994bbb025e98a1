"""Detection of misspelt street names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from blotter import rules
from blotter.operators.graph import with_connected_component
from blotter.operators.joins import with_group_aggregates
from blotter.operators.spelling import find_one_edit_edges
from blotter.sources.scratch import materialize


def group_spelling_variants(facts: DataFrame) -> DataFrame:
    """Group each district's street names into connected components linked by single edits.

    Names with different digits are never linked, since 14th St is not a misspelling of 15th St.
    The most frequent name in each group is proposed as the canonical spelling.
    """
    street_name = regexp_replace("street", r"\A[0-9]+ ", "").alias("street_name")
    # The generated IDs are stable because they are materialized before use.
    names = materialize(
        facts.filter(col("district") != rules.UNKNOWN_CODE)
        .select(
            "district", explode(array("rounded_street", "cross_street")).alias("street")
        )
        .dropna()
        .groupBy("district", street_name)
        .agg(count("*").alias("uses"))
        .withColumn("digits", regexp_replace("street_name", "[^0-9]+", ""))
        .withColumn("name_id", monotonically_increasing_id())
    )
    edges = find_one_edit_edges(names, "name_id", "street_name", ["district", "digits"])
    components = with_connected_component(names, "name_id", edges)
    aggregates = {
        "proposed_name": F.min(struct(-col("uses"), "street_name"))["street_name"],
        "group_names": count("*"),
    }
    return (
        with_group_aggregates(components, ["component"], ["name_id"], aggregates)
        .filter(col("group_names") > 1)
        .select("district", "street_name", "uses", *aggregates)
    )
