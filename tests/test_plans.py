"""Physical plan properties that jobs rely on to perform well at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from blotter.operators.joins import (
    join_letter_codes,
    union_by_name,
    with_group_aggregates,
)
from blotter.plans.reporting import dashboard
from blotter.plans.reporting.ad_hoc import MEASURES, MeasureQuery
from blotter.plans.reporting.measures import counts
from blotter.plans.warehouse import staging
from blotter.plans.workspace import Workspace
from blotter.registry import discover_jobs
from tests.support import report


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_staging_shuffles_once_after_partial_aggregation_and_column_pruning(
    spark, sample_city, plan_of
):
    plan = plan_of(
        Workspace(spark, sample_city).extract_facts("report_date", "district")
    )
    assert plan.count("Exchange") == 1
    assert re.findall(r"partial_first\((\w+)", plan) == ["report_date", "district"]
    assert "Sort" not in plan

    string_column_plan = plan_of(
        Workspace(spark, sample_city).extract_facts("district", "victim_sex")
    )
    assert re.findall(r"partial_first\((\w+)", string_column_plan) == ["kept"]
    assert re.search(
        r"struct\(district, [\w#]+, victim_sex, [\w#]+\) AS kept", string_column_plan
    )


def test_staging_with_quarantine_shuffles_once_and_distributes_skewed_key(
    uncoalesced, plan_of
):
    report_number = when(col("id") % 3 == 0, 999_999).otherwise(col("id"))
    values = {
        **report(1),
        "dr_no": report_number,
        "vict_age": col("id") % 90,
        "extract_name": "recent",
    }
    columns = (lit(value).cast("string").alias(name) for name, value in values.items())
    validated = staging.judge_rows(
        uncoalesced.range(0, 60_000, 1, 100).select(*columns)
    )
    plan = plan_of(validated)
    assert plan.count("Exchange") == plan.count("Range (") == 1 and "Join" not in plan

    partition_counts = (
        validated.groupBy(spark_partition_id())
        .agg(F.count("*"), F.count("refusal"))
        .collect()
    )
    assert sum(rejected_count for _, _, rejected_count in partition_counts) == 20_000
    assert max(row_count for _, row_count, _ in partition_counts) < 60_000 / 6


def test_rebuild_reads_at_most_ten_times_the_input_row_count(
    spark, sample_city, rows_read
):
    input_count = Workspace(spark, sample_city).raw_reports().count()
    rows_read()
    discover_jobs()["rebuild_warehouse"](spark, sample_city).collect()
    assert rows_read() <= 10 * input_count


def test_measure_query_scans_dates_once_and_compared_years_once(
    spark, sample_store, rows_read
):
    model = Workspace(spark, "", sample_store).model()
    total_count = model.crimes.count()
    compared_years = model.crimes.filter("report_year IN (2019, 2020)")
    expected = total_count + compared_years.count()
    query = MeasureQuery(MEASURES, ["area"], {"report_year": [2020]}, totals=True)
    rows_read()
    result = query.evaluate(model)
    assert rows_read() == pytest.approx(expected, abs=5)
    assert {*result.inputFiles()}.isdisjoint(model.crimes.inputFiles())


def test_dashboard_visuals_share_two_fact_table_scans(
    spark, sample_city, sample_store, rows_read
):
    workspace = Workspace(spark, sample_city, sample_store)
    model = workspace.model()
    total_count = model.crimes.count()
    rows_read()
    visuals = dashboard.build_visuals(model, workspace.input("report_selections"))
    assert rows_read() < 2.5 * total_count
    assert {*union_by_name(visuals.values()).inputFiles()}.isdisjoint(
        model.crimes.inputFiles()
    )


def test_measure_prunes_partitions_and_columns_and_shuffles_once(
    spark, sample_store, plan_of
):
    model = Workspace(spark, "", sample_store).model()
    year_filter = {"report_year": col("report_year") == 2020}
    arrests = counts(model, ["arrests"], ["area"], year_filter)
    plan = plan_of(arrests)
    formatted_plan = plan_of(arrests, "formatted")
    assert re.search(r"PartitionFilters: \[[^]]*report_year#\d+ = 2020", formatted_plan)
    assert "ReadSchema: struct<district:smallint,status:smallint>" in plan
    assert (
        plan.count("BroadcastHashJoin") == plan.count("Exchange hashpartitioning") == 1
    )


def test_audit_sample_applies_group_limit_before_shuffle(
    spark, sample_city, sample_store, plan_of
):
    plan = plan_of(discover_jobs()["audit_sample"](spark, sample_city, sample_store))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "ad_hoc_measure_query",
        "measures_by_status",
        "selection_measures",
        "top_clusters_frequency",
        "violent_firearm_trend",
        "district_density",
        "approx_frequent_addresses",
        "repeat_address_history",
        "suspected_double_reports",
        "crime_grid",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(
    spark, sample_city, sample_store, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, sample_city, sample_store))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_letter_code_join_distributes_skewed_key_without_broadcast(uncoalesced):
    code = when(col("id") < 100, col("id").cast("string")).otherwise("H").alias("code")
    lookup = uncoalesced.range(101).select(code)
    joined = join_letter_codes(
        uncoalesced.range(40_000).select("id", code), lookup, "code", "id"
    )
    partition_counts = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 40_000 and max(partition_counts) < 40_000 / 5


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(40_000).withColumn("key", floor(col("id") / 39_990))
    joined = with_group_aggregates(df, ["key"], ["id"], {"size": F.count("*")})
    partition_counts = joined.groupBy(spark_partition_id()).agg(
        F.count("size").alias("rows")
    )
    assert max(row.rows for row in partition_counts.collect()) < 40_000 / 6
