"""Crime analysis by address, defined as a district and a cleaned street.

Addresses have high cardinality and can be heavily skewed. Facts are therefore aggregated before
any window is applied, and the results are joined back to the facts with salted joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.operators.joins import (
    join_salted,
    collect_salts,
    with_group_aggregates,
    with_salt,
)
from blotter.operators.ranking import count_histogram, top_with_ties
from blotter.operators.totals import aggregate_levels
from blotter.plans.reporting.measures import Filters, counts
from blotter.plans.reporting.model import ReportModel
from blotter.plans.reporting.reports import YEAR_AREA_SCOPES

ADDRESS_KEY = ("district", "rounded_street")

# Reports that match on all of these columns are treated as the same incident.
INCIDENT_KEY = (
    "report_date",
    *ADDRESS_KEY,
    "main_crime",
    "location_type",
    "victim_age",
    "victim_sex",
    "victim_ethnicity",
)

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14


def top_addresses(model: ReportModel, n: int) -> DataFrame:
    """Return the top ``n`` addresses by crime count per year and area, including ties."""
    group_cols = ["report_year", "area"]
    address_counts = counts(
        model, ["crimes", "arrests"], [*group_cols, *ADDRESS_KEY], _has_address_filter()
    )
    ranked = top_with_ties(address_counts, "crimes", group_cols, n, "address_rank")
    return ranked.select(*group_cols, *ADDRESS_KEY, "address_rank", "crimes", "arrests")


def concentration(model: ReportModel) -> DataFrame:
    """Count the fewest addresses covering 25% and 50% of each year's violent and other crimes."""
    group_cols = ["report_year", "violent"]
    address_counts = counts(
        model, ["crimes"], [*group_cols, *ADDRESS_KEY], _has_address_filter()
    )
    crimes_per_address = col("each")
    bin_crimes = col("each") * col("members")
    window = Window.partitionBy(*group_cols)
    histogram = (
        count_histogram(
            address_counts.withColumnRenamed("crimes", "each"), "each", group_cols
        )
        .withColumn("total", F.sum(bin_crimes).over(window))
        .withColumn(
            "held_above",
            F.sum(bin_crimes).over(window.orderBy(crimes_per_address.desc()))
            - bin_crimes,
        )
    )

    def count_addresses_for_share(denominator: int) -> Column:
        """Return the minimum number of addresses covering ``1 / denominator`` of the crimes."""
        scaled_shortfall = col("total") - col("held_above") * denominator
        num_needed = ceil(scaled_shortfall / (crimes_per_address * denominator))
        return F.min(
            when(
                num_needed.between(1, col("members")), col("members_above") + num_needed
            )
        )

    return histogram.groupBy(*group_cols).agg(
        F.max("total").alias("crimes"),
        F.sum("members").alias("addresses"),
        count_addresses_for_share(4).alias("addresses_for_quarter"),
        count_addresses_for_share(2).alias("addresses_for_half"),
        (F.max(crimes_per_address) / F.max("total")).alias("top_address_share"),
    )


def estimate_distinct_addresses(model: ReportModel) -> DataFrame:
    """Estimate distinct addresses by year and area, merging HyperLogLog sketches for totals."""
    sketch = hll_sketch_agg(xxhash64(*ADDRESS_KEY), SKETCH_BITS)
    sketches_df = (
        model.star(["report_year", "area", *ADDRESS_KEY])
        .dropna(subset="rounded_street")
        .groupBy("report_year", "area")
        .agg(count("*").alias("crimes"), sketch.alias("sketch"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses")
    crimes = F.sum("crimes").alias("crimes")
    return aggregate_levels(
        sketches_df, YEAR_AREA_SCOPES, "count_scope", crimes, estimate
    )


def frequent_addresses(facts: DataFrame, support_denominator: int) -> DataFrame:
    """Return addresses with at least ``1 / support_denominator`` of all facts that have an address.

    Despite the column name, the counts are exact. Tasks use partial aggregation and, unlike
    merging frequent-item sketches, no step collects all the data in one place.
    """
    address_facts = facts.dropna(subset="rounded_street")
    return (
        address_facts.groupBy(*ADDRESS_KEY)
        .agg(count("*").alias("estimated_crimes"))
        .withColumn("all_crimes", address_facts.agg(count("*")).scalar())
        .filter(col("estimated_crimes") * support_denominator >= col("all_crimes"))
    )


def repeat_history(facts: DataFrame, lookback_days: int = 365) -> DataFrame:
    """For each fact with an address, compute the recency and frequency of prior reports there."""
    salted = with_salt(facts.dropna(subset="rounded_street"), "crime_key")
    day_window = Window.partitionBy(*ADDRESS_KEY).orderBy("day")

    def count_reports_until(days_ago: int) -> Column:
        # Subtracting two running sums takes linear time; a sliding frame is recomputed per row.
        running_window = day_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return zeroifnull(F.sum("reports").over(running_window))

    metrics = {
        "days_since_previous": col("day") - lag("day").over(day_window),
        "prior_year_reports": count_reports_until(1)
        - count_reports_until(lookback_days + 1),
        "same_day_reports": col("reports") - 1,
    }
    daily_metrics = (
        salted.groupBy(*ADDRESS_KEY, "report_date")
        .agg(count("*").alias("reports"), collect_salts())
        .withColumn("day", unix_date("report_date"))
        .withColumns(metrics)
    )
    return join_salted(salted, daily_metrics, [*ADDRESS_KEY, "report_date"]).select(
        "crime_key", *metrics
    )


def find_duplicate_reports(facts: DataFrame) -> DataFrame:
    """Return facts that share an ``INCIDENT_KEY``, each with the smallest key in its group."""
    aggregates = {
        "first_key": F.min("crime_key"),
        "group_size": count("*"),
        "statuses_differ": F.min("status") != F.max("status"),
    }
    address_facts = facts.dropna(subset="rounded_street")
    grouped = with_group_aggregates(
        address_facts, INCIDENT_KEY, ["crime_key"], aggregates
    )
    return grouped.filter(col("group_size") > 1).select("crime_key", *aggregates)


def _has_address_filter() -> Filters:
    return {"rounded_street": isnotnull("rounded_street")}
