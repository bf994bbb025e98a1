"""Crime analysis jobs. They read the store's published tables or fall back to the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.operators.sampling import stratified_sample
from blotter.plans.analysis import addresses, places, streets, trends, victims
from blotter.plans.analysis.addresses import ADDRESS_KEY, INCIDENT_KEY
from blotter.plans.analysis.places import LOCATION_COLUMNS
from blotter.plans.workspace import Workspace

VICTIM_CUBE_TABLE = "report.victim_profile"


def top_addresses_with_ties(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` addresses by crime count per year and area.

    Ties at the cutoff are kept, so a group can have more than ``n`` addresses.
    """
    model = Workspace(spark, data_dir, store_dir).model("area", "status", *ADDRESS_KEY)
    return addresses.top_addresses(model, n)


def address_concentration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure how strongly crime is concentrated at a few addresses.

    Returns the minimum number of addresses that cover 25% and 50% of each year's crimes,
    separately for violent and other crimes.
    """
    return addresses.concentration(
        Workspace(spark, data_dir, store_dir).model("violent", *ADDRESS_KEY)
    )


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct addresses with a crime, to within about 1%.

    Distinct counts are not additive: an address counts only once in a total across years.
    """
    model = Workspace(spark, data_dir, store_dir).model("area", *ADDRESS_KEY)
    return addresses.estimate_distinct_addresses(model)


def approx_frequent_addresses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    support_denominator: int = 1000,
) -> DataFrame:
    """List addresses with at least ``1 / support_denominator`` of all reports that have an address.

    Each is either a real hotspot or a default address used by the source system.
    """
    facts = Workspace(spark, data_dir, store_dir).facts(*ADDRESS_KEY)
    return addresses.frequent_addresses(facts, support_denominator)


def repeat_address_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each report's address history for repeat victimisation analysis.

    Returns the days since the previous report date at the address, and the number of other reports
    there on the same day and in the preceding 365 days.
    """
    facts = Workspace(spark, data_dir, store_dir).facts(
        "crime_key", "report_date", *ADDRESS_KEY
    )
    return addresses.repeat_history(facts)


def suspected_double_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag possible duplicate reports that match on date, address, crime, location type and victim.

    Returns each one with its group's size and smallest report number. No reports are removed.
    """
    facts = Workspace(spark, data_dir, store_dir).facts(
        "crime_key", "status", *INCIDENT_KEY
    )
    return addresses.find_duplicate_reports(facts)


def street_spelling_groups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest a canonical spelling for street names in a district that differ only by typos.

    Typos split an address and hide repeat crimes. Returns each name that has a variant, with its
    frequency and the most frequent name in its group.
    """
    facts = Workspace(spark, data_dir, store_dir).facts(
        *ADDRESS_KEY, "cross_street", read_once=True
    )
    return streets.group_spelling_variants(facts)


def crime_grid(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute yearly heat map counts on a grid of 1/256-degree cells.

    ``nearby_crimes`` smooths the counts by including the eight neighbouring cells.
    """
    facts = Workspace(spark, data_dir, store_dir).facts(
        "status", *LOCATION_COLUMNS, read_once=True
    )
    return places.with_nearby_crimes(places.aggregate_yearly_cells(facts))


def hotspot_regions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each year's hotspot regions: adjacent cells with at least twice the mean crime count.

    Returns one row per hotspot cell with its region, identified by the region's smallest cell key.
    """
    facts = Workspace(spark, data_dir, store_dir).facts(
        "status", *LOCATION_COLUMNS, read_once=True
    )
    return places.find_hotspot_regions(places.aggregate_yearly_cells(facts))


def burglary_series(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, max_days: int = 3
) -> DataFrame:
    """Find series of burglaries that may have the same offender.

    Burglaries in the same or adjacent cells are linked if at most ``max_days`` apart. Returns each
    burglary in a series of two or more, with the size and date range of the series.
    """
    columns = ("crime_key", "crime_cluster", *LOCATION_COLUMNS)
    crimes = Workspace(spark, data_dir, store_dir).model(*columns).star(columns)
    return places.find_crime_series(
        crimes.filter(col("crime_cluster") == "Burglary"), max_days
    )


def patrol_centres(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Suggest patrol bases by clustering crime locations with k-means.

    One centroid per area is initialised at the mean position of its crimes. Returns the final
    centroids and the number of crimes assigned to each.
    """
    columns = ("area", *LOCATION_COLUMNS)
    crimes = Workspace(spark, data_dir, store_dir).model(*columns).star(columns)
    return places.fit_patrol_centroids(crimes, iterations)


def violent_firearm_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the share of each area's violent crimes that involve a firearm.

    Returns a row for every area and month. The share uses a trailing 12-month window because
    individual months are too noisy.
    """
    model = Workspace(spark, data_dir, store_dir).model("area", "violent", "weapon")
    return trends.firearm_trend(model)


def district_density(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Normalise crime counts by surface area so that districts of different sizes are comparable.

    A ``density_ratio`` above 1 exceeds the citywide density. Districts without a surface area are
    excluded.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return trends.density(workspace.model("district"), workspace.district_shapes())


def district_spikes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect spikes in each district's daily crime count against the preceding four weeks.

    A spike has at least three crimes and is more than three standard deviations above the mean.
    """
    return trends.detect_spikes(Workspace(spark, data_dir, store_dir).model("district"))


def victim_profile_cube(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Precompute victim statistics for any combination of year, sex, ethnicity and age group.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with values 8, 4, 2 and 1 respectively.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    cube = victims.profile_cube(
        workspace.model("violent", "status", *victims.PROFILE_COLUMNS)
    )
    return workspace.store.publish({VICTIM_CUBE_TABLE: cube}).read(VICTIM_CUBE_TABLE)


def approx_victim_age_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarise the victim age distribution by crime cluster, year and sex.

    Returns the 10th, 50th and 90th percentiles of the known ages.
    """
    model = Workspace(spark, data_dir, store_dir).model(
        "victim_age", *victims.AGE_QUANTILE_KEYS
    )
    return victims.age_quantiles(model)


def audit_sample(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, size: int = 25
) -> DataFrame:
    """Sample ``size`` reports per year and area for a manual audit.

    Selection is determined by the SHA-256 hash of the report number, so anyone can verify that it
    was not manipulated. Weights scale the sample to the full population of crimes.
    """
    columns = ("crime_key", "report_year", "area")
    crimes = Workspace(spark, data_dir, store_dir).model(*columns).star(columns)
    sample = stratified_sample(crimes, "crime_key", ["report_year", "area"], size)
    return sample.withColumnRenamed("stratum_rows", "stratum_crimes")
