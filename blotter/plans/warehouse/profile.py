"""Code profiling: report counts per code and description variant, computed in one pass.

The profile's size depends on code cardinality, not on the number of reports. All dimensions,
district blocks and audit findings of a load are derived from it, without rescanning the reports.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from blotter.functions.counting import WEIGHT_COLUMN
from blotter.operators.joins import union_by_name
from blotter.operators.totals import aggregate_levels
from blotter.plans.warehouse import dimensions, districts
from blotter.plans.warehouse.fact import clean_reports
from blotter.schemas import DIMENSIONS


def count_codes(
    reports_df: DataFrame, dim_names: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Count staged reports by each dimension's source columns, with optional extra aggregates."""
    grouping_sets = {name: dimensions.source_columns([name]) for name in dim_names}
    return aggregate_levels(
        reports_df,
        grouping_sets,
        "dim_name",
        count("*").alias(WEIGHT_COLUMN),
        *extra_aggs,
    )


@dataclass(frozen=True)
class CodeProfile:
    """A materialized ``count_codes`` result, plus the district list if districts are profiled."""

    counts: DataFrame
    district_list: DataFrame | None = None

    def cleaned(self, dim_name: str) -> DataFrame:
        """Return one dimension's counts, with codes cleaned to match the fact table."""
        counts_df = self._of(dim_name)
        return clean_reports(counts_df, counts_df.columns)

    def dimension(self, dim_name: str) -> DataFrame:
        return dimensions.build_dimension(
            dim_name, self.cleaned(dim_name), self.district_list
        )

    def blocks(self) -> DataFrame:
        listed_df = districts.listed_districts(self._of("district"), self.district_list)
        return districts.block_ranges(listed_df)

    def findings(
        self, dim_names: Iterable[str] = dimensions.INFERRED_DIMENSIONS
    ) -> DataFrame:
        """Return the resolved and unresolved data quality issues for the given dimensions."""
        district_list = self.district_list
        return union_by_name(
            dimensions.dimension_findings(name, self._of(name), district_list)
            for name in dim_names
        )

    def _of(self, dim_name: str) -> DataFrame:
        other_columns = dimensions.source_columns(
            name for name in DIMENSIONS if name != dim_name
        )
        return self.counts.filter(col("dim_name") == dim_name).drop(
            "dim_name", *other_columns
        )
