"""Full warehouse rebuild using the write-audit-publish pattern."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from blotter.concurrency import map_concurrently, run_concurrently
from blotter.plans.warehouse import staging, tables
from blotter.plans.warehouse.constraints import WarehouseStats
from blotter.plans.warehouse.dimensions import INFERRED_DIMENSIONS, source_columns
from blotter.plans.warehouse.fact import clean_reports
from blotter.plans.warehouse.profile import CodeProfile, count_codes
from blotter.schemas import DIMENSIONS, FACT_TABLE, STAGED_COLUMNS, WAREHOUSE_TABLES
from blotter.sources.scratch import self_contained_step
from blotter.sources.store import Release, Store

VALIDATED_TABLE = "staging.judged_rows"
PROFILE_TABLE = "staging.code_profile"
QUARANTINE_TABLE = "quarantine.reports"
FINDINGS_TABLE = "audit.dimension_findings"

_DIMENSION_BY_TABLE = {dimension.table: name for name, dimension in DIMENSIONS.items()}


class Rebuild:
    """A single rebuild of a store's warehouse from unioned extracts and the typed district list.

    Readers see the previous warehouse until ``finish`` returns. After an interruption, a rebuild
    with the same ``run_id`` and inputs reuses the completed tables; one without a ``run_id`` starts
    from scratch. ``only`` selects a subset of the eight tables, for a store no other job will use.
    """

    def __init__(
        self,
        store: Store,
        raw_df: DataFrame,
        district_list: DataFrame | None,
        run_id: str | None = None,
        only: Sequence[str] = WAREHOUSE_TABLES,
    ):
        self.draft = store.draft(run_id)
        tables.reset_load_history(self.draft)
        self._is_resumable = bool(run_id)
        if not self._is_resumable:
            # A previous run's validated rows would not match the new warehouse.
            self.draft.tables.pop(VALIDATED_TABLE, None)
        self._raw = raw_df
        self._district_list = district_list
        self._tables = only
        self._dimensions = [
            _DIMENSION_BY_TABLE[table] for table in only if table != FACT_TABLE
        ]

    @cached_property
    def inspection(self) -> WarehouseStats:
        """Statistics for the written tables, shared by the constraint checks and the summary."""
        return WarehouseStats.of(self.draft)

    def write(self, table_names: Iterable[str]) -> None:
        """Write the given tables, skipping any that this run has already written."""
        draft, spark = self.draft, self.draft.store.spark
        pending = [name for name in table_names if name not in draft.finished]
        code_columns = ["crime_key", *source_columns(self._dimensions)]
        columns = STAGED_COLUMNS if FACT_TABLE in self._tables else code_columns
        validate = partial(staging.judge_extracts, self._raw, columns)
        with self_contained_step(spark):
            # Only a resumable run benefits from checkpointing all validated rows.
            validated_df = (
                self._once(VALIDATED_TABLE, validate)
                if self._is_resumable
                else validate()
            )
            self._write_from_rows(validated_df, pending)

    def finish(self) -> Release:
        """Write the remaining tables and publish the draft if all constraint checks pass."""
        table_names = [QUARANTINE_TABLE, *self._tables]
        if {*INFERRED_DIMENSIONS} <= {*self._dimensions}:
            table_names.insert(0, FINDINGS_TABLE)
        if "district" in self._dimensions:
            table_names.append(tables.BLOCKS_TABLE)
        self.write(table_names)
        self.inspection.require_sound()
        return self.draft.publish()

    def _write_from_rows(
        self, validated_df: DataFrame, table_names: Sequence[str]
    ) -> None:
        draft = self.draft
        staged_df = staging.get_accepted_reports(validated_df)
        writers = {
            FACT_TABLE: lambda: tables.write_fact(draft, clean_reports(staged_df)),
            QUARANTINE_TABLE: lambda: draft.write(
                QUARANTINE_TABLE, staging.refused_rows(validated_df)
            ),
        }
        steps = [writers[name] for name in table_names if name in writers]
        if profile_tables := [name for name in table_names if name not in writers]:
            steps.append(lambda: self._write_from_profile(staged_df, profile_tables))
        run_concurrently(draft.store.spark, *steps)

    def _write_from_profile(
        self, staged_df: DataFrame, table_names: Sequence[str]
    ) -> None:
        counts_df = self._once(
            PROFILE_TABLE, lambda: count_codes(staged_df, self._dimensions)
        )
        draft = self.draft
        profile = CodeProfile(counts_df, self._district_list)

        def write_table(table: str) -> None:
            if dim_name := _DIMENSION_BY_TABLE.get(table):
                tables.write_dimension(draft, dim_name, profile.dimension(dim_name))
            elif table == FINDINGS_TABLE:
                draft.write(table, profile.findings())
            else:
                draft.write(table, profile.blocks())

        map_concurrently(draft.store.spark, write_table, table_names)

    def _once(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        if table not in self.draft.finished:
            self.draft.write(table, build())
        return self.draft.read(table)
