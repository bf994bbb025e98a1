"""Job context: access to an input directory and a table store."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blotter.concurrency import map_concurrently
from blotter.errors import StoreError
from blotter.plans.reporting.model import (
    COORDINATES,
    CRIMES_TABLE,
    ReportModel,
    lookups_for,
)
from blotter.plans.warehouse import staging
from blotter.plans.warehouse.dimensions import source_columns
from blotter.plans.warehouse.districts import cast_district_list
from blotter.plans.warehouse.fact import RULE_DIMENSIONS, stage_and_clean
from blotter.plans.warehouse.key_map import MODEL_KEYS, WAREHOUSE_KEYS, KeyMap
from blotter.plans.warehouse.profile import CodeProfile, count_codes
from blotter.plans.warehouse.rebuild import Rebuild
from blotter.plans.warehouse.tables import members_by_code
from blotter.schemas import DIMENSIONS, FACT_TABLE, WAREHOUSE_TABLES
from blotter.sources.folders import Folder
from blotter.sources.inputs import read_input
from blotter.sources.scratch import materialize, scratch_path
from blotter.sources.store import Store


class Workspace:
    """Provides a job's tables from the store if published, falling back to the inputs.

    Without a ``store_dir`` the job gets an empty temporary store for the lifetime of the
    application, which suits trial runs and ad hoc queries.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._store_dir = store_dir

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self._store_dir or scratch_path(self.spark, "store"))

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self._data_dir, name)

    def input_mb(self, name: str) -> float:
        """Return the on-disk size of a Parquet input in MiB."""
        return Folder(self.spark, self._data_dir).size(f"{name}.parquet") / 2**20

    def raw_reports(self, extracts: Sequence[str] = ("archive", "recent")) -> DataFrame:
        """Read and union the ``reports_<extract>`` inputs."""
        extract_dfs = map_concurrently(
            self.spark, self.input, (f"reports_{name}" for name in extracts)
        )
        return staging.union_extracts(dict(zip(extracts, extract_dfs)))

    def district_list(self) -> DataFrame:
        return cast_district_list(self.input("reporting_districts"))

    def district_shapes(self) -> DataFrame:
        """Return districts with the model's keys and the shapes that its lookup table omits."""
        release = self.store.current()
        if DIMENSIONS["district"].table not in release:
            return self.district_list()
        key_map = KeyMap.of(
            release, MODEL_KEYS if CRIMES_TABLE in release else WAREHOUSE_KEYS
        )
        return key_map.on_members("district", members_by_code(release, "district"))

    def staged(self, *columns: str) -> DataFrame:
        """Return the given columns of the staged reports, materialized for reuse."""
        return materialize(staging.stage(self.raw_reports(), columns))

    def profile(self, dim_names: Sequence[str]) -> CodeProfile:
        """Build the code profile of the extracts for the given dimensions."""
        staged_df = staging.stage(self.raw_reports(), source_columns(dim_names))
        district_list = self.district_list() if "district" in dim_names else None
        return CodeProfile(
            materialize(count_codes(staged_df, dim_names)), district_list
        )

    def extract_facts(self, *columns: str) -> DataFrame:
        """Derive the given fact columns from the extracts only, ignoring any later merges."""
        return stage_and_clean(self.raw_reports(), columns)

    def facts(self, *columns: str, read_once: bool = False) -> DataFrame:
        """Return the given columns of the current facts for all years.

        Facts derived from the extracts are materialized unless ``read_once`` is set.
        """
        release = self.store.current()
        if FACT_TABLE in release:
            inverse_key_map = KeyMap.of(release).only(RULE_DIMENSIONS).inverse()
            return inverse_key_map.on_facts(release.read(FACT_TABLE).select(*columns))
        facts_df = self.extract_facts(*columns)
        return facts_df if read_once else materialize(facts_df)

    def model(self, *columns: str) -> ReportModel:
        """Return a reporting model with at least the given columns."""
        release = self.store.current()
        if CRIMES_TABLE in release and set(columns).isdisjoint(COORDINATES):
            return ReportModel.published_in(release).for_measures()
        if all(name in release for name in WAREHOUSE_TABLES):
            return ReportModel.from_warehouse(release).for_measures()
        district_list = (
            self.district_list() if "district" in lookups_for(columns) else None
        )
        return ReportModel.from_extracts(self.raw_reports(), columns, district_list)

    def warehouse(self, required_tables: Iterable[str] = WAREHOUSE_TABLES) -> Store:
        """Return the store, building its warehouse first if it does not exist.

        A persistent store always gets all eight tables, because downstream jobs rely on them being
        consistent. A temporary store gets only ``required_tables``.
        """
        table_names = WAREHOUSE_TABLES if self._store_dir else tuple(required_tables)
        release = self.store.current()
        missing = [name for name in table_names if name not in release]
        if missing and any(name in release for name in WAREHOUSE_TABLES):
            raise StoreError(f"the warehouse lacks {', '.join(missing)}; rebuild it")
        if missing:
            district_list = (
                self.district_list()
                if DIMENSIONS["district"].table in table_names
                else None
            )
            Rebuild(
                self.store, self.raw_reports(), district_list, only=table_names
            ).finish()
        return self.store
