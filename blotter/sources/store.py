"""Publish multiple Parquet tables atomically.

Overwriting tables sequentially would expose a partially updated warehouse to readers, and a failed
job would leave it inconsistent. Instead, a job writes only to new folders, then commits a small
manifest that lists the folders of every table::

    <root>/<namespace>/<table>/<folder>/   immutable Parquet files
    <root>/_releases/<number>.json         manifests; readers use the highest number
    <root>/_runs/<number>-<run id>/        checkpoints for a resumable run

A store supports a single writer at a time and never deletes data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import lru_cache, partial, reduce
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blotter.concurrency import map_concurrently
from blotter.errors import StoreError
from blotter.sources.folders import Folder

MAX_FOLDERS = 8


def rebalanced(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Rebalance rows to produce a few evenly sized files, splitting skewed partitions.

    Files within a partition are sorted by the key (the first column) to enable data skipping.
    """
    if not partition_by:
        return rows.hint("rebalance")
    return in_file_order(rows.hint("rebalance", partition_by), partition_by)


def in_file_order(rows: DataFrame, partition_by: str) -> DataFrame:
    """Sort within each Spark partition by ``partition_by``, then by the key (the first column)."""
    return rows.sortWithinPartitions(partition_by, rows.columns[0])


@dataclass(frozen=True)
class TableFiles:
    """A table's entry in a manifest.

    ``folders`` maps each folder to its active partitions, if the table is partitioned.
    """

    schema: dict
    partition_by: str | None
    folders: dict[str, list[int]]

    def folders_without(self, replaced: Collection[int]) -> dict[str, list[int]]:
        """Return the folder-to-partitions mapping, excluding the ``replaced`` partitions."""
        remaining = {
            name: sorted({*values} - {*replaced})
            for name, values in self.folders.items()
        }
        return {
            name: values
            for name, values in remaining.items()
            if values or not self.partition_by
        }


class Release:
    """A point-in-time snapshot of a store's tables, unaffected by later releases."""

    def __init__(
        self, store: Store, number: int, tables: dict[str, TableFiles], marks: dict
    ):
        self.store = store
        self.number = number
        self.tables = tables
        self.marks = marks

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table by its qualified name, ``namespace.name``."""
        if name not in self:
            raise StoreError(f"{self.store.folder.path()} has no table {name}")
        return self._read_files(self.tables[name])

    def not_in(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Anti-join ``rows`` with a table on ``key``. Return all rows if the table is missing."""
        return rows.join(self.read(name), key, "left_anti") if name in self else rows

    def _read_files(self, table: TableFiles) -> DataFrame:
        scan = partial(self.store.scan, json.dumps(table.schema))
        if table.partition_by is None:
            return scan(*table.folders)
        dfs = (
            scan(folder).filter(col(table.partition_by).isin(partitions))
            for folder, partitions in table.folders.items()
        )
        return reduce(DataFrame.unionByName, dfs)


class Draft(Release):
    """An uncommitted release, visible only to the job that is writing it.

    A draft with a ``run_id`` writes each table once and checkpoints it. If the job stops before
    publishing, a new draft with the same ID resumes with those tables and the same load timestamp.
    """

    def __init__(self, base: Release, run_id: str | None = None):
        super().__init__(
            base.store, base.number + 1, dict(base.tables), dict(base.marks)
        )
        self.loaded_at = datetime.now(timezone.utc).replace(tzinfo=None)
        self.finished: set[str] = set()
        self._run = run_id and f"_runs/{self.number:08d}-{quote(run_id, safe='')}"
        if self._run:
            self._resume()

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table, and return its rows read back from storage.

        ``partition_by`` must be a non-null integer column. Rows are not repartitioned on write, so
        call ``rebalanced`` first unless they come from a table with the same partitioning.
        """
        folder, partitions = self._write_folder(name, rows, partition_by)
        self._finish(
            name,
            TableFiles(rows.schema.jsonValue(), partition_by, {folder: partitions}),
        )
        return self.read(name)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace multiple tables concurrently."""

        def write_table(name: str) -> None:
            self.write(name, tables[name], (partition_by or {}).get(name))

        map_concurrently(self.store.spark, write_table, tables)

    def append(
        self, name: str, rows: DataFrame, replacing: Collection[int] = ()
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored.

        Rows are cast to the table's schema. Partitions listed in ``replacing`` are overwritten;
        no existing data files are read or rewritten.
        """
        if name not in self:
            return self.write(name, rows)
        table = self.tables[name]
        schema = StructType.fromJson(table.schema).toNullable()
        typed_rows = rows.select(*schema.names).to(schema)
        folder, partitions = self._write_folder(name, typed_rows, table.partition_by)
        folders = {**table.folders_without(replacing), folder: partitions}
        self._finish(name, replace(table, folders=folders))
        return self.store.scan(json.dumps(table.schema), folder)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        map_concurrently(
            self.store.spark, lambda name: self.append(name, tables[name]), tables
        )

    def fold(
        self, name: str, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact a table's small folders once the folder count exceeds ``MAX_FOLDERS``.

        Compacted rows are passed through ``transform`` if given, and rebalanced otherwise. A folder
        larger than all smaller ones combined is skipped, keeping write amplification logarithmic.
        """
        table = self.tables[name]
        if len(table.folders) <= MAX_FOLDERS:
            return
        sizes = {folder: self.store.folder.size(folder) for folder in table.folders}
        to_compact = sorted(sizes, key=sizes.get)
        while len(to_compact) > 2 and sizes[to_compact[-1]] > sum(
            map(sizes.get, to_compact[:-1])
        ):
            to_compact.pop()
        remaining = dict(table.folders)
        rows = self._read_files(
            replace(table, folders={f: remaining.pop(f) for f in to_compact})
        )
        rows = transform(rows) if transform else rebalanced(rows, table.partition_by)
        folder, partitions = self._write_folder(name, rows, table.partition_by)
        self._finish(name, replace(table, folders={**remaining, folder: partitions}))

    def drop_namespace(self, namespace: str) -> None:
        """Drop a namespace's tables from this release without deleting their files."""
        for name in [name for name in self.tables if name.startswith(f"{namespace}.")]:
            del self.tables[name]

    def publish(self) -> Release:
        """Commit the manifest, atomically making all writes visible to readers."""
        manifest = {
            "number": self.number,
            "tables": {
                name: asdict(table) for name, table in sorted(self.tables.items())
            },
            "marks": self.marks,
        }
        try:
            self.store.folder.create_text(
                f"_releases/{self.number:08d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise StoreError(
                f"another job published release {self.number} first"
            ) from error
        return Release(self.store, self.number, dict(self.tables), dict(self.marks))

    def _write_folder(
        self, name: str, rows: DataFrame, partition_by: str | None
    ) -> tuple[str, list[int]]:
        folder = f"{name.replace('.', '/')}/{self.number:08d}-{uuid4().hex[:12]}"
        rows.write.parquet(self.store.folder.path(folder), partitionBy=partition_by)
        paths = (
            self.store.folder.find(f"{folder}/{partition_by}=*") if partition_by else []
        )
        return folder, [int(path.rpartition("=")[2]) for path in paths]

    def _finish(self, name: str, table: TableFiles) -> None:
        if self._run:
            self.store.folder.create_text(
                f"{self._run}/{name}.json", json.dumps(asdict(table))
            )
        self.tables[name] = table
        self.finished.add(name)

    def _resume(self) -> None:
        folder = self.store.folder
        start_marker = f"{self._run}/started"
        if not folder.exists(start_marker):
            folder.create_text(start_marker, self.loaded_at.isoformat())
        self.loaded_at = datetime.fromisoformat(folder.read_text(start_marker))
        for checkpoint in folder.find(f"{self._run}/*.json"):
            name = checkpoint.removeprefix(f"{self._run}/").removesuffix(".json")
            self.tables[name] = TableFiles(**json.loads(folder.read_text(checkpoint)))
            self.finished.add(name)


class Store:
    """A folder of versioned tables, each identified by ``namespace.name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        # Data folders are immutable, so cache scans to avoid listing files on every read.
        self.scan = lru_cache(maxsize=64)(self._scan)

    def current(self) -> Release:
        """Return the latest release, or an empty release if none has been published."""
        manifest_path = self.folder.find_last("_releases/*.json")
        if manifest_path is None:
            return Release(self, 0, {}, {})
        manifest = json.loads(self.folder.read_text(manifest_path))
        tables = {
            name: TableFiles(**table) for name, table in manifest["tables"].items()
        }
        return Release(self, manifest["number"], tables, manifest["marks"])

    def draft(self, run_id: str | None = None) -> Draft:
        """Create a draft from the current release, or resume the run identified by ``run_id``."""
        return Draft(self.current(), run_id)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> Release:
        """Atomically replace the given tables, leaving all others unchanged."""
        draft = self.draft()
        draft.write_all(tables, partition_by)
        return draft.publish()

    def compact(self) -> Release:
        """Compact each table fragmented by appends and merges into a single folder."""
        current = self.current()
        fragmented = {
            name: table
            for name, table in current.tables.items()
            if len(table.folders) > 1
        }
        partition_by = {name: table.partition_by for name, table in fragmented.items()}
        tables = {
            name: rebalanced(current.read(name), partition_by[name])
            for name in fragmented
        }
        return self.publish(tables, partition_by)

    def unused_folders(self) -> list[str]:
        """List table folders used only by earlier releases or failed runs, for retention cleanup.

        Folders for the next release are excluded because a running job may still be writing them.
        """
        current = self.current()
        referenced = {
            folder for table in current.tables.values() for folder in table.folders
        }
        return [
            self.folder.path(folder)
            for folder in self.folder.find(f"[!_]*/*/{'[0-9]' * 8}-*")
            if folder not in referenced
            and int(folder.rsplit("/", 1)[1][:8]) <= current.number
        ]

    def _scan(self, schema: str, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema)))
        return reader.parquet(*map(self.folder.path, folders))
