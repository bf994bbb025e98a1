"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import StoreError
from blotter.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors and cleaned up on application exit."""
    return _unique_path(_application_folder(spark), prefix)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    This truncates the lineage, and the result survives executor loss. Its size on disk is known,
    so Spark chooses a broadcast join only if the data is small enough.
    """
    return _materialize(rows, _working_folder(rows.sparkSession), partition_by)


def repeat_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Materialize ``rows`` and apply ``step`` repeatedly until ``is_done`` returns true.

    Each iteration materializes its result and deletes the previous iteration's files.
    """
    folder = Folder(rows.sparkSession, _working_folder(rows.sparkSession))
    current_path = folder.new_temporary("pass")
    rows = _materialize(rows, current_path)
    while not is_done(rows):
        previous_path = current_path
        current_path = folder.new_temporary("pass")
        rows = _materialize(step(rows), current_path)
        folder.discard(previous_path)
    return rows


@contextmanager
def self_contained_step(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context when it exits, rather than on application exit."""
    with Folder(spark, _application_folder(spark)).temporary("step") as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def _materialize(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    path = _unique_path(folder, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _working_folder(spark: SparkSession) -> str:
    return _step_folder.get() or _application_folder(spark)


def _unique_path(folder: str, prefix: str) -> str:
    return f"{folder}/{prefix}-{uuid4().hex[:12]}"


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise StoreError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _create_temp_subfolder(
        spark, checkpoint_dir or Path(tempfile.gettempdir()).as_uri()
    )


@cache
def _create_temp_subfolder(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).new_temporary("blotter")
