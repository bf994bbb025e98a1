"""Read and validate the raw input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import InputError
from blotter.schemas import INPUT_SCHEMAS, SOURCE_HEADERS
from blotter.sources.csv_files import read_as_text
from blotter.sources.folders import Folder


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) and validate its schema.

    The extracts and the district list can also be supplied as raw downloads named ``<name>.csv``.
    """
    folder = Folder(spark, data_dir)
    parquet = f"{name}.parquet"
    csv = f"{name}.csv"
    if folder.exists(parquet):
        return require_schema(
            spark.read.parquet(folder.path(parquet)), INPUT_SCHEMAS[name], name
        )
    if folder.exists(csv):
        df = read_as_text(spark, folder.path(csv)).withColumnsRenamed(SOURCE_HEADERS)
        return require_schema(df, INPUT_SCHEMAS[name], name).fillna("")
    raise InputError(f"{folder.path()} has neither {parquet} nor {csv}")


def require_schema(df: DataFrame, schema: Mapping[str, str], name: str) -> DataFrame:
    """Validate ``df`` and select the schema's columns in order, dropping any extras.

    Raise ``InputError`` if a column is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in schema.items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise InputError(f"{name}: {'; '.join(errors)}")
    return df if list(actual_types) == list(schema) else df.select(*schema)
