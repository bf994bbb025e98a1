"""Small DataFrames built from literal values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of numeric and string literals.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    struct = StructType.fromDDL(schema)
    records_json = json.dumps([dict(zip(struct.names, row)) for row in rows])
    parsed = from_json(lit(records_json), ArrayType(struct))
    return spark.range(1, numPartitions=1).select(inline(parsed))
