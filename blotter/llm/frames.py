"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops AQE from coalescing partitions that are small in
    bytes but expensive to process.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add temporary columns without name collisions."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unpack_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``pack_columns`` and append the result columns, replacing any with the same name."""
    input_columns = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    )
    return rows.select(
        *(col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def exclude_ids(rows: DataFrame, id_column: str, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose id is in the single-column ``ids_df``, using a null-safe anti join.

    Pass a materialized table, so Spark broadcasts the ids only if they are few and shuffles otherwise.
    """
    join_condition = col("id").eqNullSafe(col("listed"))
    return unpack_columns(
        pack_columns(rows, id=col(id_column)).join(
            ids_df.toDF("listed"), join_condition, "anti"
        )
    )


def sample_by_hash(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of up to ``limit`` distinct rows with the lowest key hashes.

    Rows are filtered by hash before the shuffle, so the final sort does not grow with the table.
    """
    fraction = min(1.0, (2 * limit + 100) / max(1, rows.count()))
    normalised_hash = shiftrightunsigned(xxhash64(key), 11) / 2**53
    return (
        rows.filter(normalised_hash < fraction)
        .distinct()
        .orderBy(normalised_hash, key)
        .limit(limit)
    )
