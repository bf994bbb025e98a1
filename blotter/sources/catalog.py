"""Expose a store's tables as catalog views for SQL users and reporting tools."""

from __future__ import annotations

from pyspark.sql.types import StructType

from blotter.sources.store import Release


def register_views(release: Release) -> None:
    """Register a release in the session catalog: one database per namespace, one view per table.

    The views are pinned to the release's files, so register them again after publishing.
    """
    spark = release.store.spark
    folder = release.store.folder
    for namespace in sorted({name.split(".")[0] for name in release.tables}):
        # Dropping a database deletes its location, so keep it separate from the table data.
        location = folder.path("_catalog", namespace).replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name in release.tables:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {_build_view_sql(release, name)}")


def _build_view_sql(release: Release, name: str) -> str:
    table = release.tables[name]
    root = release.store.folder
    schema = StructType.fromJson(table.schema)
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in dtypes.items()
    )
    columns = ", ".join(f"`{column}`" for column in dtypes)
    parts = [f"SELECT {nulls} WHERE false"]
    for folder, partitions in table.folders.items():
        scan = f"SELECT {columns} FROM parquet.`{root.path(folder)}`"
        if not table.partition_by:
            parts.append(scan)
        elif partitions:
            parts.append(
                f"{scan} WHERE {table.partition_by} IN ({','.join(map(str, partitions))})"
            )
    return " UNION ALL ".join(parts)
