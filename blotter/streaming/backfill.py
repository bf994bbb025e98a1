"""Backfill streaming tables from an archived feed, using the same code path as live files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from blotter.sources import csv_files
from blotter.sources.scratch import scratch_path
from blotter.sources.store import Store
from blotter.streaming import runner

MIN_CHUNKS = 3


@dataclass(frozen=True)
class Channel:
    """A feed's arrival-order column, inbox file writer and stream reader."""

    arrival: str
    deliver: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, str, float], DataFrame]


UPDATES = Channel(
    arrival="delivered_on",
    deliver=lambda df, inbox: df.write.mode("append").parquet(inbox),
    read=runner.read_updates,
)

# All parts of a download must be in the same micro-batch, so only chunk size limits batch size.
DOWNLOADS = Channel(
    arrival="file_name",
    deliver=csv_files.write_split_files,
    read=lambda spark, inbox, _: csv_files.read_split_files(spark.readStream, inbox),
)


def backfill(
    archive_df: DataFrame,
    channel: Channel,
    store: Store,
    handler: runner.BatchHandler,
    archive_mb: float,
    batch_mb: float = runner.BATCH_MB,
) -> None:
    """Replay an archive in arrival order, in chunks of roughly one micro-batch each.

    The stream stops after each chunk and resumes from its checkpoint for the next. Handlers are
    idempotent, so a backfill can safely be rerun or overlap the live stream.
    """
    stream_name = f"backfill-{uuid4().hex[:12]}"
    inbox = scratch_path(store.spark, "inbox")
    num_chunks = max(MIN_CHUNKS, ceil(archive_mb / batch_mb))
    for chunk_df in _split_into_chunks(archive_df, channel.arrival, num_chunks) or [
        archive_df
    ]:
        channel.deliver(chunk_df, inbox)
        runner.run_available_now(
            channel.read(store.spark, inbox, batch_mb), store, stream_name, handler
        )


def _split_into_chunks(
    df: DataFrame, arrival_col: str, num_chunks: int
) -> list[DataFrame]:
    ranges_df = (
        df.select(arrival_col)
        .distinct()
        .repartitionByRange(num_chunks, arrival_col)
        .groupBy(spark_partition_id())
        .agg(F.min(arrival_col), F.max(arrival_col))
    )
    sorted_ranges = sorted(ranges_df.collect())
    return [
        df.filter(col(arrival_col).between(lower, upper))
        for _, lower, upper in sorted_ranges
    ]
