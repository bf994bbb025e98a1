"""Run streaming queries that write to a store with exactly-once semantics.

Changes can arrive months late and must still be counted, so no watermark could ever close a window
and Spark's state store would grow without bound. State is kept in narrow stored tables instead,
which are published together with the stream's results and can be read by other jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from blotter.concurrency import map_concurrently
from blotter.errors import StoreError
from blotter.schemas import UPDATE_SCHEMA, to_ddl
from blotter.sources.constants import create_literal_df
from blotter.sources.scratch import self_contained_step
from blotter.sources.store import Draft, Store

BatchHandler = Callable[[Draft, DataFrame], None]

BATCH_MB = 4096


def create_bounded_reader(
    spark: SparkSession, batch_mb: float = BATCH_MB
) -> DataStreamReader:
    """Create a reader that limits micro-batches to ``batch_mb`` megabytes, or one larger file."""
    return spark.readStream.option("maxBytesPerTrigger", ceil(batch_mb * 2**20))


def read_updates(
    spark: SparkSession, inbox: str, batch_mb: float = BATCH_MB
) -> DataFrame:
    """Stream the change feed from Parquet files in ``inbox`` and its subdirectories."""
    reader = create_bounded_reader(spark, batch_mb).schema(to_ddl(UPDATE_SCHEMA))
    return reader.parquet(inbox, recursiveFileLookup=True)


def start(
    source_df: DataFrame,
    store: Store,
    stream_name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream with trigger interval ``every``, or ``availableNow`` if unset.

    All tables changed by a micro-batch are published in one release, along with the batch ID.
    Spark replays the last batch after a crash, and the ID shows whether it was already published.
    Tables that have become fragmented across many directories are compacted before publishing.
    """
    batch_id_key = _last_batch_id_key(stream_name)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_batch_id = draft.marks.get(batch_id_key, -1)
        if batch_id < last_batch_id:
            raise StoreError(
                f"the checkpoint of stream {stream_name} is older than its tables"
            )
        if batch_id > last_batch_id:
            with self_contained_step(store.spark):
                handler(draft, batch_df)
            map_concurrently(store.spark, draft.fold, sorted(draft.finished))
            draft.marks[batch_id_key] = batch_id
            draft.publish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", store.folder.path("_streams", stream_name))
        .trigger(**trigger)
        .start()
    )


def run_available_now(
    source_df: DataFrame, store: Store, stream_name: str, handler: BatchHandler
) -> None:
    """Process everything that has arrived since the stream last ran, then stop."""
    query = start(source_df, store, stream_name, handler)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    draft = store.draft()
    if _last_batch_id_key(stream_name) not in draft.marks:
        # No data has arrived yet. Run an empty batch so that the tables exist for readers.
        handler(draft, create_literal_df(store.spark, [], source_df.schema.toDDL()))
        draft.marks[_last_batch_id_key(stream_name)] = -1
        draft.publish()


def _last_batch_id_key(stream_name: str) -> str:
    """Return the release metadata key for a stream's last published batch ID."""
    return f"stream:{stream_name}"
