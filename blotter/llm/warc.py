"""Write and read WARC archives, and deduplicate their payloads using revisit records.

Only headers are shuffled. Payloads are copied between archive files within a single task. Folders
must be accessible to both Spark and Arrow's file systems (a shared disk, HDFS, S3, GCS or Azure).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, isnull, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.errors import StoreError
from blotter.llm.frames import get_shuffle_partitions
from blotter.llm.warc_records import (
    HTTP_RESPONSE,
    REVISIT_PROFILE,
    WarcRecord,
    compute_digest,
    build_record,
    read_archive,
    write_archive,
)
from blotter.llm.words import iter_text_blocks
from blotter.operators.joins import join_salted, collect_salts, with_salt
from blotter.sources.folders import Folder
from blotter.sources.scratch import materialize

ARCHIVE_BYTES = 64 << 20
# WARC extension field that links a record to its source row.
PAGE_FIELD = "WARC-Page-ID"

_HEADER_SCHEMA = (
    "archive string, position long, record_type string, record_id string, page_id long, "
    "url string, date string, payload_digest string, payload_bytes long"
)
_URL_SAFE_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 256


def write_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a response record per row (``page_id``, ``url``, ``html``) to a folder of new archives.

    The payload is the UTF-8 encoded HTML, with no size limit, or empty if it is null. A null URL
    is written as ``about:blank``; in other URLs, spaces, control characters and non-ASCII
    characters are percent-encoded. Duplicate rows and rows with a null id are also written, and
    other columns are ignored. Empty input produces no files.
    """
    target_uri = _create_empty_folder(pages.sparkSession, folder)
    date = _format_warc_date(fetched_at)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_idx, rows in enumerate(iter_text_blocks(batches, archive_bytes)):
            uri = f"{target_uri}/part-{TaskContext.get().partitionId():06}-{file_idx:04}.warc.gz"
            row_iter = (
                row
                for batch in rows.to_batches(_ROWS_PER_BATCH)
                for row in batch.to_pylist()
            )
            records = (
                _build_response_record(f"{uri}#{i}", date, **row)
                for i, row in enumerate(row_iter)
            )
            write_archive(uri, records, date)
            yield pa.record_batch({"archive": [uri]})

    df = pages.select(col("page_id").cast("long"), "url", col("html").alias("text"))
    # Sort so that a retried task writes the same files regardless of input row order.
    _run(
        df.sortWithinPartitions(*df.columns).mapInArrow(
            write_partition, "archive string"
        )
    )


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read response and revisit records from a folder's archives, optionally with ``payload``.

    A response's ``payload_digest`` and ``payload_bytes`` are computed from its payload. A revisit
    has the digest declared in its header, and a null size and payload. ``archive`` and
    ``position`` identify the record's location.
    """

    def read_rows(archive: str) -> Iterator[dict]:
        for position, record in enumerate(read_archive(archive)):
            if record.field("WARC-Type") in ("response", "revisit"):
                yield {
                    "archive": archive,
                    "position": position,
                    **_record_to_row(record),
                }

    schema = f"{_HEADER_SCHEMA}, payload binary" if with_payloads else _HEADER_SCHEMA
    return _flat_map_archives(_list_archives(spark, folder), read_rows, schema)


def with_originals(records: DataFrame) -> DataFrame:
    """Join each record on payload digest to the ``original`` response that stores its payload.

    The original is the first response ordered by page id (nulls last), date, archive and position.
    It is null for a revisit with no matching response. The join is salted to handle skew, since
    one payload can account for a large share of a crawl.
    """
    fields = (
        "page_id",
        "date",
        "archive",
        "position",
        "record_id",
        "url",
        "payload_bytes",
    )
    response = when(
        col("record_type") == "response", struct(isnull("page_id"), *fields)
    )
    salted_df = with_salt(records, "archive", "position")
    originals_df = salted_df.groupBy("payload_digest").agg(
        F.min(response).dropFields("col1").alias("original"), collect_salts()
    )
    return join_salted(salted_df, originals_df, ["payload_digest"])


def resolve_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's record headers, resolving each revisit's payload size and ``original``."""
    records = with_originals(materialize(read_records(spark, folder)))
    return records.withColumns(
        {
            "payload_bytes": coalesce("payload_bytes", "original.payload_bytes"),
            "original": when(col("record_type") == "revisit", col("original")),
        }
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> None:
    """Copy archives to a new folder, keeping each payload only in its original record.

    Duplicates become revisits with new headers that refer to the original, and existing revisits
    are updated to refer to it too. Payloads under ``min_payload_bytes``, revisits of payloads
    stored elsewhere and other record types are copied unchanged. Each file starts with a new
    ``warcinfo`` record.
    """
    target_uri = _create_empty_folder(spark, target)
    date = _format_warc_date(None)
    records = with_originals(materialize(read_records(spark, source)))
    is_duplicate = struct("archive", "position") != struct(
        "original.archive", "original.position"
    )
    revisits_df = (
        records.filter(
            is_duplicate & (col("original.payload_bytes") >= min_payload_bytes)
        )
        .groupBy("archive")
        .agg(
            collect_list(struct("position", "payload_digest", "original")).alias(
                "revisits"
            )
        )
    )

    def rewrite_archive(archive: str, revisits: list[dict] | None) -> Iterator[dict]:
        uri = f"{target_uri}/{archive.rpartition('/')[2].removesuffix('.gz')}.gz"
        replacements = {revisit.pop("position"): revisit for revisit in revisits or ()}
        output_records = (
            (
                _build_revisit_record(f"{uri}#{i}", record, **replacements[i])
                if i in replacements
                else record
            )
            for i, record in enumerate(read_archive(archive))
            if record.field("WARC-Type") != "warcinfo"
        )
        write_archive(uri, output_records, date)
        yield {"archive": uri}

    archives_df = _list_archives(spark, source).join(revisits_df, "archive", "left")
    _run(_flat_map_archives(archives_df, rewrite_archive, "archive string"))


def _build_response_record(
    location: str, date: str, page_id: int | None, url: str | None, text: str | None
) -> WarcRecord:
    payload = (text or "").encode()
    fields = {
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": compute_digest(payload),
        PAGE_FIELD: None if page_id is None else str(page_id),
        "Content-Type": HTTP_RESPONSE,
    }
    return build_record(
        "response",
        location,
        date,
        _HTTP_HEADER_TEMPLATE % len(payload) + payload,
        fields,
    )


def _build_revisit_record(
    location: str, record: WarcRecord, payload_digest: str, original: dict
) -> WarcRecord:
    preserved_fields = (
        "WARC-Target-URI",
        "WARC-IP-Address",
        "WARC-Concurrent-To",
        PAGE_FIELD,
        "Content-Type",
    )
    fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Payload-Digest": payload_digest,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        **{name: record.field(name) for name in preserved_fields},
    }
    if record_id := record.field("WARC-Record-ID"):
        # Preserve the id, since request and metadata records use it to reference the capture.
        fields["WARC-Record-ID"] = record_id
    return build_record(
        "revisit", location, record.field("WARC-Date"), record.http_parts()[0], fields
    )


def _record_to_row(record: WarcRecord) -> dict:
    page_id = record.field(PAGE_FIELD)
    header = {
        "record_type": record.field("WARC-Type"),
        "record_id": record.field("WARC-Record-ID"),
        "page_id": int(page_id) if page_id else None,
        "url": record.field("WARC-Target-URI"),
        "date": record.field("WARC-Date"),
    }
    if header["record_type"] == "revisit":
        return header | {"payload_digest": record.field("WARC-Payload-Digest")}
    _, payload = record.http_parts()
    payload_metadata = {
        "payload_digest": compute_digest(payload),
        "payload_bytes": len(payload),
    }
    return header | payload_metadata | {"payload": payload}


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archive files in a folder without reading their content."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select(col("_metadata.file_path").alias("archive"))


def _flat_map_archives(
    archives_df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.to_struct_array():
                results = iter(func(**archive.as_py()))
                while rows := list(islice(results, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return archives_df.repartition(get_shuffle_partitions(archives_df)).mapInArrow(
        map_partition, schema
    )


def _create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI. Raise ``StoreError`` if it exists and is not empty."""
    folder = Folder(spark, path)
    if folder.find("*"):
        raise StoreError(f"{path} is not empty, and archives are never overwritten")
    return folder.create()


def _format_warc_date(timestamp: datetime | None) -> str:
    return (
        f"{(timestamp or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
