"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    sequence,
    sha2,
    size,
    substring_index,
    transform,
)

from blotter.llm import decontamination, near_duplicates, quality, toxicity, warc
from blotter.llm.frames import read_table
from blotter.llm.inverted_index import PositionalIndex
from blotter.llm.licences import LicenceClassifier
from blotter.llm.mixing import plan_mixture
from blotter.llm.personal_data import PII_TYPES, find_pii
from blotter.llm.sharding import assign_shards, shard_for_key
from blotter.llm.vector_search import BitSlicedIndex, quantise
from blotter.sources.scratch import materialize, scratch_path

SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
QUALITY_METADATA = ("n_chars",)


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC archives and return the records read back from them.

    Among identical payloads, the lowest page id keeps its response record. The others become
    revisit records, which reference it in ``refers_to`` and still report the full payload's size
    and digest.
    """
    crawl_path = scratch_path(spark, "crawl")
    archive_path = archive_dir or scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), crawl_path)
    warc.deduplicate_archives(spark, crawl_path, archive_path)
    return warc.resolve_revisits(spark, archive_path).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "url",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a probability per toxicity category for each document and flag toxic documents.

    Labels in the 20% ``held_out`` split are excluded from training and can be used for evaluation.
    """
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    model = toxicity.ToxicityClassifier.fit(
        docs, train_labels, seed_words=toxicity.SEED_WORDS
    )
    return model.score(docs).select(
        "doc_id",
        (col("toxicity.toxic") > toxicity.THRESHOLD).alias("toxic"),
        col("toxicity.toxic").alias("score"),
        *(col("toxicity")[name].alias(f"{name}_score") for name in toxicity.SEED_WORDS),
        _is_holdout().alias("held_out"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling to ``shards + 1``.

    ``size`` is the text's byte length plus a terminator and ``text_crc32`` is the text's checksum,
    so a loader can verify what it reads. ``law`` records that the shard depends only on the key.
    """
    text = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(col("doc_id"), shards + 1)
    return assign_shards(manifest, shards).withColumn("grown_shard", shard_after_resize)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """Count the words each document contributes to a weighted source mixture, including repeats."""
    plan = plan_mixture(
        read_table(spark, data_dir, "documents"), weights, budget, max_copies
    )
    exploded_plan = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return exploded_plan.select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label.

    Labels in the 20% ``held_out`` split are excluded from training and can be used for evaluation.
    """
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    scored = quality.QualityClassifier.fit(docs, train_labels, QUALITY_METADATA).score(
        docs
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, slop: int = 0
) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    Pass a new directory as ``index_dir`` to persist the positional index for later benchmarks.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    index = PositionalIndex.build(docs, index_dir or scratch_path(spark, "index"))
    return decontamination.measure_contamination(index, benchmark, slop=slop).select(
        col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = near_duplicates.JACCARD_THRESHOLD,
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles and count their matches."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.jaccard_join(docs, threshold=threshold)


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the e-mail addresses, IP addresses, card numbers and phone numbers in each document.

    The per-type counts and ``base_sha256`` cover unobfuscated matches only. ``spans`` also includes
    the ``n_disguised`` obfuscated matches, with each span formatted as kind:start:end.
    """
    detections = find_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(pii_type: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == pii_type)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families that each document declares, or 'unknown'."""
    docs = read_table(spark, data_dir, "documents")
    detections = LicenceClassifier.fit(docs).scan(docs)
    array_columns = ("licences", "unconfirmed")
    return detections.withColumns(
        {name: array_join(name, ",") for name in array_columns}
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` highest inner products of each vector whose id is a multiple of ``every``."""
    vectors = materialize(quantise(read_table(spark, data_dir, "embeddings")))
    neighbours = BitSlicedIndex.build(vectors).top_k(
        vectors.filter(col("id") % every == 0), k
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
