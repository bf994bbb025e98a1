"""Detect and remove benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from blotter.llm.frames import exclude_ids
from blotter.llm.inverted_index import PositionalIndex, tokenise
from blotter.operators.joins import lookup_salted
from blotter.sources.scratch import materialize, scratch_path

WINDOW_WORDS = 10

_ROW_KEY = ["segment", "entry"]


def build_benchmark_ngrams(
    benchmark_df: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Extract the distinct word n-grams of a benchmark (``item_id``, ``text``) as search phrases.

    An item shorter than ``ngram_size`` yields one n-gram, and an item without words yields none.
    ``items`` lists the non-null ids, as strings, of the items that contain the n-gram.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string").alias("item"),
        tokenise(col("text")).alias("words"),
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = explode(
        transform(starts, lambda start: F.slice("words", start, ngram_size))
    )
    by_ngram = items_df.select("item", ngrams.alias("terms")).groupBy("terms")
    phrases_df = by_ngram.agg(collect_set("item").alias("items"))
    return materialize(
        phrases_df.withColumn("phrase_id", monotonically_increasing_id())
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure the n-gram overlap between each indexed document and the benchmark.

    Returns one row per indexed row, including duplicates, with ``id``, ``n_words``, ``n_hit``
    (number of words covered by any match), ``items`` (sorted ids of the matching items, as strings)
    and ``spans`` (matched ranges as word offsets, end exclusive). A match may contain up to ``slop``
    intervening words. Null and empty texts have no words, and an empty benchmark matches nothing.
    """
    ngrams_df = build_benchmark_ngrams(benchmark_df, ngram_size)
    matches_df = materialize(index.search(ngrams_df, slop))
    spans = coalesce("spans", array())
    return (
        index.entries()
        .join(_merge_spans(matches_df), _ROW_KEY, "left")
        .join(_match_benchmark_items(matches_df, ngrams_df), _ROW_KEY, "left")
        .select(
            "id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("items"),
            spans.alias("spans"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all columns.

    Documents without words are kept. Rows with the same id, including null, are kept or dropped
    together.
    """
    path = scratch_path(docs_df.sparkSession, "index")
    index = PositionalIndex.build(
        docs_df, path, id_column=id_column, text_column=text_column
    )
    matches_df = index.search(build_benchmark_ngrams(benchmark_df, ngram_size), slop)
    return exclude_ids(
        docs_df, id_column, materialize(matches_df.select("id").distinct())
    )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        matches_df.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*_ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans_df.groupBy(*_ROW_KEY).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )


def _match_benchmark_items(matches_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Collect the ids of the benchmark items matched by each document.

    The join is salted to handle skew, as one n-gram can occur in a large fraction of the documents.
    """
    joined_df = lookup_salted(
        matches_df, ngrams_df.drop("terms"), ["phrase_id"], _ROW_KEY
    )
    items_df = joined_df.select(*_ROW_KEY, explode("items").alias("item"))
    return items_df.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set("item")).alias("items")
    )
