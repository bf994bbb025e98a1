"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document. It is a Parquet table with one row per *segment*, which holds
the posting lists for a few megabytes of text. Frequent terms therefore have many short posting
lists instead of one long one, and neither indexing nor searching shuffles postings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    translate,
    xxhash64,
)

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    list_lengths,
    list_parent_indices,
    slice_by_size,
    concat_ranges,
    reduce_lists,
)
from blotter.llm.words import NOT_ALPHANUMERIC, Words, iter_text_blocks
from blotter.operators.joins import union_by_name

SEGMENT_BYTES = 4 << 20
# Maximum number of phrases per broadcast block. Each block requires one scan of the index.
BLOCK_PHRASES = 500_000
# Maximum number of candidate matches that a task checks at once.
MAX_CANDIDATES = 1 << 20

_SEGMENT_SCHEMA = "ids array<long>, n_words array<long>, terms array<string>, counts array<int>, positions binary"
_MATCH_SCHEMA = (
    "segment long, entry long, id long, phrase_id long, start long, end long"
)
# Segments are large rows, so the writer must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_SENTINEL_POSITION = (1 << 32) - 1


def tokenise(text: Column) -> Column:
    """Tokenise text into index terms: lowercase A-Z and split on non-alphanumeric ASCII."""
    lowered = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(lowered, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Each indexed row is identified by the key (``segment``, ``entry``)."""

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index every word of every row and write the index to a new directory.

        Ids are integers and may be null or duplicated. Null text has no words, and a text larger
        than ``segment_bytes`` gets its own segment. Other columns are ignored.
        """

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_build_posting_lists, iter_text_blocks(batches, segment_bytes))

        texts = docs.select(col(id_column).cast("long"), text_column).toDF("id", "text")
        segments = texts.mapInArrow(build_segments, _SEGMENT_SCHEMA)
        segments_with_id = segments.withColumn("segment", monotonically_increasing_id())
        segments_with_id.write.options(**_WRITE_OPTIONS).parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(path))

    def entries(self) -> DataFrame:
        """Return ``segment``, ``entry``, ``id`` and ``n_words`` for every indexed row."""
        exploded = posexplode(arrays_zip("ids", "n_words")).alias("entry", "row")
        rows = self.segments.select("segment", exploded)
        return rows.select(
            "segment", "entry", col("row.ids").alias("id"), "row.n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_phrases: int = BLOCK_PHRASES
    ) -> DataFrame:
        """Find all matches of ``phrases`` (``phrase_id`` long, ``terms`` from ``tokenise``).

        A phrase matches when its terms appear in order within one document, with at most ``slop``
        intervening words in total. Each match has its row's ``segment``, ``entry`` and ``id``, the
        ``phrase_id``, and the word offsets ``start`` and ``end`` (exclusive) of the shortest match
        at that start. Empty phrases never match.
        """
        phrases = phrases.select("phrase_id", "terms").filter(size("terms") > 0)
        n_blocks = max(1, ceil(phrases.count() / block_phrases))
        block_id = pmod(xxhash64("phrase_id"), lit(n_blocks))
        return union_by_name(
            self._scan(phrases.filter(block_id == block), slop)
            for block in range(n_blocks)
        )

    def _scan(self, block: DataFrame, slop: int) -> DataFrame:
        broadcast_block = block.sparkSession.sparkContext.broadcast(block.toArrow())

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            phrases = _PhraseBlock(broadcast_block.value)
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from _Segment(row).matches(phrases, slop)

        return self.segments.mapInArrow(scan_partition, _MATCH_SCHEMA)


def _build_posting_lists(rows: pa.Table) -> pa.RecordBatch:
    """Build a segment's concatenated posting lists, with positions relative to the segment."""
    words = Words(rows["text"], NOT_ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    term_ids = np.asarray(encoded.indices).astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    arrays = {
        "ids": rows["id"].combine_chunks(),
        "n_words": words.counts,
        "terms": encoded.dictionary.cast(pa.string()),
        "counts": np.bincount(term_ids).astype(np.int32),
    }
    columns = {
        name: to_list_array(values, np.array([len(values)]))
        for name, values in arrays.items()
    }
    return pa.record_batch({**columns, "positions": [positions.tobytes()]})


class _PhraseBlock:
    """A block of phrases whose terms are flattened and dictionary-encoded."""

    def __init__(self, block: pa.Table):
        encoded = pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
        self.ids = np.asarray(block["phrase_id"]).astype(np.int64)
        self.lengths = list_lengths(block["terms"]).astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.vocabulary = encoded.dictionary
        self.terms = np.asarray(encoded.indices)


class _Segment:
    """One row of the index, deserialised for searching."""

    def __init__(self, row: pa.StructScalar):
        self._number = row["segment"].as_py()
        self._ids = row["ids"].values
        self._terms = row["terms"].values
        self._documents = lengths_to_offsets(np.asarray(row["n_words"].values))
        # Append an empty posting list, shared by all terms missing from the segment.
        self._counts = np.append(np.asarray(row["counts"].values), 0)
        self._lists = lengths_to_offsets(self._counts)
        positions = np.frombuffer(row["positions"].as_buffer(), "<u4")
        self._postings = np.append(
            list_parent_indices(self._counts) << 32 | positions, 1 << 62
        )

    def matches(self, phrases: _PhraseBlock, slop: int) -> Iterator[pa.RecordBatch]:
        term_lookup = pc.index_in(phrases.vocabulary, self._terms).fill_null(
            len(self._terms)
        )
        term_ids = np.asarray(term_lookup).astype(np.int64)[phrases.terms]
        min_counts = reduce_lists(np.minimum, self._counts[term_ids], phrases.lengths)
        for length in np.unique(phrases.lengths[min_counts > 0]):
            candidates = np.flatnonzero((min_counts > 0) & (phrases.lengths == length))
            for batch_slice in slice_by_size(
                min_counts[candidates] * (slop + 1), MAX_CANDIDATES
            ):
                batch = candidates[batch_slice]
                term_matrix = term_ids[phrases.starts[batch, None] + np.arange(length)]
                phrase, start = self._intersect(term_matrix, slop)
                phrase, start, end = self._complete(term_matrix, phrase, start, slop)
                yield self._in_documents(phrases.ids[batch][phrase], start, end)

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``position``, or the sentinel if none."""
        search_key = term << 32 | np.clip(position, 0, _SENTINEL_POSITION)
        posting = self._postings[np.searchsorted(self._postings, search_key)]
        return np.where(
            posting >> 32 == term, posting & _SENTINEL_POSITION, _SENTINEL_POSITION
        )

    def _intersect(
        self, term_matrix: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect offset-adjusted posting lists to find candidate starts, to within ``slop``.

        ``term_matrix`` has one row of terms per phrase. Candidates come from the shortest list and
        are filtered by the others in order of length, so long lists are probed, never scanned.
        """
        by_frequency = np.argsort(self._counts[term_matrix], axis=1)
        rarest = term_matrix[np.arange(len(term_matrix)), by_frequency[:, 0]]
        phrase = list_parent_indices(self._counts[rarest])
        position = (
            self._postings[concat_ranges(self._lists[rarest], self._counts[rarest])]
            & _SENTINEL_POSITION
        )
        start = position - by_frequency[phrase, 0]
        for offsets in by_frequency.T[1:]:
            expected = start + offsets[phrase]
            in_range = (
                self._next(term_matrix[phrase, offsets[phrase]], expected - slop)
                <= expected + slop
            )
            phrase, start = phrase[in_range], start[in_range]
        return phrase, start

    def _complete(
        self, term_matrix: np.ndarray, phrase: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match the terms in order from every start within ``slop`` and return the valid spans."""
        starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
        candidates = np.unique(phrase[:, None] << 32 | starts)
        phrase = candidates >> 32
        start = candidates & _SENTINEL_POSITION
        end = start
        for terms in term_matrix.T:
            end = self._next(terms[phrase], end) + 1
        first_term_matches = self._next(term_matrix[phrase, 0], start) == start
        is_match = first_term_matches & (end - start <= term_matrix.shape[1] + slop)
        return phrase[is_match], start[is_match], end[is_match]

    def _in_documents(
        self, ids: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.RecordBatch:
        entry = np.searchsorted(self._documents, start, "right") - 1
        columns = {
            "segment": np.full(len(entry), self._number),
            "entry": entry,
            "id": self._ids.take(entry),
            "phrase_id": ids,
            "start": start - self._documents[entry],
            "end": end - self._documents[entry],
        }
        return pa.record_batch(columns).filter(end <= self._documents[entry + 1])
