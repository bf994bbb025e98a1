"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    log2,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from blotter.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    slice_by_size,
    reduce_lists,
)
from blotter.llm.factorisation import FactorisationMachine
from blotter.llm.sparse import (
    BLOCK_BYTES,
    SparseRows,
    collect_examples,
    sample_labelled_docs,
)
from blotter.llm.words import WHITESPACE, Words, hash_shingles, estimate_text_bytes

MAX_EXAMPLES = 20_000
THRESHOLD = 0.3

# Character classes whose ratios are used as features. Other characters are the implicit remainder.
CHARACTER_KINDS = (
    ascii_uppercase,
    digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "|\\/_~",
    "#$%&*+<=>@^[]{}`",
)

_WORD_BITS = 17
_METADATA_BITS = 10
_PHRASE_BITS = 32
# Each statistic gets one linear feature, plus a spline with this many knots for nonlinear effects.
_KNOTS = 8
_NUM_STATISTICS = len(CHARACTER_KINDS) + 7
_METADATA_OFFSET = 1 << _WORD_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + (1 << _METADATA_BITS)
_NUM_FEATURES = _STATISTICS_OFFSET + _NUM_STATISTICS * (_KNOTS + 1)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model (a few megabytes) and the metadata columns it uses."""

    machine: FactorisationMachine
    metadata: tuple[str, ...] = ()
    text_column: str = "text"

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = MAX_EXAMPLES,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityClassifier:
        """Train on at most ``max_examples`` labelled documents, sampled by id hash.

        Labels are 1 for high quality and 0 for low. Null ids and labels are skipped, and ids are
        deduplicated. With no examples every score is 0.5; with a single class the score is a
        constant favouring that class. Numeric metadata is bucketed by order of magnitude, and other
        types are treated as categorical.
        """
        inputs = docs.select(id_column, text_column, _metadata(docs, metadata))
        doc_labels = labels.select(id_column, label_column).toDF("id", "label")
        sample = sample_labelled_docs(
            inputs.toDF("id", "text", "metadata"), doc_labels, max_examples
        )
        features, targets = collect_examples(sample, _extract_features, ["label"])
        return cls(_fit(features, targets[:, 0]), tuple(metadata), text_column)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is high quality, without a shuffle.

        Rows are scored independently, so identical rows get identical scores. Null text is treated
        as empty and null metadata as its own category. An existing ``score`` column is replaced.
        """
        return docs.withColumn("score", self._score(docs))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self.machine))

        def predict(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = FactorisationMachine(**broadcast_params.value)
            rows = pa.table({"text": texts, "metadata": metadata})
            scores = np.zeros(len(texts))
            for block in slice_by_size(estimate_text_bytes(texts), BLOCK_BYTES):
                scores[block] = model.predict(_extract_features(rows[block]))
            return pa.array(scores)

        return arrow_udf(predict, "double")(
            self.text_column, _metadata(docs, self.metadata)
        )


def _fit(features: SparseRows, labels: np.ndarray) -> FactorisationMachine:
    # Word features are numerous and sparse, so they get stronger regularization than the statistics.
    penalties = np.where(np.arange(_NUM_FEATURES) < _STATISTICS_OFFSET, 1e-3, 1e-5)
    return FactorisationMachine.fit(
        features, labels, _NUM_FEATURES, penalties=penalties
    )


def _metadata(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def hash_feature(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(name), value.cast("string")), lit(1 << _METADATA_BITS))

    return array(*map(hash_feature, column_names)).cast("array<int>")


def _extract_features(rows: pa.Table) -> SparseRows:
    """Build an L2-normalized bag of words per row, followed by statistics and metadata features."""
    words = Words(rows["text"], WHITESPACE)
    hashes = words.hashes()
    term_freqs = SparseRows.counting(hashes, words.counts, _WORD_BITS)
    stats = np.column_stack(
        [*_character_ratios(rows["text"]), *_text_statistics(words, hashes, term_freqs)]
    )

    knot, fraction = np.divmod(np.clip(stats, 0, 0.9999) * (_KNOTS - 1), 1)
    offsets = _STATISTICS_OFFSET + (_KNOTS + 1) * np.arange(_NUM_STATISTICS)
    metadata_indices = _METADATA_OFFSET + flatten_lists(rows["metadata"]).reshape(
        len(rows), -1
    )
    columns, values = zip(
        (offsets + knot, 0.5 - fraction / 2),
        (offsets + knot + 1, fraction / 2),
        (np.broadcast_to(offsets + _KNOTS, knot.shape), 2 * stats),
        (metadata_indices, np.full(metadata_indices.shape, 0.5)),
    )
    term_freqs.values = np.sqrt(
        term_freqs.values / words.counts.repeat(term_freqs.lengths)
    )
    return term_freqs.extended(np.hstack(columns), np.hstack(values))


def _character_ratios(texts: pa.ChunkedArray) -> np.ndarray:
    """Return the square root of each character class's byte ratio, with shape ``[class, text]``."""
    chars = "".join(CHARACTER_KINDS).encode()
    class_ids = bytes(
        class_id
        for class_id, char_class in enumerate(CHARACTER_KINDS)
        for _ in char_class
    )
    table = bytes.maketrans(chars, class_ids)
    ignored_bytes = bytes(set(range(256)) - set(chars))
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    translated = [text.translate(table, ignored_bytes) for text in encoded]
    counts = [
        [text.count(class_id) for text in translated]
        for class_id in range(len(CHARACTER_KINDS))
    ]
    return np.sqrt(np.array(counts) / [max(1, len(text)) for text in encoded])


def _text_statistics(
    words: Words, hashes: np.ndarray, term_freqs: SparseRows
) -> list[np.ndarray]:
    """Compute text length, mean word length and five repetition metrics, scaled to roughly [0, 1]."""
    n_words = np.maximum(words.counts, 1)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        ngrams, counts = hash_shingles(hashes, words.counts, n)
        n_distinct = SparseRows.counting(ngrams, counts, _PHRASE_BITS).lengths
        return (counts - n_distinct) / np.maximum(counts, 1)

    adjacent_repeats = np.append(False, hashes[1:] == hashes[:-1])[
        : len(hashes)
    ].astype(np.int32)
    adjacent_repeats[lengths_to_offsets(words.counts)[:-1][words.counts > 0]] = 0
    return [
        np.log1p(words.counts) / 10,
        reduce_lists(np.add, words.lengths, words.counts) / n_words / 16,
        (words.counts - term_freqs.lengths) / n_words,
        np.maximum(
            reduce_lists(np.maximum, term_freqs.values, term_freqs.lengths) - 1, 0
        )
        / n_words,
        reduce_lists(np.add, adjacent_repeats, words.counts) / n_words,
        duplicate_ngram_ratio(2),
        duplicate_ngram_ratio(5),
    ]
