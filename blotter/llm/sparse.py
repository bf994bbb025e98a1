"""Sparse feature matrices and bounded sampling of labelled training data for classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, struct, xxhash64

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    list_lengths,
    list_parent_indices,
    concat_ranges,
    find_runs,
)
from blotter.llm.frames import get_shuffle_partitions, sample_by_hash
from blotter.llm.words import iter_text_blocks
from blotter.sources.scratch import materialize

# Bytes of text per feature extraction block, sized to keep the arrays in CPU cache.
BLOCK_BYTES = 1 << 20


@dataclass
class SparseRows:
    """A CSR-style sparse matrix that stores row lengths instead of offsets."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, hashes: np.ndarray, lengths: np.ndarray, bits: int) -> SparseRows:
        """Build a count matrix with one row per list of hashes, bucketed into ``2 ** bits`` columns."""
        buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
        keys = np.sort(list_parent_indices(lengths) << bits | buckets)
        starts, counts = find_runs(keys)
        rows = keys[starts] >> bits
        columns = keys[starts] & (1 << bits) - 1
        row_lengths = np.bincount(rows, minlength=len(lengths))
        return cls(row_lengths, columns.astype(np.int32), counts.astype(np.float32))

    def __len__(self) -> int:
        return len(self.lengths)

    def take(self, rows: np.ndarray) -> SparseRows:
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.columns[indices], self.values[indices]
        )

    def only(self, columns: np.ndarray, n_columns: int) -> SparseRows:
        """Select ``columns`` out of ``n_columns``, reindexed by their position in the selection."""
        column_map = np.full(n_columns, -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        indices = np.flatnonzero((column_map >= 0)[self.columns])
        lengths = np.diff(np.searchsorted(indices, lengths_to_offsets(self.lengths)))
        return SparseRows(
            lengths, column_map[self.columns[indices]], self.values[indices]
        )

    def extended(self, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with entries appended to every row. Both inputs have shape ``[row, entry]``."""
        row_ends = lengths_to_offsets(self.lengths)[1:].repeat(columns.shape[1])
        return SparseRows(
            self.lengths + columns.shape[1],
            np.insert(self.columns, row_ends, columns.ravel().astype(np.int32)),
            np.insert(self.values.astype(np.float32), row_ends, values.ravel()),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins.astype(np.float64))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, taking those with the smallest id hashes.

    The join key is ``id``, and every other column of ``labels`` is a label. Rows with a null id or
    label are treated as unlabelled. Ids are deduplicated by taking the maximum of each label and
    the document row that sorts first.
    """
    max_labels = (F.max(name).alias(name) for name in labels.columns if name != "id")
    valid_labels = (
        labels.dropna()
        .groupBy("id")
        .agg(*max_labels)
        .join(docs.select("id"), "id", "semi")
    )
    sampled_labels = sample_by_hash(materialize(valid_labels), "id", max_examples)
    labelled_docs = docs.join(broadcast(sampled_labels), "id")
    repartitioned = labelled_docs.repartition(
        get_shuffle_partitions(labelled_docs), "id"
    )
    return (
        repartitioned.groupBy("id").agg(F.min(struct("*")).alias("row")).select("row.*")
    )


def collect_examples(
    sample: DataFrame,
    extract_features: Callable[[pa.Table], SparseRows],
    label_columns: Sequence[str],
) -> tuple[SparseRows, np.ndarray]:
    """Extract a bounded sample's features on executors and collect them in deterministic order.

    Copies of a text with the same labels are deduplicated so their words are not overweighted.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_blocks(batches, BLOCK_BYTES):
            matrix = extract_features(rows)
            examples = rows.select(["order", "labels"])
            for name, entries in (
                ("columns", matrix.columns),
                ("values", matrix.values),
            ):
                examples = examples.append_column(
                    name, to_list_array(entries, matrix.lengths)
                )
            yield from examples.to_batches()

    label_array = array(*(col(name).cast("float") for name in label_columns))
    keyed_sample = sample.drop("id").withColumns(
        {"order": xxhash64("*"), "labels": label_array}
    )
    schema = "order long, labels array<float>, columns array<int>, values array<float>"
    examples = keyed_sample.mapInArrow(featurise, schema).toArrow()
    examples = examples.take(np.unique(examples["order"], return_index=True)[1])
    pa.default_memory_pool().release_unused()
    lengths = list_lengths(examples["columns"])
    matrix = SparseRows(
        lengths, flatten_lists(examples["columns"]), flatten_lists(examples["values"])
    )
    return matrix, flatten_lists(examples["labels"]).reshape(-1, len(label_columns))
