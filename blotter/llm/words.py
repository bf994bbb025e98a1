"""Vectorised tokenisation of text blocks, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    slice_by_size,
    concat_ranges,
    reduce_lists,
    mix64,
)

# Separators are ASCII, so splitting UTF-8 bytes on them never breaks a multi-byte character.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Fixed overhead per row, so that a block of empty texts is also bounded in size.
_ROW_BYTES = 32
# Masks that set all but the first n of eight bytes to 0xFF, which never occurs in UTF-8.
_PADDING = np.array([(1 << 64) - (1 << 8 * n_bytes) for n_bytes in range(9)], np.uint64)
_ODD_FACTOR = np.uint64(0xD6E8FEB86659FD93)

Texts = pa.Array | pa.ChunkedArray


class Words:
    """A batch of texts tokenised into words, with A-Z lower-cased. A null text has no words.

    ``counts`` holds the number of words in each text. All other arrays have one entry per word,
    flattened across texts.
    """

    def __init__(self, texts: Texts, separators: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self._separators = separators
        self._bytes = b" ".join([b"", *encoded, b" " * 8]).lower()
        lookup_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self._bytes.translate(lookup_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        self.counts = np.diff(np.searchsorted(self._starts, text_offsets))

    def strings(self) -> pa.Array:
        data = pa.py_buffer(self._bytes.translate(None, self._separators))
        offsets = pa.py_buffer(lengths_to_offsets(self.lengths))
        return pa.LargeStringArray.from_buffers(len(self.lengths), offsets, data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        hashes = self.stem_hashes(8)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, chunk_counts)
        offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        tail_chunks = self._read(
            self._starts[word_idx] + offsets, self.lengths[word_idx] - offsets, 8
        )
        tail_chunks = mix64(mix64(tail_chunks) + offsets.view(np.uint64))
        hashes[long_word_idx] += reduce_lists(np.add, tail_chunks, chunk_counts)
        return hashes

    def stem_hashes(self, width: int) -> np.ndarray:
        """Hash the first ``width`` bytes of each word. ``width`` must be at most eight."""
        return mix64(self._read(self._starts, self.lengths, width))

    def _read(self, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        return sliding_windows[starts] | _PADDING[np.minimum(lengths, width)]


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count for each text.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    padded = np.zeros(len(hashes) + width * (len(counts) + 1), np.uint64)
    padded[np.arange(len(hashes)) + width * list_parent_indices(counts)] = hashes
    rolling_hashes = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= _ODD_FACTOR
        rolling_hashes += padded[offset : offset - width]
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    return (
        mix64(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(counts + width)[:-1], shingle_counts)
            ]
        ),
        shingle_counts,
    )


def estimate_text_bytes(texts: Texts) -> np.ndarray:
    """Estimate the memory usage of each text in bytes."""
    return (
        np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64) + _ROW_BYTES
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into blocks bounded by ``text`` size. An oversized text gets its own block."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending_batches, batch])
        *full_blocks, last_block = slice_by_size(
            estimate_text_bytes(rows["text"]), block_bytes
        )
        yield from (rows[block] for block in full_blocks)
        pending_batches = rows[last_block].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
