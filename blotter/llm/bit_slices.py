"""Bit-sliced arithmetic (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap holding one bit position of a value for every row, so each operation on a
machine word processes 64 rows.
"""

from __future__ import annotations

import numpy as np

from blotter.llm.arrays import lengths_to_offsets


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(np.packbits(np.pad(flags, padding), -1, "little")).view(
        "<u8"
    )


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative ``values[row, attribute]`` to ``slices[bit, attribute, word]``."""
    bits = range(max(1, int(values.max(initial=0)).bit_length()))
    return np.stack([to_bitmaps((values.T >> bit & 1).astype(bool)) for bit in bits])


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute each row's weighted sum, up to a constant offset.

    Returns ``[query, word]`` slices, least significant first. A negative weight uses the attribute's
    complement, which offsets all rows' sums equally. Each set bit of a weight adds the attribute's
    slices, left-shifted by that bit's position.
    """
    n_bits, n_attributes, n_words = slices.shape
    operands = np.concatenate(
        (slices, ~slices, np.zeros((n_bits, 1, n_words), np.uint64)), axis=1
    )
    operand_indices = np.arange(n_attributes) + n_attributes * (weights < 0)
    indices_by_shift = []
    for shift in range(int(np.abs(weights).max(initial=0)).bit_length()):
        is_set = np.abs(weights) >> shift & 1
        indices_by_shift.append(
            np.sort(np.where(is_set, operand_indices, 2 * n_attributes))[
                :, : is_set.sum(1).max()
            ].T
        )

    sums, carries, zero = [], [], np.zeros((1, len(weights), n_words), np.uint64)
    while len(sums) < len(indices_by_shift) + n_bits - 1 or carries:
        contributions = zip(range(len(sums), -1, -1), indices_by_shift)
        addends = [
            operands[bit][indices] for bit, indices in contributions if bit < n_bits
        ]
        total, carries = _carry_save_add(np.concatenate([*addends, *carries, zero]))
        sums.append(total)
        carries = [carry for carry in carries if carry.any()]
    return sums


def top_k_rows(
    sums: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` highest sums among its candidates.

    Scans from the most significant slice down, tracking rows confirmed in the top k and rows still
    tied with the k-th. Exact ties fill the remaining slots in row order.
    """
    confirmed = np.zeros_like(candidates)
    tied = candidates
    for bitmap in reversed(sums):
        tentative = confirmed | (tied & bitmap)
        within_k = _popcount(tentative)[:, None] <= k
        confirmed = np.where(within_k, tentative, confirmed)
        tied = tied & np.where(within_k, ~bitmap, bitmap)
    query, row = _set_bit_indices(tied)
    rank = (
        np.arange(len(query))
        - lengths_to_offsets(_popcount(tied))[query]
        + _popcount(confirmed)[query]
    )
    confirmed_query, confirmed_row = _set_bit_indices(confirmed)
    return np.append(confirmed_query, query[rank < k]), np.append(
        confirmed_row, row[rank < k]
    )


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of the same bit position, returning the sum bitmap and the carries.

    Vectorised full adders reduce three bitmaps to two. The last bitmap must be all zeros: it is
    padding that is kept or dropped to make the count odd.
    """
    bitmaps, carries = bitmaps[: (len(bitmaps) - 1) | 1], []
    while n_adders := len(bitmaps) // 3:
        a, b, c = (bitmaps[i * n_adders : (i + 1) * n_adders] for i in range(3))
        partial_sum = a ^ b
        a &= b
        a |= partial_sum & c
        c ^= partial_sum
        carries.append(a)
        bitmaps = bitmaps[2 * n_adders :]
    return bitmaps[0].copy(), carries


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _set_bit_indices(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little"))
