"""A compressed trie of ordered, weighted sets with batched similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

# Maximum number of (symbol, probe) matrix cells held in memory per traversal.
PROBE_CELLS = 1 << 21
# Gathering one cell costs about as much as summing this many contiguous cells.
_GATHER_COST = 32


@dataclass
class Node:
    """A trie node covering sets ``first`` to ``end - 1``, which share a prefix through ``edge``."""

    first: int
    end: int
    edge: np.ndarray
    smallest: int
    largest: int
    least_rest: int
    most_rest: int
    children: list[Node] = field(default_factory=list)


class PrefixTree:
    """An index for finding pairs of sets whose Jaccard similarity meets a threshold.

    ``paths`` lists each set's symbols as ascending indices into ``weights``. ``sizes`` also counts
    elements unique to a set, so it may exceed the path's weight. Sets from ``first_stored`` onward
    are indexed and must be sorted; earlier sets are used only as probes.
    """

    def __init__(
        self,
        paths: Sequence[Sequence[int]],
        sizes: np.ndarray,
        weights: np.ndarray,
        first_stored: int = 0,
    ):
        # Append a unique zero-weight sentinel to each path so that every set is a leaf.
        self._last = len(weights)
        self._paths = [[*path, self._last + i] for i, path in enumerate(paths)]
        self._weights = np.append(weights, 0)
        self._sizes = sizes
        self._totals = np.array(
            [self._weights[self._symbols(path)].sum() for path in self._paths]
        )
        self._roots = self._grow(first_stored)

    def matches(
        self, n_probes: int, threshold: Fraction, start_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield probe indices together with a slice of later sets that they all match.

        The first ``n_probes`` sets are the probes. Each pair is emitted at most once, and only if
        ``start_mask`` is true for its first common symbol.
        """
        batch_size = max(1, PROBE_CELLS // len(self._weights))
        for start in range(0, n_probes, batch_size):
            batch = np.arange(start, min(start + batch_size, n_probes))
            yield from self._descend(batch, threshold, np.append(start_mask, False))

    def _symbols(self, path: Sequence[int]) -> np.ndarray:
        return np.minimum(path, self._last)

    def _grow(self, first_stored: int) -> list[Node]:
        paths, roots = self._paths, []
        stack = [(roots, first_stored, len(paths), 0, 0)]
        while stack:
            siblings, first, stop, depth, parent_weight = stack.pop()
            for _, branch in groupby(path[depth] for path in paths[first:stop]):
                end = first + len(list(branch))
                first_path, last_path = paths[first], paths[end - 1]
                split = next(
                    (
                        i
                        for i in range(depth, len(first_path))
                        if first_path[i] != last_path[i]
                    ),
                    None,
                )
                edge = self._symbols(first_path[depth:split])
                prefix_weight = parent_weight + self._weights[edge].sum()
                sizes = self._sizes[first:end]
                remaining = self._totals[first:end] - prefix_weight
                node = Node(
                    first,
                    end,
                    edge,
                    sizes.min(),
                    sizes.max(),
                    remaining.min(),
                    remaining.max(),
                )
                siblings.append(node)
                if split is not None:
                    stack.append((node.children, first, end, split, prefix_weight))
                first = end
        return roots

    def _descend(
        self, probes: np.ndarray, threshold: Fraction, start_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        # Overlap never exceeds a probe's total weight, and narrow dtypes vectorize better.
        dtype = np.min_scalar_type(-1 - self._totals[probes].max())
        probe_weights = np.zeros((len(self._weights), len(probes)), dtype)
        for column, probe in enumerate(probes):
            symbols = self._symbols(self._paths[probe])
            probe_weights[symbols, column] = self._weights[symbols]
        probe_remaining = self._totals[probes] - probe_weights.cumsum(axis=0)
        total_remaining = self._weights.sum() - self._weights.cumsum()

        all_columns = np.arange(len(probes))
        stack = [
            (root, all_columns, np.zeros_like(all_columns)) for root in self._roots
        ]
        while stack:
            node, active, parent_overlap = stack.pop()
            # Compute the prefix overlap once for all sets in this subtree.
            overlap = parent_overlap + _column_sums(probe_weights, node.edge, active)
            allowed = (parent_overlap > 0) | (overlap == 0)
            if not allowed.all():
                first_common = (
                    probe_weights[node.edge[:, None], active[~allowed]] > 0
                ).argmax(axis=0)
                allowed[~allowed] = start_mask[node.edge[first_common]]

            # Suffix overlap is bounded above by the smaller suffix and below by inclusion-exclusion.
            remaining = probe_remaining[node.edge[-1], active]
            max_overlap = overlap + np.minimum(remaining, node.most_rest)
            min_overlap = overlap + np.maximum(
                remaining + node.least_rest - total_remaining[node.edge[-1]], 0
            )

            probe_ids = probes[active]
            size = self._sizes[probe_ids]
            is_candidate = (
                allowed
                & (probe_ids < node.end - 1)
                & meets_threshold(max_overlap, size + node.smallest)
            )
            is_match = is_candidate & (overlap > 0) & (probe_ids < node.first)
            is_match &= meets_threshold(min_overlap, size + node.largest)
            if is_match.any():
                yield probe_ids[is_match], slice(node.first, node.end)
            unresolved = is_candidate & ~is_match
            if unresolved.any():
                active, overlap = active[unresolved], overlap[unresolved]
                stack.extend((child, active, overlap) for child in node.children)


def _column_sums(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sum ``columns`` over ``rows``. Summing whole rows is faster unless few columns are selected."""
    if len(columns) * _GATHER_COST < table.shape[1]:
        return table[rows[:, None], columns].sum(axis=0)
    return table[rows].sum(axis=0, dtype=table.dtype)[columns]
