"""Build each document's shingle set, sorted by ascending document frequency.

Shingles that occur in exactly the same documents are interchangeable when computing overlaps, so
they are merged into one *symbol* weighted by their count. A thousand-word passage shared by two
documents becomes a single symbol, and shingles unique to one document are only counted. This
preserves all overlaps at a small fraction of the text's size.

Frequencies are exact. The text is shingled once, followed by two shuffles:

1. Each block of documents hash-partitions its distinct shingles into buckets, emitting one row of
   postings (a *parcel*) per bucket. Shingles are deduplicated per block to avoid hot keys. Each is
   tagged with its *cohort*, an id for the set of documents in the block that contain it.
2. Each bucket sums the document frequencies of its shingles and emits the symbols for each parcel.
3. Each block joins the symbols back to its documents on cohort. The mapping comes from the block's
   manifest (the ``roster`` column), which is attached to one of its parcels.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    list_lengths,
    list_parent_indices,
    concat_ranges,
    reduce_lists,
    find_runs,
    mix64,
)
from blotter.llm.frames import get_shuffle_partitions
from blotter.llm.words import WHITESPACE, Words, hash_shingles, iter_text_blocks

# Maximum bytes of source text per bucket. Processing a bucket takes about 15 times as much memory.
BUCKET_BYTES = 32 << 20
# Block size scales with the bucket count, within these bounds, to avoid tiny batches of postings.
SMALLEST_BLOCK = 4 << 20
LARGEST_BLOCK = 64 << 20
BLOCK_BYTES_PER_BUCKET = 2 << 10

_MANIFEST_FIELD = "roster array<struct<id long, size long, cohorts array<int>>>"
_POSTINGS_SCHEMA = (
    f"bucket int, block long, {_MANIFEST_FIELD}, "
    "shingle array<long>, cohort array<int>, holders array<int>, first_id array<long>"
)
_SYMBOLS_SCHEMA = (
    f"block long, {_MANIFEST_FIELD}, cohort array<int>, "
    "frequency array<long>, symbol array<long>, anchor array<long>, weight array<long>"
)
_SETS_SCHEMA = (
    "id long, size long, fingerprint binary, "
    "symbols array<struct<frequency long, symbol long, anchor long, weight long, rest long>>"
)
_COHORT_SYMBOL_COLUMNS = ["cohort", "frequency", "symbol", "anchor"]


def build_ordered_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return one shingle set per row of ``texts``, which has a non-null long ``id`` and ``text``.

    ``size`` is the number of distinct shingles. ``symbols`` lists the shared ones, sorted by
    ``frequency`` and then ``symbol``. Each has a ``weight``, the set's remaining weight from that
    symbol onward (``rest``), and an ``anchor``: the smallest id of any document containing it.
    ``fingerprint`` is a 128-bit hash of ``size`` and ``symbols``.
    """
    n_partitions = get_shuffle_partitions(texts)
    text_bytes = texts.agg(F.sum(octet_length("text")))
    n_buckets = n_partitions * ceil(
        (text_bytes.first()[0] or 1) / (n_partitions * BUCKET_BYTES)
    )
    block_bytes = min(
        max(n_buckets * BLOCK_BYTES_PER_BUCKET, SMALLEST_BLOCK), LARGEST_BLOCK
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, rows in enumerate(
            iter_text_blocks(batches, block_bytes), first_block
        ):
            yield _bucket_postings(rows, block, shingle_size, n_buckets)

    # Sort so that a retried task produces the same blocks regardless of input order.
    postings = texts.sortWithinPartitions("id", "text").mapInArrow(
        emit_postings, _POSTINGS_SCHEMA
    )
    by_bucket = postings.repartitionById(n_partitions, "bucket").groupBy("bucket")
    symbols = by_bucket.applyInArrow(_postings_to_symbols, _SYMBOLS_SCHEMA)
    return symbols.groupBy("block").applyInArrow(_assemble_sets, _SETS_SCHEMA)


def _bucket_postings(
    rows: pa.Table, block: int, shingle_size: int, n_buckets: int
) -> pa.RecordBatch:
    ids = np.asarray(rows["id"])
    shingle, row_indices = _distinct_shingles(rows, shingle_size)
    starts, doc_counts = find_runs(shingle)
    cohort, _ = pd.factorize(reduce_lists(np.add, mix64(row_indices), doc_counts))

    representatives = np.zeros(cohort.max(initial=-1) + 1, np.int64)
    representatives[cohort] = np.arange(len(cohort))
    members = row_indices[
        concat_ranges(starts[representatives], doc_counts[representatives])
    ]
    cohorts = list_parent_indices(doc_counts[representatives])[
        np.argsort(members)
    ].astype(np.int32)
    sizes, cohort_counts = (
        np.bincount(indices, minlength=len(ids)) for indices in (row_indices, members)
    )
    manifest = pa.StructArray.from_arrays(
        [ids, sizes, to_list_array(cohorts, cohort_counts)], ["id", "size", "cohorts"]
    )

    bucket = (shingle[starts] % np.uint64(n_buckets)).astype(np.int64)
    # Sorting by cohort creates runs in the three metadata columns, which compress well in the shuffle.
    order = np.argsort(bucket << 32 | cohort)
    postings = {
        "shingle": shingle[starts].view(np.int64),
        "cohort": cohort.astype(np.int32),
        "holders": doc_counts.astype(np.int32),
        "first_id": ids[row_indices[starts]],
    }
    bucket_sizes = np.bincount(bucket, minlength=n_buckets)
    has_manifest = np.arange(n_buckets) == (block + (block >> 32)) % n_buckets
    targets = np.flatnonzero((bucket_sizes > 0) | has_manifest)
    return pa.record_batch(
        {
            "bucket": targets.astype(np.int32),
            "block": np.full(len(targets), block),
            "roster": to_list_array(manifest, has_manifest[targets] * len(manifest)),
            **{
                name: to_list_array(values[order], bucket_sizes[targets])
                for name, values in postings.items()
            },
        }
    )


def _distinct_shingles(
    rows: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, row index) pairs, sorted by shingle and then row."""
    words = Words(rows["text"], WHITESPACE)
    shingle, counts = hash_shingles(words.hashes(), words.counts, shingle_size)
    order = np.argsort(shingle)
    shingle = shingle[order]
    pairs = np.sort(
        list_parent_indices(find_runs(shingle)[1]) << 32
        | list_parent_indices(counts)[order]
    )
    distinct, _ = find_runs(pairs)
    return shingle[distinct], pairs[distinct] & 0xFFFFFFFF


def _postings_to_symbols(parcels: pa.Table) -> pa.Table:
    shared, n_blocks = _shared_postings(
        flatten_lists(parcels["shingle"]), flatten_lists(parcels["holders"])
    )
    frequency = reduce_lists(
        np.add, flatten_lists(parcels["holders"])[shared].astype(np.int64), n_blocks
    )
    row_indices = (
        np.searchsorted(
            lengths_to_offsets(list_lengths(parcels["shingle"])), shared, "right"
        )
        - 1
    )
    cohort = flatten_lists(parcels["cohort"])[shared]
    cohort_hashes = mix64(
        mix64(np.asarray(parcels["block"]))[row_indices] + cohort.astype(np.uint64)
    )
    per_shingle = {
        "frequency": frequency,
        "symbol": reduce_lists(np.add, cohort_hashes, n_blocks).view(np.int64),
        "anchor": reduce_lists(
            np.minimum, flatten_lists(parcels["first_id"])[shared], n_blocks
        ),
    }
    postings = {
        name: np.repeat(values, n_blocks) for name, values in per_shingle.items()
    }
    symbols = (
        pa.table({"parcel": row_indices, "cohort": cohort, **postings})
        .group_by(["parcel", *_COHORT_SYMBOL_COLUMNS], use_threads=False)
        .aggregate([([], "count_all")])
        .rename_columns({"count_all": "weight"})
        .sort_by("parcel")
    )
    symbol_counts = np.bincount(np.asarray(symbols["parcel"]), minlength=len(parcels))
    result = parcels.select(["block", "roster"])
    for name in (*_COHORT_SYMBOL_COLUMNS, "weight"):
        result = result.append_column(
            name, to_list_array(np.asarray(symbols[name]), symbol_counts)
        )
    return result.filter((symbol_counts > 0) | (list_lengths(parcels["roster"]) > 0))


def _shared_postings(
    shingle: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return posting indices (sorted by shingle) and posting counts for multi-document shingles."""
    order = np.argsort(shingle)
    is_duplicate = np.diff(shingle[order]) == 0
    is_shared = (holders > 1)[order]
    is_shared[1:] |= is_duplicate
    is_shared[:-1] |= is_duplicate
    return order[is_shared], find_runs(shingle[order[is_shared]])[1]


def _assemble_sets(answers: pa.Table) -> pa.Table:
    manifest = pa.Table.from_struct_array(pc.list_flatten(answers["roster"]))
    partials = pd.DataFrame(
        {
            name: flatten_lists(answers[name])
            for name in (*_COHORT_SYMBOL_COLUMNS, "weight")
        }
    )
    members = {
        "row": list_parent_indices(list_lengths(manifest["cohorts"])),
        "cohort": flatten_lists(manifest["cohorts"]),
    }
    doc_symbols = (
        pd.DataFrame(members)
        .merge(
            partials.groupby(_COHORT_SYMBOL_COLUMNS, as_index=False, sort=False).sum(),
            on="cohort",
        )
        .sort_values(["row", "frequency", "symbol"])
    )
    doc_symbols["rest"] = doc_symbols[::-1].groupby("row")["weight"].cumsum()
    fields = ["frequency", "symbol", "anchor", "weight", "rest"]
    symbols = pa.StructArray.from_arrays(
        [doc_symbols[name].to_numpy(np.int64) for name in fields], fields
    )
    lengths = np.bincount(doc_symbols["row"], minlength=len(manifest))
    fingerprints = _compute_fingerprints(
        np.asarray(manifest["size"]), doc_symbols["symbol"].to_numpy(), lengths
    )
    sets = manifest.drop_columns("cohorts").append_column("fingerprint", fingerprints)
    return sets.append_column("symbols", to_list_array(symbols, lengths))


def _compute_fingerprints(
    sizes: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    sums = reduce_lists(np.add, mix64(symbols), lengths) + mix64(sizes)
    xors = reduce_lists(np.bitwise_xor, symbols, lengths).view(np.uint64)
    return pa.array(
        [pair.tobytes() for pair in np.column_stack((sums, xors))], pa.binary()
    )
