"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

The join relies on prefix filtering: with shingles sorted by ascending corpus frequency, two sets
can match only if enough of both remains from their first common shingle to reach the threshold.
Each set is therefore replicated to the anchors (blocking keys) of its prefix symbols. An anchor's
sets are indexed in a trie and probed against it, and a pair is counted only at the anchor of its
first common symbol. Large anchors are split into parts, and pairs of parts form tiles of bounded
size. Tiles return link counts and a spanning forest, so matching pairs are never materialized.

Sets with the same size and symbols overlap every other set equally, so they are deduplicated
before the join. This covers exact duplicates as well as the largest near-duplicate clusters:
templated pages that differ only in a serial number.

Counting every link of a hot anchor takes a quadratic number of tiles. Finding its connected
components is cheaper: a few tiles per part connect most sets, and sets that are already connected
need no further comparison.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from blotter.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    list_parent_indices,
    find_runs,
)
from blotter.llm.frames import (
    get_shuffle_partitions,
    unpack_columns,
    exclude_ids,
    pack_columns,
)
from blotter.llm.prefix_tree import PrefixTree
from blotter.llm.shingle_sets import build_ordered_sets
from blotter.operators.graph import with_connected_component
from blotter.operators.joins import (
    join_salted,
    lookup_salted,
    collect_salts,
    union_by_name,
    with_group_aggregates,
    with_salt,
)
from blotter.sources.scratch import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75
# Maximum symbols per side of a tile, and the fixed overhead added to each set's symbol count.
TILE_SYMBOLS, SYMBOLS_PER_SET = 400_000, 100
# Anchors with more parts are hot. Up to this limit, all-pairs tiling costs no more than tree tiling.
MAX_ALL_PAIRS_PARTS = 4

_NODE_TYPE = "struct<id long, fingerprint binary>"
_SET_COLUMNS = ("node", "size", "copies", "symbols")


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_symbols: int = TILE_SYMBOLS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Returns one row per input row with
    an integer id: the id, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of directly linked rows, including exact duplicates).
    Setting ``count_links=False`` omits ``n_links`` and finds the same components more cheaply.

    A text with fewer than ``shingle_size`` words is a single shingle. A null text or one without
    words has no shingles and no links. Texts are never truncated, and the threshold is inclusive.
    Rows with duplicate ids are treated as separate documents. Rows with null ids are dropped, and
    other columns are ignored. Shingles are compared by their 64-bit hashes.
    """
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "the threshold must lie in (0, 1] and a shingle needs at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    sets = build_ordered_sets(texts.filter(col("id").isNotNull()), shingle_size)
    is_candidate = exists("symbols", lambda symbol: _is_in_prefix(symbol, ratio))
    sets = materialize(sets.withColumn("symbols", when(is_candidate, col("symbols"))))

    candidates = with_salt(sets.filter(col("symbols").isNotNull()), "id")
    distinct_sets = materialize(
        candidates.groupBy("fingerprint", "size").agg(
            struct(F.min("id").alias("id"), "fingerprint").alias("node"),
            count("*").alias("copies"),
            first("symbols").alias("symbols"),
            collect_salts(),
        )
    )
    forest = (_find_all_edges if count_links else _find_spanning_edges)(
        distinct_sets, ratio, tile_symbols
    )
    link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
    overlap = col("symbols")[0]["rest"]
    copies_match = (
        overlap * ratio.denominator >= (2 * col("size") - overlap) * ratio.numerator
    )
    n_links = coalesce("links", lit(0)) + when(
        copies_match, col("copies") - 1
    ).otherwise(0)
    components = with_connected_component(
        distinct_sets.join(link_counts, "node", "left"),
        "node",
        forest.select("node", "root"),
    ).select(
        "fingerprint",
        "salts",
        when(n_links > 0, col("component.id")).alias("component_id"),
        n_links.alias("n_links"),
    )
    clustered = join_salted(candidates, components, ["fingerprint"])
    result = union_by_name([clustered, sets.filter(col("symbols").isNull())]).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each connected component.

    Documents without words and rows with null ids belong to no component and are kept. Among rows
    with the same id, at most one is kept: the one that sorts first when cast to a string.
    """
    components = jaccard_join(
        docs,
        shingle_size,
        threshold,
        id_column=id_column,
        text_column=text_column,
        count_links=False,
    )
    is_first = bool_or(col(id_column) == col("component_id")).alias("is_first")
    id_stats = components.groupBy(col(id_column).alias("id")).agg(
        is_first, count("*").alias("rows")
    )
    excluded_ids = materialize(id_stats.filter(~col("is_first") | (col("rows") > 1)))
    unique_docs = exclude_ids(docs, id_column, excluded_ids.select("id"))
    duplicate_ids = excluded_ids.filter("is_first")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = pack_columns(docs, id=col(id_column)).join(
        duplicate_ids, "id", "semi"
    )
    first_row = min_by("row", col("row").cast("string")).alias("row")
    return unique_docs.union(
        unpack_columns(duplicate_rows.groupBy("id").agg(first_row))
    )


def _is_in_prefix(symbol: Column, ratio: Fraction) -> Column:
    """Check whether enough of the set remains from this symbol onward to reach the threshold."""
    return symbol["rest"] * ratio.denominator >= col("size") * ratio.numerator


def _find_all_edges(sets: DataFrame, ratio: Fraction, tile_symbols: int) -> DataFrame:
    """Compare all pairs of parts within each anchor, counting every link exactly once."""
    partitioned = _assign_parts(_explode_by_anchor(sets, ratio), tile_symbols)
    return materialize(
        _link_tiles(_build_tiles(partitioned, _part_indices(col("parts"))), ratio)
    )


def _find_spanning_edges(
    sets: DataFrame, ratio: Fraction, tile_symbols: int
) -> DataFrame:
    """Find enough edges to recover the connected components of the full similarity graph.

    The first pass compares each part of a hot anchor only with itself and its neighbours in a
    binary tree. The second compares every pair not already within the anchor's largest component,
    so only redundant edges are skipped.
    """
    exploded = _explode_by_anchor(sets, ratio)
    part = col("part")
    parts = col("parts")
    tree_indices = array(floor((part - 1) / 2), part, 2 * part + 1, 2 * part + 2)
    neighbours = F.filter(tree_indices, lambda index: index.between(0, parts - 1))
    paired_parts = when(parts > MAX_ALL_PAIRS_PARTS, neighbours).otherwise(
        _part_indices(parts)
    )
    forest = materialize(
        _link_tiles(
            _build_tiles(_assign_parts(exploded, tile_symbols), paired_parts), ratio
        )
    )

    loads = exploded.groupBy("anchor").agg(F.sum("load").alias("load"))
    hot_anchors = materialize(
        loads.filter(col("load") > MAX_ALL_PAIRS_PARTS * tile_symbols).select("anchor")
    )
    if hot_anchors.isEmpty():
        return forest
    link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
    components = materialize(
        with_connected_component(link_counts, "node", forest.select("node", "root"))
    )
    members = (
        lookup_salted(exploded, hot_anchors, ["anchor"], ["node"])
        .join(components.drop("links"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    cross_edges = _link_tiles(
        _build_cross_component_tiles(materialize(members), tile_symbols), ratio
    )
    return union_by_name(
        [components.withColumnRenamed("component", "root"), materialize(cross_edges)]
    )


def _build_cross_component_tiles(members: DataFrame, tile_symbols: int) -> DataFrame:
    """Build tiles comparing sets outside an anchor's largest ``component`` with all the anchor's sets."""
    components = members.groupBy("anchor", "component").agg(F.sum("load").alias("load"))
    anchors = components.groupBy("anchor").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        ceil(F.max("load") / tile_symbols).alias("inner_parts"),
        ceil((F.sum("load") - F.max("load")) / tile_symbols).alias("outer_parts"),
    )
    n_inner = col("inner_parts")
    n_outer = col("outer_parts")
    node_hash = xxhash64("node")
    in_largest = col("component") == col("largest")
    part = when(in_largest, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    paired_parts = _part_indices(when(in_largest, n_outer).otherwise(n_outer + n_inner))
    unresolved = lookup_salted(
        members, anchors.filter(n_outer > 0), ["anchor"], ["node"]
    )
    return _build_tiles(unresolved.withColumn("part", part), paired_parts)


def _explode_by_anchor(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per set and prefix ``anchor``, with the ``load`` the set adds to a tile."""
    anchors = array_distinct(
        F.filter("symbols", lambda symbol: _is_in_prefix(symbol, ratio))["anchor"]
    )
    exploded = sets.select(*_SET_COLUMNS, explode(anchors).alias("anchor"))
    return exploded.withColumn("load", size("symbols") + SYMBOLS_PER_SET)


def _assign_parts(exploded: DataFrame, tile_symbols: int) -> DataFrame:
    """Hash each set to a ``part`` among its anchor's ``parts``, dropping single-set anchors."""
    aggregates = {"sets": count("*"), "parts": ceil(F.sum("load") / tile_symbols)}
    return (
        with_group_aggregates(exploded, ["anchor"], ["node"], aggregates)
        .filter(col("sets") > 1)
        .withColumn("part", pmod(xxhash64("node"), "parts"))
    )


def _part_indices(parts: Column) -> Column:
    return sequence(lit(0), parts - 1)


def _build_tiles(partitioned: DataFrame, paired_parts: Column) -> DataFrame:
    """Replicate each set to one tile per entry in ``paired_parts``. Pairings must be symmetric."""
    return (
        partitioned.select(
            *_SET_COLUMNS, "anchor", "part", explode(paired_parts).alias("other")
        )
        .withColumns(
            {"probing": least("part", "other"), "stored": greatest("part", "other")}
        )
        .drop("other")
    )


def _link_tiles(tiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each matched set within each tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        paths, weights, anchors = _paths(tile["symbols"])
        is_stored = np.asarray(tile["part"]) == np.asarray(tile["stored"])
        n_probes = np.count_nonzero(
            np.asarray(tile["part"]) == np.asarray(tile["probing"])
        )
        order = np.array(
            sorted(range(len(tile)), key=lambda row: (is_stored[row], paths[row]))
        )
        sizes = np.asarray(tile["size"])[order]
        copies = np.asarray(tile["copies"])[order]
        tree = PrefixTree(
            [paths[row] for row in order], sizes, weights, (~is_stored).sum()
        )

        links = np.zeros_like(copies)
        roots = np.arange(len(tile))
        for left, right in tree.matches(
            n_probes, ratio, anchors == tile["anchor"][0].as_py()
        ):
            links[left] += copies[right].sum()
            links[right] += copies[left].sum()
            matched_roots = np.concatenate((roots[left], roots[right]))
            if matched_roots.min() < matched_roots.max():
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
        return _build_star_edges(tile["node"].take(order), roots, links)

    keys = ("anchor", "probing", "stored")
    by_tile = tiles.repartition(get_shuffle_partitions(tiles), *keys).groupBy(*keys)
    return by_tile.applyInArrow(
        link_tile, f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long"
    )


def _paths(sets: pa.ChunkedArray) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """Return each set as a list of tile-local symbol ranks, plus each rank's weight and anchor."""
    symbols = pc.list_flatten(sets).combine_chunks()
    frequency, symbol, weight, anchor = (
        np.asarray(symbols.field(name))
        for name in ("frequency", "symbol", "weight", "anchor")
    )
    order = np.lexsort((symbol, frequency))
    starts, lengths = find_runs(frequency[order], symbol[order])
    rank = np.empty_like(order)
    rank[order] = list_parent_indices(lengths)
    paths = [
        path.tolist()
        for path in np.split(rank, lengths_to_offsets(list_lengths(sets))[1:-1])
    ]
    return paths, weight[order[starts]], anchor[order[starts]]


def _build_star_edges(
    nodes: pa.ChunkedArray, components: np.ndarray, links: np.ndarray
) -> pa.Table:
    """Connect each linked node to the smallest node in its component to reduce later merging."""
    order = np.lexsort((np.asarray(pc.struct_field(nodes, "id")), components))
    order = order[links[order] > 0]
    starts, lengths = find_runs(components[order])
    roots = np.repeat(order[starts], lengths)
    return pa.table(
        {"node": nodes.take(order), "root": nodes.take(roots), "links": links[order]}
    )
