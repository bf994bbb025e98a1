"""Generic operators, checked against brute-force results on small random tables with key skew."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blotter.operators import (
    dedupe,
    integrity,
    joins,
    key_ranges,
    quantiles,
    ranking,
    sequences,
)
from blotter.operators.changes import diff_tables
from blotter.operators.graph import with_connected_component
from blotter.operators.grid import find_nearest_site
from blotter.operators.sampling import stratified_sample
from blotter.operators.spelling import find_one_edit_edges
from blotter.operators.totals import aggregate_levels
from tests.support import assert_rows_equal, make_df


def generate_skewed_keys(rng: Random, n: int) -> list[int | None]:
    return [rng.choice((0, None, rng.randrange(30))) for _ in range(n)]


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_deduplicate_removes_duplicates_and_flags_shifted_values_as_conflicts(spark):
    rows = [(1, "a", None)] * 3 + [
        (2, "a", None),
        (2, None, "a"),
        (3, "ab", "c"),
        (3, "a", "bc"),
    ]
    df = make_df(spark, "key int, x string, y string", rows)
    deduplicated = dedupe.deduplicate_by_key(df, "key", keep=["x", "y"])
    assert_rows_equal(
        deduplicated.drop("x", "y"), [(1, 3, False), (2, 2, True), (3, 2, True)]
    )
    assert_rows_equal(
        dedupe.deduplicate_by_key(df, "key", keep=[]), deduplicated.drop("x", "y")
    )
    assert_rows_equal(deduplicated.filter("key = 1").select("x", "y"), [("a", None)])


def test_latest_per_key_preserves_nulls_and_newer_filter_is_strict(spark):
    schema = "key int, time int, id int, value string"
    existing = make_df(
        spark, schema, [(1, 5, 1, "old"), (1, 5, 2, None), (1, 4, 9, "late")]
    )
    assert_rows_equal(
        dedupe.latest_per_key(existing, ["key"], ["time", "id"]), [(1, 5, 2, None)]
    )

    incoming = make_df(
        spark, schema, [(1, 5, 2, "same"), (1, 5, 3, "newer"), (2, 0, 0, "first")]
    )
    newer = dedupe.filter_newer_records(incoming, existing, "key", ["time", "id"])
    assert_rows_equal(newer.select("value"), [("newer",), ("first",)])


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    rows = [
        (1, None, 9),
        (1, "a", 1),
        (1, "a", 1),
        (1, "Z", 2),
        (1, "B", 1),
        (2, None, 1),
    ]
    df = make_df(spark, "key int, name string, n int", rows)
    assert_rows_equal(
        dedupe.weighted_mode_per_key(df, ["key"], "name", "n"), [(1, "Z"), (2, None)]
    )


def test_group_aggregates_join_to_each_row_once_including_null_keys(spark):
    keys = generate_skewed_keys(Random(1), 20_000)
    df = make_df(spark, "id int, key int", enumerate(keys))
    sizes = Counter(keys)
    result = joins.with_group_aggregates(df, ["key"], ["id"], {"size": F.count("*")})
    assert_rows_equal(
        result, [(index, key, sizes[key]) for index, key in enumerate(keys)]
    )


def test_range_lookup_includes_both_bounds_and_keeps_unmatched_rows(spark):
    ranges = [(100, 199), (150, 420), (-5, 3)]
    keys = [-6, -5, 99, 100, 150, 199, 200, 420, 421, None]
    df = make_df(spark, "key int", zip(keys))
    ranges_df = make_df(spark, "low int, high int", ranges)
    expected = [
        (key, *bounds)
        for key in keys
        for bounds in [r for r in ranges if key in range(r[0], r[1] + 1)]
        or [(None, None)]
    ]
    assert_rows_equal(
        joins.range_lookup(df, "key", ranges_df, "low", "high", 100), expected
    )


def test_neighbours_and_row_numbers_cross_bucket_boundaries(spark):
    rng = Random(2)
    rows = [
        (key, time // 25 or None, time)
        for time, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    df = make_df(spark, "key int, bucket int, time int", rows)
    window_args = {"keys": ["key"], "bucket": "bucket", "order": ["time"]}
    numbered = sequences.with_row_number(df, **window_args, name="place")
    result = sequences.with_neighbours(numbered, **window_args, carry=["time"])

    expected = []
    for key in {row[0] for row in rows}:
        times = [row[2] for row in rows if row[0] == key]
        expected += zip(times, range(1, 999), [None, *times], [*times[1:], None])
    assert_rows_equal(
        result.select("time", "place", "previous.time", "next.time"), expected
    )


def test_long_interval_extends_session_past_nested_intervals(spark):
    intervals = [(1, 0, 10), (1, 2, 3), (1, 13, 13), (1, 17, 17), (2, 14, 14)]
    df = make_df(spark, "key int, start int, stop int", intervals)
    result = sequences.with_session_start(df, ["key"], "start", "stop", lit(3))
    expected = [(0, 0), (2, 0), (13, 0), (17, 17), (14, 14)]
    assert_rows_equal(result.select("start", "session_start"), expected)


@pytest.mark.parametrize("n, expected", [(1, [5, 5]), (2, [5, 5]), (3, [5, 5, 3])])
def test_top_n_keeps_ties_and_leaves_rank_gaps(spark, n, expected):
    members = make_df(
        spark, "area string, crimes bigint", [(None, c) for c in (5, 5, 3, 1)]
    )
    top = ranking.top_with_ties(members, "crimes", ["area"], n, "place")
    assert_rows_equal(
        top, [(None, count, expected.index(count) + 1) for count in expected]
    )


def test_grand_total_is_distinct_from_null_group(spark):
    df = make_df(spark, "area string, n int", [("a", 1), (None, 2)])
    levels = aggregate_levels(
        df, {"area": ["area"], "all": []}, "level", F.sum("n").alias("n")
    )
    assert_rows_equal(levels, [("area", "a", 1), ("area", None, 2), ("all", None, 3)])


def test_percentiles_use_nearest_rank(spark):
    rng = Random(4)
    groups = {
        size: sorted(rng.choices(range(9), k=size)) for size in (1, 2, 3, 10, 11, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    histogram = quantiles.cumulative_histogram(
        make_df(spark, "size int, v int", rows), ["size"], "v"
    )
    percents = (10, 50, 90)
    result = histogram.groupBy("size").agg(
        *(quantiles.percentile("v", p) for p in percents)
    )
    expected = [
        (n, *(v[math.ceil(n * p / 100) - 1] for p in percents))
        for n, v in groups.items()
    ]
    assert_rows_equal(result, expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 400)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)),
    ]
    nodes = make_df(spark, "node int", zip(range(600)))
    result = with_connected_component(
        nodes, "node", make_df(spark, "a int, b int", edges)
    )
    assert_rows_equal(result, reference_connected_components(range(600), edges).items())


def test_one_edit_edges_give_same_components_as_pairwise_comparison(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(short, long)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    rng = Random(6)
    words = (
        "".join(rng.choices("ab\U0001f333", k=rng.randrange(8))) for _ in range(600)
    )
    records = dict(enumerate(sorted({(rng.randrange(25), word) for word in words})))
    pairs = [
        (i, j)
        for i, j in combinations(records, 2)
        if records[i][0] == records[j][0]
        and is_one_edit_apart(records[i][1], records[j][1])
    ]
    df = make_df(
        spark,
        "id int, town int, name string",
        [(i, *record) for i, record in records.items()],
    )
    edges = find_one_edit_edges(df, "id", "name", ["town"]).collect()

    assert {tuple(sorted(edge)) for edge in edges} <= set(pairs)
    assert reference_connected_components(
        records, edges
    ) == reference_connected_components(records, pairs)


def test_nearest_site_is_exact_for_near_and_far_points(spark):
    rng = Random(7)
    sites = [(rng.random(), rng.random(), label) for label in range(40)]
    points = [(rng.random(), rng.random()) for _ in range(300)] + [(9.0, -5.0)]
    point_schema = "latitude double, longitude double"
    points_df = make_df(spark, point_schema, points)
    sites_df = make_df(spark, f"{point_schema}, n int", sites)

    expected = [
        (*p, min(sites, key=lambda site: math.dist(p, site[:2]))[2]) for p in points
    ]
    assert_rows_equal(find_nearest_site(points_df, sites_df, "n", 0.1), expected)
    without_sites = find_nearest_site(points_df, sites_df.filter("n < 0"), "n", 0.1)
    assert_rows_equal(without_sites, [(*point, None) for point in points])


def test_stratified_sample_is_reproducible_from_key_hashes(spark):
    strata = {"large": range(100), None: range(100, 103)}
    df = make_df(
        spark, "key int, stratum string", [(k, s) for s in strata for k in strata[s]]
    )
    expected = [
        (key, stratum, len(keys), len(keys) / min(len(keys), 5))
        for stratum, keys in strata.items()
        for key in sorted(keys, key=lambda k: sha256(str(k).encode()).hexdigest())[:5]
    ]
    assert_rows_equal(stratified_sample(df, "key", ["stratum"], 5), expected)


def test_constraint_queries_return_violations(spark):
    df = make_df(
        spark, "key int, name string", [(1, "a"), (1, None), (2, None), (None, "b")]
    )
    assert_rows_equal(
        integrity.primary_key_violations(df, ["key"]), [(1, 2), (None, 1)]
    )
    assert_rows_equal(
        integrity.null_violations(df, ["key", "name"]), [("key", 1), ("name", 2)]
    )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    df = make_df(
        spark, "named array<string>, status int", [([], 1), (["status"], None)]
    )
    filled = integrity.with_defaults(df, col("named"), {"status": "int"}, {"status": 6})
    assert_rows_equal(filled, [([], 6), (["status"], None)])


def test_diff_tables_uses_null_safe_equality(spark):
    schema = "key int, a string, b string"
    old = make_df(spark, schema, [(1, None, "x"), (2, None, "x"), (3, None, None)])
    new = make_df(spark, schema, [(1, None, "x"), (2, "x", None), (4, None, None)])
    expected = [(2, "changed", "a,b"), (3, "removed", None), (4, "added", None)]
    assert_rows_equal(diff_tables(old, new, "key").drop("old", "new"), expected)


def test_key_ranges_cover_batch_and_exclude_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 3)
    batch = make_df(spark, "id long", zip((5, 8, 700, 701, 25_000, 25_003)))
    df = spark.range(30_000)
    expected = (*range(5, 9), 700, 701, *range(25_000, 25_004))
    assert_rows_equal(
        df.filter(key_ranges.key_range_filter(batch, "id")), zip(expected)
    )
    assert df.filter(key_ranges.key_range_filter(batch.limit(0), "id")).isEmpty()
