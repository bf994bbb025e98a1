"""Mix sources to target weights by pivotal dependent rounding, using only built-in functions.

Sampling a source at a rate of 1.4 means 1.4 expected copies of each document. Rounding each count
independently would add random error to the total. Pivotal rounding (Deville and Tillé, 1998)
randomly reallocates words between two fractional counts until one is an integer, preserving their
sum and expected values. The other is then paired with the next document. Small groups run in
parallel and each passes its one unresolved document up a tree, so no task processes a whole source
and only the final residual is rounded independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from blotter.llm.frames import unpack_columns, pack_columns
from blotter.operators.joins import join_null_safe, lookup_salted, union_by_name
from blotter.sources.scratch import materialize

FAN_IN = 512
# Broadcast the per-source targets for up to this many sources. Above that, use a salted join.
BROADCAST_SOURCES = 100_000

Weights = Mapping[str | None, float] | Sequence[float]

_DOCUMENT_KEY_COLUMNS = ["id", "source", "text_hash"]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 2.0,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mixture.

    ``budget`` times the corpus word count is allocated to sources by weight. Each source is capped
    at ``max_copies`` times its own word count, and the excess is redistributed. ``weights`` is a
    mapping from source to weight (default 0), or a sequence cycled over the sources in code point
    order, nulls last.

    Each output row has ``id``, ``source``, ``text_hash``, ``rows``, ``size`` (word count, split on
    ASCII whitespace), ``source_size``, ``target`` and ``copies``. Each source's total is within
    half a document of its target. The plan is deterministic for a given input and seed, regardless
    of partitioning.

    Null is a valid source and id. Texts that are null or have no words get size 0 and no copies.
    Rows with the same id, source and text form one document: ``rows`` is their count and ``copies``
    applies to each of them. Other columns are ignored.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(budget, max_copies, *values) < 0 or fan_in < 2:
        raise ValueError(
            "a mix needs weights, no negative amounts and a fan-in of at least 2"
        )
    word_count = coalesce(regexp_count(text_column, lit(r"[^\x20\x09-\x0D]+")), lit(0))
    keys = _document_keys(id_column, source_column, text_column)
    doc_sizes = docs.select(*keys.values(), word_count.cast("long")).toDF(*keys, "size")
    documents = materialize(
        doc_sizes.groupBy(*_DOCUMENT_KEY_COLUMNS, "size").agg(
            F.count("*").alias("rows")
        )
    )

    documents = documents.withColumn("words", col("size") * col("rows"))
    totals = documents.groupBy("source").agg(
        F.sum("words").alias("source_size"), ceil(F.count("*") / fan_in).alias("leaves")
    )
    sources = materialize(_with_targets(totals, weights, budget, max_copies))
    n_sources, max_leaves = sources.agg(F.count("*"), F.max("leaves")).first()

    rate = when(col("words") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_hash = xxhash64(lit(seed), *_DOCUMENT_KEY_COLUMNS)
    leaves = _with_source_columns(documents, sources, n_sources).select(
        "source",
        pmod(doc_hash, "leaves").alias("node"),
        doc_hash.alias("ticket"),
        "words",
        ((rate - floor(rate)) * col("words")).alias("held"),
        floor(rate).alias("copies"),
        struct("id", "text_hash", "rows", "size", "source_size", "target").alias(
            "document"
        ),
    )
    rounded = _round_hierarchically(leaves, max_leaves or 1, fan_in)
    return rounded.select("source", "document.*", "copies")


def apply_mixture_plan(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each row by its ``copies`` count in the plan, preserving all columns."""
    packed = pack_columns(docs, **_document_keys(id_column, source_column, text_column))
    selected = plan.filter(col("copies") > 0).select(*_DOCUMENT_KEY_COLUMNS, "copies")
    copy_index = explode(sequence(lit(1), "copies"))
    return unpack_columns(
        join_null_safe(packed, selected, _DOCUMENT_KEY_COLUMNS).select(
            "row", copy_index
        )
    )


def _document_keys(
    id_column: str, source_column: str, text_column: str
) -> dict[str, Column]:
    return dict(
        zip(
            _DOCUMENT_KEY_COLUMNS,
            (col(id_column), col(source_column), xxhash64(text_column)),
        )
    )


def _with_targets(
    sources: DataFrame, weights: Weights, budget: float, max_copies: float
) -> DataFrame:
    """Add each source's ``target`` by water-filling. The windows process one row per source.

    Sources saturate in order of their cap-to-weight ratio. Each source's candidate level is the
    remaining words per unit weight, assuming all earlier sources are saturated. The water level is
    the maximum candidate.
    """
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    cap_ratio = try_divide(cap, weight)
    allocated = (
        F.sum(cap).over(Window.orderBy(cap_ratio.asc_nulls_last(), "source")) - cap
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(cap_ratio.desc_nulls_first(), desc("source"))
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * float(budget) - allocated
    )
    water_level = coalesce(F.max("proposal").over(global_window), lit(0.0))
    return (
        sources.withColumn("weight", _source_weight(weights))
        .withColumn("proposal", try_divide(remaining_words, remaining_weight))
        .withColumn("target", least(cap, water_level * weight))
        .drop("weight", "proposal")
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(value) for value in weights]), source_index % len(weights))


def _with_source_columns(
    documents: DataFrame, sources: DataFrame, n_sources: int
) -> DataFrame:
    if n_sources <= BROADCAST_SOURCES:
        return join_null_safe(documents, broadcast(sources), ["source"])
    return lookup_salted(documents, sources, ["source"], _DOCUMENT_KEY_COLUMNS)


def _round_hierarchically(pending: DataFrame, n_leaves: int, fan_in: int) -> DataFrame:
    """Round each row's residual word allocation (``held``) to zero or one extra copy."""
    resolved = []
    for level in count():
        level_result = materialize(_round_tree_level(pending, level))
        resolved.append(level_result.filter(col("held").isNull()))
        pending = level_result.filter(col("held").isNotNull())
        if n_leaves <= fan_in**level:
            break
        pending = pending.withColumn("node", floor(col("node") / fan_in))
    rounded_copies = col("copies") + (2 * col("held") > col("words")).cast("int")
    return union_by_name([*resolved, pending.withColumn("copies", rounded_copies)])


def _round_tree_level(rows: DataFrame, level: int) -> DataFrame:
    """Run pivotal sampling within each node, leaving at most one row with a residual (``held``)."""
    member_struct = struct("ticket", "words", "held", "copies", "document")
    nodes = rows.groupBy("source", "node").agg(
        sort_array(collect_list(member_struct)).alias("all")
    )

    def make_step_input(member: Column, seat: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(lit(level), member["ticket"]), 11) / 2**53
        return struct(
            _make_candidate(seat, member["words"], member["held"]).alias("stake"),
            uniform.alias("luck"),
        )

    step_inputs = transform("all", make_step_input)
    sentinel = _make_candidate(lit(-1), lit(0).cast("long"), lit(0.0))
    final_state = aggregate(
        step_inputs,
        _make_sampling_state(sentinel, array().cast("array<int>")),
        _pivotal_sampling_step,
    )
    members = nodes.select(
        "source", "node", "all", final_state.alias("outcome")
    ).select("source", "node", "outcome.*", posexplode("all").alias("seat", "player"))
    is_selected = array_contains("won", col("seat"))
    return members.select(
        "source",
        "node",
        "player.ticket",
        "player.words",
        when(col("seat") == col("open.seat"), col("open.held")).alias("held"),
        (col("player.copies") + is_selected.cast("int")).alias("copies"),
        "player.document",
    )


def _pivotal_sampling_step(standing: Column, seat: Column) -> Column:
    """Randomly reallocate two candidates' residuals, preserving their expected values.

    The recipient takes the combined residual, up to its word count. If it reaches that count, it
    gets an extra copy and the donor stays pending with the remainder. Otherwise the recipient stays
    pending and the donor is rounded down.
    """
    pending = standing["open"]
    incoming = seat["stake"]
    total = pending["held"] + incoming["held"]
    lower = greatest(total - incoming["words"], lit(0.0))
    upper = least(total, pending["words"])

    def reallocate(recipient: Column, donor: Column) -> Column:
        remainder = _make_candidate(
            donor["seat"], donor["words"], total - recipient["words"]
        )
        selected_state = _make_sampling_state(
            remainder, concat(standing["won"], array(recipient["seat"]))
        )
        pending_state = _make_sampling_state(
            _make_candidate(recipient["seat"], recipient["words"], total),
            standing["won"],
        )
        return when(total >= recipient["words"], selected_state).otherwise(
            pending_state
        )

    return (
        when(incoming["held"] <= 0, standing)
        .when(
            seat["luck"] * (upper - lower) < pending["held"] - lower,
            reallocate(pending, incoming),
        )
        .otherwise(reallocate(incoming, pending))
    )


def _make_candidate(seat: Column, word_count: Column, residual: Column) -> Column:
    return struct(seat.alias("seat"), word_count.alias("words"), residual.alias("held"))


def _make_sampling_state(pending: Column, selected_indices: Column) -> Column:
    return struct(pending.alias("open"), selected_indices.alias("won"))
