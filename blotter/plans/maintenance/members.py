"""Insert dimension members for new codes in reports that arrive after a rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, lit, when

from blotter.concurrency import map_concurrently
from blotter.operators.joins import union_by_name
from blotter.plans.warehouse.districts import place_districts
from blotter.plans.warehouse.key_map import KeyMap, parse_key, fallback_key
from blotter.plans.warehouse.profile import CodeProfile, count_codes
from blotter.plans.warehouse.tables import (
    BLOCKS_TABLE,
    KEY_LEDGER_NAMESPACE,
    members_by_code,
    with_loaded_at,
    stored_dimensions,
)
from blotter.schemas import DIMENSIONS
from blotter.sources.scratch import materialize
from blotter.sources.store import Draft, Release

ADDED_MEMBERS_TABLE = f"{KEY_LEDGER_NAMESPACE}.added_members"

_CODE_KEY = ["dim_name", "code"]


def add_missing_members(
    draft: Draft, reports: DataFrame, district_list: DataFrame | None = None
) -> None:
    """Insert a member for each code in the reports that is missing from its stored dimension.

    Existing members are unchanged. A new member uses its code as its key, unless that collides with
    a rekeyed member. If ``district_list`` is given, new districts get the same attributes as in a
    rebuild from these reports; otherwise their attributes come from the stored blocks. A ledger
    records each new code's earliest ``delivered_on``.
    """
    dim_names = stored_dimensions(draft)
    if not dim_names:
        return
    first_delivery = F.min("delivered_on").alias("delivered_on")
    profile = CodeProfile(
        materialize(count_codes(reports, dim_names, first_delivery)), district_list
    )
    missing = draft.append(
        ADDED_MEMBERS_TABLE, _find_missing_codes(draft, profile, dim_names)
    )

    key_map = KeyMap.of(draft)
    used_keys = [
        f"{name}:{key}"
        for name, mapping in key_map.moves.items()
        for key in mapping.values()
    ]
    collisions = collect_list(
        when(concat_ws(":", *_CODE_KEY).isin(used_keys), col("code"))
    )
    dims_to_extend = dict(missing.groupBy("dim_name").agg(collisions).collect())
    for name, colliding_codes in dims_to_extend.items():
        codes = (parse_key(name, code_str) for code_str in colliding_codes)
        key_map = key_map.with_keys(name, {code: fallback_key(code) for code in codes})
    key_map.keep_in(draft)
    map_concurrently(
        draft.store.spark,
        partial(_append_members, draft, profile, missing),
        dims_to_extend,
    )


def list_members(release: Release, dim_names: Sequence[str]) -> DataFrame:
    """List the members of dimensions with numeric codes, flagging those added since the rebuild."""
    members = union_by_name(
        members_by_code(release, name).select(
            lit(name).alias("dim_name"),
            col(DIMENSIONS[name].key).alias("member_key"),
            col(DIMENSIONS[name].label or "area").alias("label"),
        )
        for name in dim_names
    )
    added_members = release.read(ADDED_MEMBERS_TABLE).select(
        "dim_name",
        col("code").try_cast("smallint").alias("member_key"),
        lit(True).alias("is_new"),
        "first_delivered_on",
    )
    # Deduplicate: a member that was deleted and re-added appears in the ledger twice.
    deduplicated = added_members.groupBy("dim_name", "member_key", "is_new").agg(
        F.min("first_delivered_on").alias("first_delivered_on")
    )
    return members.join(deduplicated, ["dim_name", "member_key"], "left").fillna(
        {"is_new": False}
    )


def _find_missing_codes(
    release: Release, profile: CodeProfile, dim_names: Sequence[str]
) -> DataFrame:
    def select_codes(
        name: str, df: DataFrame, column: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(lit(name), col(column).cast("string"), *extra_cols).toDF(
            *_CODE_KEY, *extra_cols
        )

    source_codes = union_by_name(
        select_codes(
            name, profile.cleaned(name), DIMENSIONS[name].fact_column, "delivered_on"
        )
        for name in dim_names
    )
    existing_codes = union_by_name(
        select_codes(name, members_by_code(release, name), DIMENSIONS[name].key)
        for name in dim_names
    )
    first_seen = source_codes.groupBy(_CODE_KEY).agg(
        F.min("delivered_on").alias("first_delivered_on")
    )
    return first_seen.join(existing_codes, _CODE_KEY, "left_anti")


def _append_members(
    draft: Draft, profile: CodeProfile, missing: DataFrame, name: str
) -> None:
    dimension = DIMENSIONS[name]
    target_df = draft.read(DIMENSIONS[name].table)
    code = (
        col("code")
        .try_cast(target_df.schema[dimension.key].dataType)
        .alias(dimension.key)
    )
    codes = missing.filter(col("dim_name") == name).select(code)
    if name == "district" and profile.district_list is None:
        members = place_districts(codes, draft.read(BLOCKS_TABLE))
    else:
        members = profile.dimension(name).join(codes, dimension.key, "left_semi")
    mapped_members = KeyMap.of(draft).on_members(name, members)
    draft.append(
        dimension.table, with_loaded_at(mapped_members, draft).to(target_df.schema)
    )
