"""Mapping from source codes to warehouse keys for re-keyed dimension members.

The source keeps using its own codes, and a code always refers to its original member. Only members
whose key differs from their code are mapped. Keys that can be changed or assigned have at most
four digits or one letter, so a dimension has at most 10,000 entries and the mapping is stored in
the release metadata.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from blotter.functions.logic import any_of
from blotter.schemas import DIMENSIONS, FACT_SCHEMA
from blotter.sources.constants import create_literal_df
from blotter.sources.store import Draft, Release

# Release metadata keys for the warehouse's mapping and the mapping used by the last model refresh.
WAREHOUSE_KEYS = "warehouse_keys"
MODEL_KEYS = "model_keys"

Key = int | str


@dataclass(frozen=True)
class KeyMap:
    """Key mappings per dimension. Unmapped keys pass through unchanged."""

    moves: Mapping[str, Mapping[Key, Key]] = field(default_factory=dict)

    @classmethod
    def of(cls, release: Release, metadata_key: str = WAREHOUSE_KEYS) -> KeyMap:
        """Load the code-to-key mapping from a release's metadata."""
        return cls(
            {
                name: dict(pairs)
                for name, pairs in release.marks.get(metadata_key, {}).items()
            }
        )

    def keep_in(self, draft: Draft, metadata_key: str = WAREHOUSE_KEYS) -> None:
        draft.marks[metadata_key] = {
            name: sorted(mapping.items()) for name, mapping in self.moves.items()
        }

    def inverse(self) -> KeyMap:
        return KeyMap(
            {
                name: dict(zip(mapping.values(), mapping))
                for name, mapping in self.moves.items()
            }
        )

    def only(self, dim_names: Iterable[str]) -> KeyMap:
        return KeyMap(
            {name: self.moves[name] for name in dim_names if name in self.moves}
        )

    def with_keys(
        self, dim_name: str, keys_by_code: Mapping[Key, Key | None]
    ) -> KeyMap:
        """Return a copy with new keys for the given codes. ``None`` marks a deleted member."""
        merged = {**self.moves.get(dim_name, {}), **keys_by_code}
        remapped = {
            code: key for code, key in merged.items() if key not in (code, None)
        }
        return KeyMap(
            {
                name: mapping
                for name, mapping in {**self.moves, dim_name: remapped}.items()
                if mapping
            }
        )

    def after(self, dim_name: str, changes: Mapping[Key, Key | None]) -> KeyMap:
        """Return a copy with ``changes`` applied: current key to new key, or ``None`` to delete."""
        codes_by_key = self.inverse().moves.get(dim_name, {})
        return self.with_keys(
            dim_name, {codes_by_key.get(old, old): new for old, new in changes.items()}
        )

    def touches_fact(self) -> Column:
        """Return a predicate for fact rows with at least one remapped foreign key."""
        return any_of(
            col(DIMENSIONS[name].fact_column).isin(*mapping)
            for name, mapping in self.moves.items()
        )

    def on_facts(self, facts_df: DataFrame) -> DataFrame:
        """Remap the foreign key columns present in ``facts_df``."""
        for name in self.moves:
            if DIMENSIONS[name].fact_column in facts_df.columns:
                facts_df = self._on_column(facts_df, name, DIMENSIONS[name].fact_column)
        return facts_df

    def on_members(self, dim_name: str, members_df: DataFrame) -> DataFrame:
        """Remap the primary keys of one dimension."""
        if dim_name not in self.moves:
            return members_df
        return self._on_column(members_df, dim_name, DIMENSIONS[dim_name].key)

    def _on_column(self, df: DataFrame, dim_name: str, column: str) -> DataFrame:
        key_type = FACT_SCHEMA[DIMENSIONS[dim_name].fact_column]
        schema = f"moved_from {key_type}, moved_to {key_type}"
        mapping_df = create_literal_df(
            df.sparkSession, self.moves[dim_name].items(), schema
        )
        return (
            df.join(broadcast(mapping_df), col(column) == col("moved_from"), "left")
            .withColumn(column, coalesce("moved_to", column))
            .drop("moved_from", "moved_to")
        )


def parse_key(dim_name: str, text: str) -> Key:
    """Parse a string into the dimension's key type."""
    return text if DIMENSIONS[dim_name].lettered else int(text)


def fallback_key(code: Key) -> Key:
    """Return a surrogate key for a new member whose code is already in use as a key.

    The result can never collide with a source code or a requested key.
    """
    return f"{code}-new" if isinstance(code, str) else code + 10_000
