"""Column expressions that derive labels from rule tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower

from blotter.functions.logic import first_match


def decode(code: Column, labels: Mapping, default: object = None) -> Column:
    """Map a code to its label, using ``default`` for null and unmapped codes."""
    return first_match(((code == key, label) for key, label in labels.items()), default)


def map_code_to_group(
    code: Column, groups: Mapping[str, Collection], default: object = None
) -> Column:
    """Return the name of the first group that contains the code, or ``default``."""
    return first_match(
        ((code.isin(*codes), name) for name, codes in groups.items()), default
    )


def label_by_keyword(text: Column, keywords: Mapping[str, str]) -> Column:
    """Return the label of the first matching keyword, falling back to the original text."""
    return first_match(
        ((text.contains(keyword), label) for keyword, label in keywords.items()), text
    )


def bucketise(value: Column, lower_bounds: Mapping[str, int]) -> Column:
    """Return the name of the highest bucket whose lower bound the value meets, or null if none."""
    buckets_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_match((value >= lower_bounds[name], name) for name in buckets_desc)


def isin_ignore_case(text: Column, values: Iterable[str]) -> Column:
    """Check whether the text equals one of the values, ignoring case."""
    return lower(text).isin(*(value.lower() for value in values))


def format_compact_count(
    count: Column, tiers: Iterable[tuple[int, int, int, str]]
) -> Column:
    """Format a count in compact notation, such as ``1.13K``.

    Tiers are ``(min_count, unit, decimals, suffix)``. The tier is chosen before rounding, and
    decimal arithmetic ensures exact half-up rounding.
    """
    decimal_count = count.cast("decimal(19, 0)")
    cases = (
        (
            count >= min_count,
            concat(F.round(decimal_count / unit, decimals).cast("string"), lit(suffix)),
        )
        for min_count, unit, decimals, suffix in sorted(tiers, reverse=True)
    )
    return first_match(cases, count.cast("string"))
