"""Text normalisation. "Space" always means U+0020; tabs and no-break spaces are preserved."""

from __future__ import annotations

import re
from collections.abc import Mapping
from string import printable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    isnull,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

from blotter.rules import WORD_SEPARATORS


def blank_to_null(text: Column) -> Column:
    """Convert empty or all-space text to null, leaving other values unchanged."""
    return when(trim(text) != "", text)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or all spaces."""
    return isnull(text) | (trim(text) == "")


def normalise_code(text: Column) -> Column:
    """Normalise a code for comparison by upper-casing it and trimming trailing spaces."""
    return upper(rtrim(text))


def collapse_spaces(text: Column) -> Column:
    """Trim the text and collapse consecutive spaces into one."""
    return regexp_replace(trim(text), "  +", " ")


def title_case(text: Column, separators: str = WORD_SEPARATORS) -> Column:
    """Convert text to title case, starting a new word after each separator.

    Spark's ``initcap`` only splits on spaces, so it cannot produce ``O'neil-Smith/Jr``.
    """
    words = split(lower(text), f"(?<=[{re.escape(separators)}])")
    return array_join(transform(words, _capitalise), "")


def collapsed_title_case(text: Column) -> Column:
    """Apply ``collapse_spaces`` followed by ``title_case``.

    ASCII text separated only by spaces uses the cheaper ``initcap``, which gives the same result.
    """
    plain_chars = " " + "".join(
        char for char in printable if char not in WORD_SEPARATORS
    )
    is_plain = text.rlike(rf"\A[{re.escape(plain_chars)}]*+\z")
    collapsed = collapse_spaces(text)
    return when(is_plain, initcap(collapsed)).otherwise(title_case(collapsed))


def _capitalise(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), substr(word, lit(2)))


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal, case-sensitive replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
