"""Finding and masking personal data, also where it is disguised."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from blotter.llm.deobfuscation import Deobfuscated
from blotter.llm.identifiers import DETECTORS

KINDS = tuple(DETECTORS)

_SPANS = "array<struct<kind string, start int, end int, disguised boolean>>"
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


def personal_spans(text: Column) -> Column:
    """The identifiers in a text, as spans of its code points with the end exclusive.

    The text is searched as it stands, and again after undoing escapes, homoglyphs, spaced letters,
    at/dot disguises and spelled digits. What only the second search finds is mapped back to the
    source's characters and marked ``disguised``. Spans are sorted by kind, as in ``KINDS``, and
    then by start. They may overlap. A null or empty text has none, and a long one is searched to
    its end.
    """

    def find_all(texts: pa.Array) -> pa.Array:
        return pa.array([_find(text.as_py() or "") for text in texts], pa.list_(_SPAN))

    return arrow_udf(find_all, _SPANS)(text)


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans``, or replace a column of that name. Every row stays, nulls and repeats too."""
    return docs.withColumn("spans", personal_spans(col(text_column)))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each identifier by a tag such as ``<EMAIL>``, leaving all other characters alone.

    Overlapping spans become one tag, that of the first. A null text stays null.
    """

    def mask_all(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _mask(text) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(text_column, arrow_udf(mask_all, "string")(text_column))


def _find(text: str) -> list[tuple[str, int, int, bool]]:
    plain, spans = Deobfuscated(text), []
    for kind, detect in DETECTORS.items():
        written = set(detect(text))
        revealed = (
            {plain.source_span(*span) for span in detect(plain.text)}
            if plain.steps
            else ()
        )
        spans += [
            (kind, *span, span not in written)
            for span in sorted(written.union(revealed))
        ]
    return spans


def _mask(text: str) -> str:
    pieces, read = [], 0
    for kind, start, end, _ in sorted(_find(text), key=lambda span: span[1]):
        if start >= read:
            pieces += (text[read:start], f"<{kind.upper()}>")
        read = max(read, end)
    return "".join((*pieces, text[read:]))
