"""Per-category toxicity scoring with a classifier chain over hashed word and stem features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    split,
)

from blotter.llm.arrays import slice_by_size
from blotter.llm.classifier_chain import ClassifierChain
from blotter.llm.sparse import (
    BLOCK_BYTES,
    SparseRows,
    collect_examples,
    sample_labelled_docs,
)
from blotter.llm.words import NOT_ALPHANUMERIC, Words, estimate_text_bytes

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

# Keywords used to derive category labels when annotations are only toxic or non-toxic.
SEED_WORDS = {
    "insult": (
        "idiot",
        "stupid",
        "moron",
        "fool",
        "dumb",
        "loser",
        "clown",
        "imbecile",
    ),
    "contempt": (
        "scum",
        "trash",
        "filth",
        "vermin",
        "worthless",
        "disgusting",
        "pathetic",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "strangle", "hurt"),
}

_BITS, _STEM_BYTES = 22, 6


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted classifier chain and its category names, in chain order."""

    chain: ClassifierChain
    categories: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        seed_words: Mapping[str, Sequence[str]] | None = None,
        max_examples: int = MAX_EXAMPLES,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ToxicityClassifier:
        """Train on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

        ``categories`` are binary columns of ``labels``, in chain order. ``seed_words`` prepends
        weakly labelled categories: an example is positive for one if it is positive for the last
        of ``categories`` and contains one of its seed words. Seed words are used only to label
        training examples, never for scoring.

        Null ids and labels are skipped, and duplicate ids count once with their maximum labels. A
        category without examples gets a constant probability below 0.5.
        """
        seed_words = seed_words or {}
        label_columns = [f"label_{i}" for i in range(len(seed_words) + len(categories))]
        annotations_df = labels.select(id_column, *categories).toDF(
            "id", *label_columns[len(seed_words) :]
        )
        texts_df = docs.select(id_column, text_column).toDF("id", "text")
        words = split(lower(coalesce("text", lit(""))), r"\P{L}+")
        sample_df = sample_labelled_docs(texts_df, annotations_df, max_examples)
        for name, seeds in zip(label_columns, seed_words.values()):
            has_seed = arrays_overlap(words, lit(list(seeds)))
            sample_df = sample_df.withColumn(
                name, col(label_columns[-1]).cast("boolean") & has_seed
            )
        chain = ClassifierChain.fit(
            *collect_examples(sample_df, _extract_features, label_columns), 1 << _BITS
        )
        return cls(chain, (*seed_words, *categories))

    def probabilities(self, text: Column) -> Column:
        """Return a struct of category probabilities for the full text, treating null as empty."""
        chain, categories = self.chain, self.categories

        def predict(texts: pa.Array) -> pa.Array:
            rows = pa.table({"text": texts})
            scores = np.zeros((len(texts), len(categories)))
            for block in slice_by_size(estimate_text_bytes(texts), BLOCK_BYTES):
                scores[block] = chain.predict(_extract_features(rows[block]))
            return pa.StructArray.from_arrays(list(scores.T), categories)

        fields = ", ".join(f"`{name}` double" for name in categories)
        return arrow_udf(predict, f"struct<{fields}>")(text)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``toxicity`` struct on every row. Identical texts get equal scores."""
        return docs.withColumn("toxicity", self.probabilities(col(text_column)))


def _extract_features(rows: pa.Table) -> SparseRows:
    words = Words(rows["text"], NOT_ALPHANUMERIC)
    hashes = np.column_stack((words.hashes(), words.stem_hashes(_STEM_BYTES))).ravel()
    return SparseRows.counting(hashes, 2 * words.counts, _BITS)
