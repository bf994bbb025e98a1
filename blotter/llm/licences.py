"""Detect licences by logistic regression on paragraph word n-grams, confirmed against templates.

Inference uses only built-in Spark functions. The model is a small weights table that is joined to
each paragraph's n-grams. It is trained with MLlib on a bounded set of examples.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    equal_null,
    exists,
    exp,
    explode,
    from_json,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from blotter.llm.frames import sample_by_hash
from blotter.llm.licence_texts import STOP_WORDS, HARD_NEGATIVES, TEMPLATES
from blotter.sources.constants import create_literal_df
from blotter.sources.scratch import materialize

UNKNOWN = "unknown"
MAX_BACKGROUND_SAMPLES = 1_000
MIN_CONTAINMENT = 0.7

# Data augmentation: variants per sentence, and the word dropout rate applied to half of them.
_VARIANTS, _DROPPED_SHARE = 24, 0.12
# Calibration grid: softmax temperatures and shifts of the unknown class's margin.
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_SHIFTS = (-2.0, -1.0, 0.0, 1.0, 2.0)
# A paragraph ends at a blank line or a newline that ends a sentence. Other newlines are line wraps.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


@dataclass(frozen=True)
class LicenceClassifier:
    """A fitted model. Its size is bounded by the template vocabulary, regardless of the corpus."""

    classes: tuple[str, ...]
    intercepts: tuple[float, ...]
    content_words: tuple[str, ...]
    weights: DataFrame
    templates: DataFrame
    temperature: float = 1.0
    unknown_shift: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        max_background: int = MAX_BACKGROUND_SAMPLES,
        *,
        text_column: str = "text",
    ) -> LicenceClassifier:
        """Train the licence families on augmented templates and the unknown class on negatives.

        The negative examples are the hard negatives plus one paragraph from each of at most
        ``max_background`` hash-sampled documents. An empty corpus leaves only the hard negatives.
        Some examples are held out to calibrate the probabilities.
        """
        spark = docs.sparkSession
        classes = (UNKNOWN, *templates)
        labelled_texts = [
            (family, text) for family, texts in templates.items() for text in texts
        ]
        labelled_texts += [(UNKNOWN, text) for text in HARD_NEGATIVES]
        sentences = create_literal_df(
            spark, labelled_texts, "family string, text string"
        )
        sentences = sentences.select("family", _tokenise(col("text")).alias("words"))
        notices = sentences.filter(col("family") != UNKNOWN)
        notices = materialize(
            notices.select("family", _extract_ngrams(col("words")).alias("template"))
        )
        template_ngrams = [row.template for row in notices.collect()]
        vocabulary = sorted(
            {ngram for template in template_ngrams for ngram in template}
        )

        examples = _build_examples(
            sentences,
            _sample_background(docs, text_column, template_ngrams, max_background),
        )
        label = array_position(lit(list(classes)), col("family")) - 1
        examples = materialize(examples.withColumn("label", label).coalesce(1))
        vectoriser = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features"
        )
        estimator = LogisticRegression(
            family="multinomial", maxIter=40, regParam=1e-4, standardization=False
        )
        lr_model = estimator.fit(
            vectoriser.transform(examples.filter(~col("held_out")))
        )

        weight_rows = zip(
            vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist()
        )
        weights = materialize(
            create_literal_df(spark, weight_rows, "gram string, weights array<double>")
        )
        content_words = tuple(ngram for ngram in vocabulary if " " not in ngram)
        intercepts = tuple(map(float, lr_model.interceptVector))
        model = cls(classes, intercepts, content_words, weights, notices)
        return model._calibrated(examples.filter("held_out"))

    def classify_paragraphs(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the paragraphs whose predicted class is a licence family.

        Each row has ``id``, ``paragraph`` (zero-based), ``family``, its ``probability``, the
        ``unknown`` probability and ``containment``: the highest fraction of n-grams matched in any
        of the family's templates. Texts are never truncated. Ties are broken in favour of the
        unknown class, then the earlier family.
        """
        exploded = posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "part")
        # Explode a single-element array so the optimiser does not tokenise each paragraph twice.
        paragraphs = (
            docs.select(id_column, text_column)
            .toDF("id", "text")
            .withColumn("text_hash", xxhash64("text"))
            .select("id", "text_hash", exploded)
            .withColumn("words", explode(array(_tokenise(col("part")))))
        )
        # Skip paragraphs with no vocabulary words: they have no features and count as unknown.
        candidates = paragraphs.filter(
            exists("words", lambda word: word.isin(*self.content_words))
        )
        keys = ["id", "text_hash", "paragraph"]
        scored = self._margins(
            candidates.withColumn("grams", _extract_ngrams(col("words"))), keys
        )
        max_family_margin = array_max(F.slice("margins", 2, len(self.classes)))
        licensed = scored.filter(
            max_family_margin > col("margins")[0] + self.unknown_shift
        )

        probabilities = self._probabilities(
            lit(self.temperature), lit(self.unknown_shift)
        )
        class_index = array_position("chances", array_max("chances")) - 1
        predictions = licensed.withColumn("chances", probabilities).select(
            *keys,
            "grams",
            get(lit(list(self.classes)), class_index.cast("int")).alias("family"),
            array_max("chances").alias("probability"),
            col("chances")[0].alias(UNKNOWN),
        )
        joined = predictions.join(
            broadcast(_group_templates_by_family(self.templates)), "family"
        )
        containment = array_max(transform("templates", _containment)).alias(
            "containment"
        )
        return joined.select(
            "id", "paragraph", "family", "probability", UNKNOWN, containment
        )

    def scan(
        self,
        docs: DataFrame,
        min_containment: float = MIN_CONTAINMENT,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the template-confirmed ``licences`` and the ``unconfirmed`` families for each id.

        ``licence`` and ``probability`` come from the most probable confirmed paragraph, with ties
        broken by family name. If there is none, as for null or empty text, they are 'unknown' and
        null. Rows with the same id, including null, form one document. Other columns are ignored.
        """
        predictions = self.classify_paragraphs(
            docs, id_column=id_column, text_column=text_column
        )
        all_ids = docs.select(col(id_column).alias("id"))
        is_confirmed = col("containment") >= min_containment
        sort_key = struct((-col("probability")).alias("doubt"), "family")
        grouped = predictions.unionByName(all_ids, allowMissingColumns=True).groupBy(
            "id"
        )
        return grouped.agg(
            F.min(when(is_confirmed, sort_key)).alias("best"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "licences"
            ),
            sort_array(collect_set("family")).alias("predicted"),
        ).select(
            col("id").alias(id_column),
            coalesce("best.family", lit(UNKNOWN)).alias("licence"),
            (-col("best.doubt")).alias("probability"),
            "licences",
            array_except("predicted", "licences").alias("unconfirmed"),
        )

    def _margins(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the in-vocabulary ``grams`` and the per-class linear scores for each key."""
        exploded = df.select(*keys, explode("grams").alias("gram"))
        grouped = exploded.join(broadcast(self.weights), "gram").groupBy(*keys)
        # Duplicate rows repeat every n-gram equally often, so they do not affect the mean weight.
        ngrams = collect_set("gram")
        margins = (
            F.round(avg(col("weights")[class_index]) * size(ngrams), 4) + intercept
            for class_index, intercept in enumerate(self.intercepts)
        )
        return grouped.agg(ngrams.alias("grams"), array(*margins).alias("margins"))

    def _probabilities(self, temperature: Column, unknown_shift: Column) -> Column:
        def exponentiate(margin: Column, class_index: Column) -> Column:
            shifted = when(class_index == 0, margin + unknown_shift).otherwise(margin)
            return exp((shifted - array_max("margins")) / temperature)

        def normalise(scores: Column) -> Column:
            total = aggregate(scores, lit(0.0), lambda acc, x: acc + x)
            return transform(scores, lambda x: x / total)

        return transform(array(transform("margins", exponentiate)), normalise)[0]

    def _calibrated(self, holdout: DataFrame) -> LicenceClassifier:
        """Return the model with the temperature and shift that minimise holdout log loss."""
        probabilities = self._probabilities(col("temperature"), col("unknown_shift"))
        loss = -log(get(probabilities, col("label").cast("int")) + 1e-12)
        best = (
            self._margins(holdout, ["example", "label"])
            .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
            .withColumn("unknown_shift", explode(lit(list(_SHIFTS))))
            .groupBy("temperature", "unknown_shift")
            .agg(F.round(avg(loss), 8).alias("loss"))
            .orderBy("loss", "temperature", "unknown_shift")
            .first()
        )
        if best is None:
            return self
        return replace(
            self, temperature=best.temperature, unknown_shift=best.unknown_shift
        )


def _tokenise(text: Column) -> Column:
    normalised = F.replace(lower(text), lit("licence"), lit("license"))
    return array_remove(split(normalised, r"[^\p{L}0-9]+"), "")


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words."""

    def is_content_word(word: Column) -> Column:
        return ~word.isin(STOP_WORDS)

    def make_bigram(left: Column, right: Column) -> Column:
        return when(
            is_content_word(left) | is_content_word(right),
            concat(left, lit(" "), right),
        )

    bigrams = zip_with(words, F.slice(words, 2, size(words)), make_bigram)
    return array_union(F.filter(words, is_content_word), array_compact(bigrams))


def _containment(template: Column) -> Column:
    return size(array_intersect(template, col("grams"))) / size(template)


def _group_templates_by_family(notices: DataFrame) -> DataFrame:
    return notices.groupBy("family").agg(collect_list("template").alias("templates"))


def _sample_background(
    docs: DataFrame, text_column: str, template_ngrams: list[list[str]], limit: int
) -> DataFrame:
    """Return ``words`` for up to ``limit`` sampled paragraphs, excluding any close to a template."""
    texts = docs.select(col(text_column).alias("text"))
    paragraphs = split("text", _PARAGRAPH_END)
    paragraph = get(paragraphs, pmod(F.hash("text"), size(paragraphs)))
    tokenised = (
        sample_by_hash(texts, "text", limit)
        .dropna()
        .select(_tokenise(paragraph).alias("words"))
    )
    sample = materialize(
        tokenised.distinct().withColumn("grams", _extract_ngrams(col("words")))
    )
    templates = from_json(lit(json.dumps(template_ngrams)), "array<array<string>>")
    matches_template = exists(templates, lambda template: _containment(template) >= 0.5)
    return sample.filter(~matches_template).select("words")


def _build_examples(sentences: DataFrame, background: DataFrame) -> DataFrame:
    """Combine augmented sentences and background paragraphs into labelled examples.

    The output columns are ``example``, ``family``, ``grams`` and ``held_out``.
    """

    def should_keep_word(_: Column, position: Column) -> Column:
        bucket = pmod(xxhash64("example", position), lit(1000))
        return (col("variant") % 2 == 0) | (bucket >= 1000 * _DROPPED_SHARE)

    variants = (
        sentences.withColumn("variant", explode(sequence(lit(1), lit(_VARIANTS))))
        .withColumn("example", xxhash64("words", "variant"))
        .select(
            "example",
            "family",
            F.filter("words", should_keep_word).alias("kept"),
            "words",
        )
    )
    negatives = background.select(xxhash64("words"), lit(UNKNOWN), "words", lit(None))
    # Identical examples go to the same split, and unmodified sentences are never held out.
    is_holdout = (xxhash64("kept") % 3 == 0) & ~equal_null("kept", "words")
    return variants.union(negatives).select(
        "example",
        "family",
        _extract_ngrams(col("kept")).alias("grams"),
        is_holdout.alias("held_out"),
    )
