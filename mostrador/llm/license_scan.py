"""License scanning: classify each paragraph by license family, then confirm the prediction against a template.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. It is trained with
Spark ML and its weights are embedded as literals in one expression, so a scan is a single pass of built-in Spark
functions with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.columns import (
    alias_columns,
    bind_once,
    nested_literal,
    matches,
    sample_by_hash,
    text_or_empty,
    expand_struct,
)
from mostrador.llm.license_notices import (
    LICENSE_FAMILIES,
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    LicenseFamily,
)
from mostrador.storage.scratch import materialize

UNKNOWN = "unknown"
# Split on a newline only after the end of a sentence or before a blank line, so wrapped text stays in one paragraph.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*\n))\s*"

# Too common to be useful as unigram features, but still used in bigrams.
_STOP_WORDS = frozenset(
    "a an and are as at be by for in is it no of on or that the this to with".split()
)
_AUGMENTED_COPIES = 8
_HOLDOUT_FOLDS = 5
_LABEL_SMOOTHING = 0.002
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]
_UNKNOWN_SHIFTS = [step / 4 for step in range(-12, 13)]


@dataclass(frozen=True)
class LicenseModel:
    """Logit intercepts and weights in ``classes`` order (unknown first), plus each family's template n-grams."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_background: int = 2000,
) -> LicenseModel:
    """Train the classifier on notices for ``families``, with hard negatives and corpus text as the unknown class.

    Samples the ``max_background`` corpus paragraphs with the smallest hashes, then drops any that resemble a
    template. The corpus may be empty. A fifth of all examples is held out to calibrate the probabilities, by choosing
    the temperature and unknown-class logit shift that minimize log loss.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *families]
    ngrams = F.col("grams")
    templates: dict[str, list[list[str]]] = {}
    for label, _, template in _build_ngram_df(
        spark, _build_reference_texts(families)
    ).collect():
        templates.setdefault(classes[label], []).append(template)

    paragraphs = docs.select(
        "doc_id",
        F.posexplode(F.split(text_or_empty(), PARAGRAPH_BREAK)).alias("place", "text"),
    )
    sampled = sample_by_hash(
        paragraphs, F.xxhash64(*paragraphs.columns), max_background
    )
    background = materialize(
        sampled.select(
            F.lit(0).alias("label"),
            "text",
            _distinct_ngrams(F.col("text")).alias("grams"),
        )
    )
    all_templates = nested_literal(sum(templates.values(), []), "array<array<string>>")
    notices = materialize(_build_ngram_df(spark, _generate_notices(families)))
    examples = materialize(
        notices.union(
            background.filter(_max_containment(ngrams, all_templates) < 0.6)
        ).distinct()
    )

    vocabulary = sorted(
        {term for (term,) in notices.select(F.explode(ngrams)).distinct().collect()}
        - _STOP_WORDS
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_FOLDS)) == 0
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50
    )
    lr_model = estimator.fit(
        vectorizer.transform(
            examples.filter(~is_held_out).coalesce(1).sortWithinPartitions("text")
        )
    )
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    model = LicenseModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, templates
    )
    return _calibrate_model(model, examples.filter(is_held_out))


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_resemblance: float = 0.7
) -> DataFrame:
    """Add the ``notices``, ``licenses`` and ``license`` columns.

    ``notices`` has one entry per paragraph classified as a license family: the zero-based paragraph index, the family,
    its probability, the highest n-gram containment of any of the family's templates, and whether that score reaches
    ``min_resemblance`` and so confirms the prediction. ``licenses`` lists the confirmed families sorted by name.
    ``license`` is the most probable of them, with ties going to the name that sorts last. It is ``unknown`` if none
    is confirmed, including for null or empty text.
    """
    templates = nested_literal(model.templates, "map<string,array<array<string>>>")

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def build_notice(logits: Column) -> Column:
            max_logit = F.array_max(logits)
            family = F.element_at(
                F.lit(model.classes), F.array_position(logits, max_logit).cast("int")
            )
            resemblance = bind_once(
                _distinct_ngrams(paragraph),
                lambda ngrams: _max_containment(ngrams, templates[family]),
            )
            fields = {
                "paragraph": index,
                "family": family,
                "probability": F.exp(max_logit - _log_sum_exp(logits)),
            }
            fields |= {
                "resemblance": resemblance,
                "confirmed": resemblance >= min_resemblance,
            }
            return F.when(max_logit > logits[0], F.struct(alias_columns(fields)))

        return bind_once(_log_odds(_extract_ngrams(paragraph), model), build_notice)

    def summarize_notices(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        best_match = F.array_max(
            F.transform(
                confirmed,
                lambda notice: F.struct(notice["probability"], notice["family"]),
            )
        )
        fields = {
            "notices": notices,
            "licenses": F.sort_array(F.array_distinct(confirmed["family"])),
        }
        return F.struct(
            *alias_columns(fields),
            F.coalesce(best_match["family"], F.lit(UNKNOWN)).alias("license"),
        )

    detected = F.filter(
        F.transform(F.split(text_or_empty(), PARAGRAPH_BREAK), classify_paragraph),
        lambda x: x.isNotNull(),
    )
    return expand_struct(docs, bind_once(detected, summarize_notices))


def _build_reference_texts(
    families: Mapping[str, LicenseFamily],
) -> list[tuple[int, str]]:
    return [
        (label, text)
        for label, family in enumerate(families.values(), 1)
        for text in (
            *_format_spdx_tags(family),
            *(f"under {name}" for name in family.names),
            *family.passages,
        )
    ]


def _format_spdx_tags(family: LicenseFamily) -> list[str]:
    return [
        f"SPDX-License-Identifier: {identifier}" for identifier in family.identifiers
    ]


def _generate_notices(families: Mapping[str, LicenseFamily]) -> list[tuple[int, str]]:
    """Generate labeled training examples.

    Each name is inserted into every notice template. Each passage appears both intact and with word dropout, to
    simulate inexact quotations.
    """

    def generate_variants(
        names: tuple[str, ...], passages: tuple[str, ...]
    ) -> list[str]:
        notices = [
            template.format(name) for name in names for template in NOTICE_TEMPLATES
        ]
        return notices + [
            _apply_word_dropout(passage, i)
            for passage in passages
            for i in range(_AUGMENTED_COPIES)
        ]

    texts = [generate_variants(OTHER_LICENSES, HARD_NEGATIVES)]
    texts += [
        generate_variants(family.names, (*_format_spdx_tags(family), *family.passages))
        for family in families.values()
    ]
    return [
        (label, text) for label, class_texts in enumerate(texts) for text in class_texts
    ]


def _apply_word_dropout(passage: str, copy_index: int) -> str:
    """Drop every eighth word of a long passage, except in copy 0. Trailing spaces keep short copies distinct."""
    words = passage.split()
    if copy_index and len(words) > _AUGMENTED_COPIES:
        del words[copy_index::_AUGMENTED_COPIES]
    return " ".join(words) + " " * copy_index


def _build_ngram_df(spark: SparkSession, texts: list[tuple[int, str]]) -> DataFrame:
    rows = nested_literal(
        [{"label": label, "text": text} for label, text in texts],
        "array<struct<label:int,text:string>>",
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(rows))
        .withColumn("grams", _distinct_ngrams(F.col("text")))
    )


def _extract_ngrams(text: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.transform(
                next_words,
                lambda next_word, i: F.concat(words[i], F.lit(" "), next_word),
            ),
        )

    return bind_once(
        matches(
            F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
            r"[\p{L}\p{N}]+",
        ),
        append_bigrams,
    )


def _distinct_ngrams(text: Column) -> Column:
    return F.array_distinct(_extract_ngrams(text))


def _log_odds(ngrams: Column, model: LicenseModel) -> Column:
    weights = nested_literal(model.weights, "map<string,array<double>>")
    known_ngrams = F.array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))
    )

    def add_weights(acc: Column, ngram: Column) -> Column:
        return F.zip_with(acc, weights[ngram], lambda total, weight: total + weight)

    return F.aggregate(
        known_ngrams, nested_literal(model.intercepts, "array<double>"), add_weights
    )


def _log_sum_exp(logits: Column) -> Column:
    def log_add_exp(acc: Column, x: Column) -> Column:
        return F.greatest(acc, x) + F.log1p(F.exp(-F.abs(acc - x)))

    return F.aggregate(logits, F.lit(float("-inf")), log_add_exp)


def _max_containment(ngrams: Column, templates: Column) -> Column:
    return F.array_max(
        F.transform(
            templates,
            lambda template: F.size(F.array_intersect(template, ngrams))
            / F.size(template),
        )
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Calibrate the model by grid search over the temperature and unknown-class shift.

    Label smoothing prevents a perfect fit from pushing all probabilities to 0 and 1.
    """
    temperature = F.col("temperature")
    shift = F.col("shift")
    logits = F.col("log_odds")
    adjusted_logits = F.transform(
        logits,
        lambda logit, i: logit / temperature + F.when(i == 0, shift).otherwise(0),
    )
    mean_logit = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + x) / F.size(
        logits
    )
    loss = (
        _log_sum_exp(logits)
        - (1 - _LABEL_SMOOTHING) * logits[F.col("label")]
        - _LABEL_SMOOTHING * mean_logit
    )
    best = (
        held_out.select("label", _log_odds(F.col("grams"), model).alias("log_odds"))
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
        .withColumn("log_odds", adjusted_logits)
        .groupBy(temperature, shift)
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", temperature, shift)
        .first()
    )
    if best is None:
        return model
    weights = {
        term: [weight / best.temperature for weight in row]
        for term, row in model.weights.items()
    }
    unknown_intercept, *family_intercepts = (
        intercept / best.temperature for intercept in model.intercepts
    )
    return replace(
        model,
        intercepts=[unknown_intercept + best.shift, *family_intercepts],
        weights=weights,
    )
