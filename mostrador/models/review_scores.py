"""Review score estimation from the full text, using naive Bayes over unigrams and bigrams.

Terms are hashed and training only aggregates counts, so it takes one pass and needs no vocabulary size limit.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.parsing import parse_iso_date
from mostrador.operators.sizing import repartition_small_input
from mostrador.sources.tables import read_source

LOWEST_SCORE, HIGHEST_SCORE = 1, 5

_TERM_BUCKETS = 1 << 18
# Smoothing also applies to empty hash buckets, so the default of 1 would outweigh the term counts of a rare score.
_SMOOTHING = 0.01


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add ``terms``: word and symbol tokens from the title and comment, plus bigrams to capture negation."""

    def tokenize(name: str) -> Column:
        return F.regexp_extract_all(
            F.lower(F.coalesce(name, F.lit(""))), F.lit(r"[\p{L}\p{N}]+|\p{So}"), 0
        )

    tokens_df = reviews.withColumn(
        "words", F.concat(tokenize("titulo"), F.lit(["|"]), tokenize("comentario"))
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokens_df)
    return bigrams_df.select(
        *reviews.columns, F.concat("words", "pairs").alias("terms")
    )


def estimate_scores(train_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``puntuacion_estimada``: the expected score, or the scale midpoint if there is no labelled training data."""
    scores = sorted(train_df.agg(F.collect_set("puntuacion")).first()[0])
    if not scores:
        return reviews.withColumn(
            "puntuacion_estimada", F.lit((LOWEST_SCORE + HIGHEST_SCORE) / 2)
        )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", binary=True, numFeatures=_TERM_BUCKETS
    )
    classifier = NaiveBayes(labelCol="puntuacion", smoothing=_SMOOTHING)
    model = Pipeline(stages=[hashing_tf, classifier]).fit(with_terms(train_df))
    scored_df = model.transform(with_terms(reviews)).withColumn(
        "chances", vector_to_array(F.col("probability"))
    )
    expected_score = sum(F.col("chances")[i] * score for i, score in enumerate(scores))
    clamped_score = F.least(
        F.greatest(expected_score, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    )
    return scored_df.select(
        *reviews.columns, clamped_score.alias("puntuacion_estimada")
    )


def review_score_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Estimate review scores from their text, training on valid reviews before ``cutoff``.

    Returns one row per review outside the training set. Estimates can be used to impute missing scores, and a large
    difference from the given score suggests a data entry error.
    """
    reviews = repartition_small_input(read_source(spark, data_dir, "resenas"))
    is_training = F.col("puntuacion").between(LOWEST_SCORE, HIGHEST_SCORE) & (
        parse_iso_date(F.col("fecha")) < cutoff
    )
    scored_df = estimate_scores(
        reviews.filter(is_training), reviews.filter(~is_training.eqNullSafe(True))
    )
    return scored_df.select(
        "resena_id", "juego_id", "puntuacion", "puntuacion_estimada"
    )
