"""Queries that run each corpus operator with production settings over a full table in a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables. Each query returns one
row per document or page, with digests in place of text and arrays so that runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm import (
    decontamination,
    line_frequency,
    sanitization,
    secret_scan,
    tokenization,
    url_filter,
)
from mostrador.llm.class_language_model import score_documents
from mostrador.llm.factorization import FactorizationMachine
from mostrador.llm.jaccard_join import count_links
from mostrador.llm.license_scan import fit_license_model, scan_licenses
from mostrador.llm.personal_data import PII_PATTERNS
from mostrador.llm.toxicity import fit_toxicity, score_toxicity
from mostrador.llm.url_filter import ALLOW, BLOCK, UrlRule
from mostrador.operators.sizing import repartition_small_input

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int, key: str = "doc_id") -> Column:
    """Return whether a row is in the holdout fold (one of ``n_folds``), used for evaluation and never for training."""
    return (F.crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> FactorizationMachine:
    """Train a toxicity model on ``docs`` using the ``labels`` table, holding out one third of the labels."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out(3))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept unless it is too short, repetitive, or depleted by removing its host's boilerplate."""
    docs = _read_documents(spark, data_dir)
    cleaned = line_frequency.remove_frequent_lines(
        docs, line_frequency.find_frequent_lines(docs)
    )
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return line_frequency.add_quality_metrics(cleaned).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        *("n_removed_lines", "depleted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. The tree model is trained on labels from the term blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.label_by_terms(pages))
    classified = url_filter.classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the known patterns, plus all spans."""
    scanned = secret_scan.scan_secrets(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", *_span_summary(F.col("secret_spans"), secret_scan.SECRET_PATTERNS)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII and terms that disclose it, returning counts, a digest and all spans."""
    docs = _read_documents(spark, data_dir)
    sanitized = sanitization.sanitize(docs, sanitization.measure_disclosure(docs))
    return sanitized.select(
        "doc_id", *_span_summary(F.col("private_spans"), PII_PATTERNS)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    return tokenization.round_trip(
        _read_documents(spark, data_dir), tokenization.load_vocabulary()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = _read_documents(spark, data_dir)
    hits = decontamination.find_benchmark_hits(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.mark_contamination(docs, hits).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard similarity >= 0.85 on 4-word shingles)."""
    return count_links(_read_documents(spark, data_dir), width=4, percent=85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select("doc_id", is_held_out(3).alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a class-based model trained on 80% of the corpus."""
    return score_documents(
        _read_documents(spark, data_dir), is_training=~is_held_out(5)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family (or ``unknown``) and the license notices detected in it."""
    docs = _read_documents(spark, data_dir)
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id", "license", "licenses", "notices"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _digest(values: Column, separator: str) -> Column:
    return F.sha2(F.array_join(values, separator), 256)


def _span_summary(spans: Column, kinds: Iterable[str]) -> list[Column]:
    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(selected_spans: Column) -> Column:
        return F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    digest = _digest(format_spans(filter_by_kind(*kinds)), ",").alias("base_sha256")
    return [*counts, digest, F.array_join(format_spans(spans), ",").alias("spans")]
