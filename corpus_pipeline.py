"""Training corpus pipeline: filter toxic text, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes the session, the output of the previous stage and the data directory. All but the last preserve
their input columns. Null and empty texts pass through; see each operator's docstring for how it handles other edge
cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm import (
    decontamination,
    jaccard_join,
    secret_scan,
    tokenization,
    toxicity,
)
from mostrador.llm.batches import configure_arrow_batch_size
from mostrador.llm.columns import text_or_empty
from mostrador.llm.queries import TOXICITY_THRESHOLD, read_table, train_toxicity_model
from mostrador.operators.sizing import repartition_small_input
from mostrador.storage.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    configure_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    configure_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs, width=5, percent=80)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    hits = decontamination.find_benchmark_hits(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, hits)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Documents without secrets are unchanged."""
    configure_arrow_batch_size(spark)
    row = F.col("row")
    redacted_text = F.col("redacted_text")
    scanned_df = secret_scan.scan_secrets(
        docs.select(F.struct("*").alias("row"), "text")
    )
    redacted_row = row.withField("text", redacted_text)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    return scanned_df.select(
        F.when(F.size("secret_spans") > 0, redacted_row).otherwise(row).alias("row")
    ).select("row.*")


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as EOS-terminated SentencePiece ``ids`` and flag whether the round trip is lossless."""
    configure_arrow_batch_size(spark)
    encoded_df = tokenization.round_trip(docs, tokenization.load_vocabulary())
    is_lossless = F.col("decoded_text") == text_or_empty()
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("secret_scan", without_secrets),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_small_input(docs), sf_dir))
    return docs
