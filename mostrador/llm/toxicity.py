"""Toxicity scoring with a factorization machine over hashed word and stem features."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.batches import (
    ASCII_PUNCTUATION,
    to_list_array,
    from_list_array,
    hash_strings,
    offsets_to_parent_indices,
    apply_text_udf,
    sorted_distinct,
    split_words,
)
from mostrador.llm.columns import (
    alias_columns,
    row_join_keys,
    sample_by_hash,
    text_or_empty,
    expand_struct,
)
from mostrador.llm.factorization import FactorizationMachine, fit_factorization_machine
from mostrador.operators.selection import deduplicate_by_key, union_by_name
from mostrador.storage.scratch import materialize

_STEM_LENGTH = 5
_HASH_BITS = 31
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 10_000,
    max_bytes_per_class: int = 24 << 20,
    factors: int = 4,
    epochs: int = 3,
) -> FactorizationMachine:
    """Fit a toxicity model on the ``docs`` labelled 0 or 1 in ``labels`` ``(doc_id, toxic)``.

    The model is fitted on a sample, which also bounds its size. Documents in each class are sampled by hash until they
    reach ``max_rows_per_class`` or ``max_bytes_per_class``. Duplicate texts count once, and null labels and ids are
    ignored. With fewer than two classes, every text's score is the smoothed fraction of toxic labels.

    The limits downsample the majority class more, and scores reflect the class balance of the sample. This favours
    recall; if toxic texts are very rare in a large corpus, use a higher threshold.
    """
    join_keys = list(row_join_keys())
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    doc_sizes = docs.select(
        "doc_id",
        *alias_columns(row_join_keys()),
        F.octet_length(text_or_empty()).alias("size"),
    )
    labelled = materialize(doc_sizes.join(valid_labels.distinct(), "doc_id").distinct())
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(*join_keys)
    ) - F.col("size")
    class_dfs = (labelled.filter(F.col("label") == label) for label in (0, 1))
    candidates = union_by_name(
        sample_by_hash(class_df, F.xxhash64(*join_keys), max_rows_per_class)
        for class_df in class_dfs
    )
    deduplicated = deduplicate_by_key(
        candidates, ["label", "text_hash"], [F.col("id_hash")]
    ).withColumn("before", preceding_bytes)
    sample = deduplicated.filter(F.col("before") < max_bytes_per_class).select(
        *join_keys, "label"
    )

    texts = docs.select(*alias_columns(row_join_keys()), "text").join(
        F.broadcast(sample), join_keys
    )
    examples = texts.dropDuplicates([*join_keys, "label"]).withColumn(
        "text", apply_text_udf(_build_term_lists, pa.list_(pa.int32()))
    )
    table = examples.toArrow().sort_by(
        [(name, "ascending") for name in (*join_keys, "label")]
    )
    return fit_factorization_machine(
        *from_list_array(table["text"]), table["label"].to_numpy(), factors, epochs
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the whole text. A null or empty text gets the baseline (no features) score."""
    parameters = docs.sparkSession.sparkContext.broadcast(vars(model))
    return expand_struct(
        docs,
        F.struct(
            apply_text_udf(partial(_scores, parameters=parameters), pa.float64()).alias(
                "score"
            )
        ),
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row index and dictionary code, plus the word and stem hashes for each code."""
    words = split_words(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " "), ASCII_PUNCTUATION
    )
    lowercased = pc.utf8_lower(words.distinct)
    stems = pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH).dictionary_encode()
    term_hashes = np.stack(
        [
            hash_strings(lowercased),
            hash_strings(stems.dictionary)[stems.indices.to_numpy()],
        ]
    )
    return (
        offsets_to_parent_indices(words.offsets),
        words.codes,
        (term_hashes >> (64 - _HASH_BITS)).astype(np.int32),
    )


def _distinct_by_row(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, value) pairs, excluding negative values."""
    packed_pairs = sorted_distinct((row_indices << _HASH_BITS | values)[values >= 0])
    return packed_pairs >> _HASH_BITS, packed_pairs & (1 << _HASH_BITS) - 1


def _build_term_lists(texts: pa.Array) -> pa.Array:
    row_indices, codes, term_hashes = _hash_terms(texts)
    row_indices, terms = _distinct_by_row(row_indices, term_hashes[:, codes])
    return to_list_array(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), terms.astype(np.int32)
    )


def _scores(texts: pa.Array, parameters: Broadcast) -> pa.Array:
    model = FactorizationMachine(**parameters.value)
    row_indices, codes, term_hashes = _hash_terms(texts)
    row_indices, feature_indices = _distinct_by_row(
        row_indices, model.places(term_hashes)[:, codes]
    )
    return pa.array(
        model.probabilities(model.features(len(texts), row_indices, feature_indices))
    )
