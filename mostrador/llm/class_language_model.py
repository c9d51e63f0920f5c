"""Text scoring with a class-based bigram model (Brown et al., "Class-Based n-gram Models of Natural Language", 1992).

``P(word | previous word) = P(class | previous class) * P(word | class)``. Transitions use Witten-Bell interpolation
with the class frequencies. Emissions use absolute discounting, and each class spreads the discounted mass over its
unseen words, assumed to be twice as many as its seen words. An unknown word is thus less likely than any known word.

The vocabulary covers all training texts and is never collected to a single node. Its most frequent words are
broadcast, so only a small fraction of the tokens goes through the join that looks up the remaining words.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    offsets_to_parent_indices,
    apply_text_udf,
    split_words,
)
from mostrador.llm.columns import alias_columns, expand_struct
from mostrador.llm.word_classes import (
    MAX_CLASSES,
    WordClasses,
    add_boundary_symbols,
    cluster_words,
    count_bigrams,
    compute_suffix_ids,
)
from mostrador.operators.skew import lookup_join
from mostrador.storage.scratch import materialize

DISCOUNT = 0.4
UNSEEN_TO_SEEN_RATIO = 2
UNIGRAM_PSEUDOCOUNT = 0.5

_SHORT_WORD_BYTES = 64
_SUM_FIELDS = ("n_known", "log_counts", "log_discounted")
_RARE_WORD_TYPE = pa.struct({"word": pa.string(), "slot": pa.int64()})
_TAGGED_TEXT_TYPE = pa.struct(
    {
        "classes": pa.binary(),
        "rare": pa.list_(_RARE_WORD_TYPE),
        **dict.fromkeys(_SUM_FIELDS, pa.float64()),
    }
)
# A slot encodes a word's position in its text and its class as position * _SLOT_STRIDE + class.
_SLOT_STRIDE = MAX_CLASSES + 1


def score_documents(
    docs: DataFrame,
    is_training: Column,
    n_classes: int = 64,
    max_broadcast_words: int = 200_000,
) -> DataFrame:
    """Train the model on the rows where ``is_training`` is true, then score all rows.

    Tokens are the ASCII-lowercased words plus an end token; a null or empty text has only the end token. Returns one
    row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (log10 probability), ``perplexity``, and ``base_score`` (log10 probability under a
    smoothed unigram baseline). Duplicate rows are each counted, and other columns are ignored. If there are no training
    rows, every token is unknown. ``max_broadcast_words`` affects the query plan but not the result.
    """
    texts = docs.select(
        "doc_id", (~is_training.eqNullSafe(True)).alias("held_out"), "text"
    )
    classes = cluster_words(texts.filter("NOT held_out"), n_classes)
    tagged_df = materialize(_tag_word_classes(texts, classes, max_broadcast_words))
    training_df = tagged_df.filter("NOT held_out").select("classes", "moved")
    bigram_counts = count_bigrams(
        training_df,
        lambda batch: [_build_class_sequences(*batch.columns)],
        n_classes + 1,
    )
    class_sizes = np.zeros(n_classes + 1)
    for word_class, size in classes.vocabulary.groupBy("word_class").count().collect():
        class_sizes[word_class] = size

    n_texts = int(bigram_counts[-1].sum())
    train_tokens = int(bigram_counts.sum())
    vocab_size = int(class_sizes.sum()) + (n_texts > 0)
    n_words = F.octet_length("classes").cast("long")
    n_known = F.col("n_known").cast("long")
    base_score = (
        F.col("log_counts")
        + (n_words - n_known) * math.log10(UNIGRAM_PSEUDOCOUNT)
        + math.log10(n_texts + UNIGRAM_PSEUDOCOUNT)
        - (n_words + 1)
        * math.log10(train_tokens + UNIGRAM_PSEUDOCOUNT * (vocab_size + 1))
    )
    log_unseen = F.lit(
        np.log10(
            (DISCOUNT * class_sizes + 1) / (UNSEEN_TO_SEEN_RATIO * (class_sizes + 1))
        ).tolist()
    )
    unknown_score = F.aggregate(
        "unknown", F.lit(0.0), lambda acc, word_class: acc + log_unseen[word_class]
    )
    transition_scores = _compute_transition_scores(bigram_counts)

    def sum_transition_scores(
        word_classes: pa.Array, class_overrides: pa.Array
    ) -> pa.Array:
        offsets, sequences = _build_class_sequences(word_classes, class_overrides)
        padded = add_boundary_symbols(offsets, sequences, n_classes)
        return pa.array(
            np.add.reduceat(
                transition_scores[padded[:-1], padded[1:]],
                offsets[:-1] + np.arange(len(word_classes)),
            )
        )

    score = (
        F.arrow_udf(sum_transition_scores, "double")("classes", "moved")
        + F.col("log_discounted")
        + unknown_score
    )
    columns = {
        "n_tokens": n_words + 1,
        "n_known": n_known + int(n_texts > 0),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": base_score,
        "score": score,
    }
    scored_df = tagged_df.select("doc_id", "held_out", *alias_columns(columns))
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _compute_transition_scores(bigram_counts: np.ndarray) -> np.ndarray:
    """Return log10(transition probability / emission denominator of the target class) for each pair of classes."""
    totals = bigram_counts.sum(axis=1)
    frequencies = (totals + 1) / (totals.sum() + len(totals))
    n_successors = np.count_nonzero(bigram_counts, axis=1)[:, None] + 1
    transitions = (bigram_counts + n_successors * frequencies) / (
        totals[:, None] + n_successors
    )
    return np.log10(transitions / np.append(totals[:-1] + 1, 1))


def _tag_word_classes(
    texts: DataFrame, classes: WordClasses, max_broadcast_words: int
) -> DataFrame:
    """Return each text's word ``classes``, sums over its known words, and the classes of its ``unknown`` words.

    Non-broadcast words get their suffix's class, with an override slot in ``moved`` if exchange clustering changed it.
    """
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(classes.vocabulary, max_broadcast_words)
    )
    tags = apply_text_udf(
        partial(
            _tag_frequent_words,
            frequent=frequent_broadcast,
            ending_classes=classes.ending_classes,
        ),
        _TAGGED_TEXT_TYPE,
    )
    # Materialize the generated row ids before using them, so that task retries cannot make them inconsistent.
    tagged_df = materialize(
        expand_struct(texts, tags)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )

    count = F.col("count")
    learned_class = F.col("word_class")
    suffix_class = F.col("slot") % _SLOT_STRIDE
    # Detect and salt hot keys per token, since a few long texts may contain all occurrences of a word.
    rare_df = lookup_join(
        tagged_df.select("row", F.inline("rare")),
        classes.vocabulary,
        ["word"],
        ["row", "slot"],
    )
    rare_stats_df = rare_df.groupBy("row").agg(
        F.count(count).alias("rare_n_known"),
        F.sum(F.log10(count + UNIGRAM_PSEUDOCOUNT)).alias("rare_log_counts"),
        F.sum(F.log10(count - DISCOUNT)).alias("rare_log_discounted"),
        F.collect_list(
            F.when(
                learned_class != suffix_class,
                F.col("slot") - suffix_class + learned_class,
            )
        ).alias("moved"),
        F.collect_list(F.when(count.isNull(), suffix_class.cast("int"))).alias(
            "unknown"
        ),
    )
    sums = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in _SUM_FIELDS
    }
    joined_df = (
        tagged_df.drop("rare")
        .join(rare_stats_df, "row", "left")
        .withColumn("unknown", F.coalesce("unknown", F.array()))
    )
    return joined_df.select(
        "doc_id", "held_out", "classes", "moved", "unknown", *alias_columns(sums)
    )


def _collect_frequent_words(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, taking whole frequency bins to avoid sorting words."""
    short_words_df = vocabulary_df.filter(F.octet_length("word") <= _SHORT_WORD_BYTES)
    frequency_bin = F.floor(8 * F.log2("count"))
    bin_sizes = sorted(
        short_words_df.groupBy(frequency_bin).count().collect(), reverse=True
    )
    selected_bins = [
        bin_id
        for (bin_id, _), running_total in zip(
            bin_sizes, accumulate(size for _, size in bin_sizes)
        )
        if running_total <= limit
    ]
    return (
        short_words_df.filter(frequency_bin.isin(selected_bins))
        .toArrow()
        .combine_chunks()
    )


def _tag_frequent_words(
    texts: pa.Array, frequent: Broadcast, ending_classes: np.ndarray
) -> pa.Array:
    words = split_words(texts)
    lookup_table = frequent.value
    entries = lookup_table.drop_columns("word").take(
        pc.index_in(words.distinct, lookup_table["word"])
    )
    counts, learned_classes = (
        entries[name].fill_null(0).to_numpy() for name in ("count", "word_class")
    )
    is_known = counts > 0
    suffix_classes = ending_classes[compute_suffix_ids(words.distinct)]
    word_classes = np.where(is_known, learned_classes, suffix_classes).astype(np.uint8)[
        words.codes
    ]
    text_indices = offsets_to_parent_indices(words.offsets)
    word_stats = (
        is_known,
        np.log10(counts + UNIGRAM_PSEUDOCOUNT),
        np.log10(np.maximum(counts, 1) - DISCOUNT),
    )
    sums = [
        np.bincount(text_indices, (is_known * stat)[words.codes], len(texts)).astype(
            float
        )
        for stat in word_stats
    ]

    rare_indices = np.flatnonzero(~is_known[words.codes])
    slots = (
        rare_indices - words.offsets[text_indices[rare_indices]]
    ) * _SLOT_STRIDE + word_classes[rare_indices]
    rare_words = pa.StructArray.from_arrays(
        [words.distinct.take(words.codes[rare_indices]), slots], type=_RARE_WORD_TYPE
    )
    columns = [
        to_binary_array(words.offsets, word_classes),
        to_list_array(np.searchsorted(rare_indices, words.offsets), rare_words),
        *sums,
    ]
    return pa.StructArray.from_arrays(columns, type=_TAGGED_TEXT_TYPE)


def _build_class_sequences(
    word_classes: pa.Array, class_overrides: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = from_binary_array(word_classes)
    sequences, (slot_offsets, slots) = np.frombuffer(
        data, np.uint8
    ).copy(), from_list_array(class_overrides)
    sequences[
        offsets[offsets_to_parent_indices(slot_offsets)] + slots // _SLOT_STRIDE
    ] = (slots % _SLOT_STRIDE)
    return offsets, sequences
