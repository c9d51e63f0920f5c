"""Test exchange clustering against its objective, and document scores against a reference model with the same classes."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mostrador.llm.class_language_model import (
    DISCOUNT,
    UNSEEN_TO_SEEN_RATIO,
    score_documents,
)
from mostrador.llm.queries import language_model_scores
from mostrador.llm.word_classes import (
    cluster_words,
    compute_suffix_ids,
    run_exchange_clustering,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    documents,
    lower_words,
    generate_text,
    read_texts,
    with_edge_cases,
)
from tests.support import settings, to_sorted_tuples

END_TOKEN = None
PARTS_OF_SPEECH = [
    "the a this every".split(),
    "cat dog bird horse king ring".split(),
    "sees likes follows hears bring".split(),
]


def generate_sentences(count):
    rng = random.Random(0)
    return [
        " ".join(rng.choice(PARTS_OF_SPEECH[part]) for part in (0, 1, 2, 0, 1))
        for _ in range(count)
    ]


def reference_base_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), END_TOKEN]
    )
    total = counts.total()
    for tokens in ([*lower_words(text), END_TOKEN] for text in texts):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(score)


def extract_base_scores(rows):
    return [
        (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"])
        for row in rows
    ]


def reference_scores(train_texts, texts, get_class, boundary_class):
    counts = Counter(word for text in train_texts for word in lower_words(text))
    bigrams = Counter(
        pair
        for text in train_texts
        for pair in pairwise(
            [boundary_class, *map(get_class, lower_words(text)), boundary_class]
        )
    )
    totals = Counter(first for first, _ in bigrams.elements())
    successors = Counter(first for first, _ in bigrams)
    class_sizes = Counter(map(get_class, counts))
    n_tokens = totals.total()

    def transition_prob(first, second):
        backoff = (
            (successors[first] + 1)
            * (totals[second] + 1)
            / (n_tokens + boundary_class + 1)
        )
        return (bigrams[first, second] + backoff) / (
            totals[first] + successors[first] + 1
        )

    def emission_prob(word):
        n_seen = class_sizes[get_class(word)]
        mass = (
            counts[word] - DISCOUNT
            if word in counts
            else (DISCOUNT * n_seen + 1) / (UNSEEN_TO_SEEN_RATIO * (n_seen + 1))
        )
        return mass / (totals[get_class(word)] + 1)

    assert sum(
        transition_prob(0, second) for second in range(boundary_class + 1)
    ) == pytest.approx(1)
    for words in map(lower_words, texts):
        transitions = [
            transition_prob(*pair)
            for pair in pairwise(
                [boundary_class, *map(get_class, words), boundary_class]
            )
        ]
        yield sum(map(math.log10, [*transitions, *map(emission_prob, words)]))


def test_exchange_clustering_reaches_local_optimum():
    rng = np.random.default_rng(0)
    sequence = np.concatenate([[20], rng.integers(0, 21, 600), [20]])
    bigrams = np.bincount(sequence[:-1] * 21 + sequence[1:], minlength=21 * 21).reshape(
        21, 21
    )

    def log_likelihood(classes):
        class_bigrams = np.eye(5)[classes].T @ bigrams @ np.eye(5)[classes]
        return sum(
            weight * np.sum(n * np.log(np.maximum(n, 1)))
            for weight, n in ((1, class_bigrams), (-2, class_bigrams.sum(axis=1)))
        )

    classes, class_bigrams = run_exchange_clustering(bigrams, 4)

    assert np.array_equal(
        class_bigrams, np.eye(5)[classes].T @ bigrams @ np.eye(5)[classes]
    )
    reassignments = [
        np.where(np.arange(21) == symbol, target, classes)
        for symbol in range(20)
        for target in range(4)
    ]
    assert max(map(log_likelihood, reassignments)) == pytest.approx(
        log_likelihood(classes)
    )


def test_clustering_recovers_parts_of_speech_despite_shared_suffix(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        vocabulary = to_sorted_tuples(
            cluster_words(
                documents(spark, generate_sentences(150)).repartition(5), n_classes=3
            ).vocabulary
        )

    clusters = [
        sorted(word for word, _, word_class in vocabulary if word_class == class_id)
        for class_id in range(3)
    ]
    assert sorted(clusters) == sorted(map(sorted, PARTS_OF_SPEECH))
    assert {word: count for word, count, _ in vocabulary} == Counter(
        " ".join(generate_sentences(150)).split()
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 5, 100_000])
def test_scores_match_reference_model(spark, as_if_large, max_broadcast_words):
    texts = [
        *generate_sentences(150),
        *EDGE_CASE_TEXTS,
        generate_text(3, 500),
        "THE cat bring strangers",
        None,
    ]
    docs = documents(spark, texts)
    train_texts = texts[:-3]
    classes = cluster_words(documents(spark, train_texts), n_classes=6)
    words = sorted({word for text in texts for word in lower_words(text)})
    word_to_class = dict(
        zip(words, classes.ending_classes[compute_suffix_ids(pa.array(words))].tolist())
    )
    word_to_class.update(to_sorted_tuples(classes.vocabulary, "word", "word_class"))

    rows = collect_sorted_by_id(
        score_documents(
            docs.repartition(3),
            F.col("doc_id") < len(train_texts),
            6,
            max_broadcast_words,
        )
    )

    assert extract_base_scores(rows) == list(reference_base_scores(train_texts, texts))
    assert [row["score"] for row in rows] == pytest.approx(
        list(reference_scores(train_texts, texts, word_to_class.get, 6))
    )


def test_scrambled_and_unknown_words_have_high_perplexity(spark):
    texts = [
        "a dog sees the bird",
        "dog a the bird sees",
        "a hotdog foresees the lovebird",
        *generate_sentences(200),
    ]

    scored = score_documents(documents(spark, texts), F.col("doc_id") > 2, n_classes=3)

    fluent, scrambled, unknown, *_ = column(scored, "perplexity")
    assert fluent < 6 and scrambled > 100 and unknown > 30


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, larger_dir):
    texts = read_texts(larger_dir)
    rows = collect_sorted_by_id(language_model_scores(spark, larger_dir))

    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in range(len(texts))
    ]
    train_texts = [text for text, row in zip(texts, rows) if not row["held_out"]]
    assert extract_base_scores(rows) == list(reference_base_scores(train_texts, texts))
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


def test_scoring_counts_duplicate_rows_and_handles_empty_training_set(spark):
    docs = with_edge_cases(documents(spark, ["a b", None]))

    for is_training, train_texts in (
        (F.col("doc_id") == 0, ["a b"] * 2),
        (F.lit(False), []),
    ):
        rows = collect_sorted_by_id(score_documents(docs, is_training))
        assert extract_base_scores(rows) == list(
            reference_base_scores(train_texts, ["a b", "a b", None, "a b"])
        )
        assert all(-20 < row["score"] < 0 for row in rows)
