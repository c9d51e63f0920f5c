"""Word class induction by exchange clustering (Martin, Liermann and Ney, 1998).

An exchange moves a word to the class that maximizes the class bigram likelihood of the corpus. There are two stages.
First, words are grouped by suffix, which gives a fixed-size bigram matrix that can be clustered to convergence. Then
each word is reassigned independently and in parallel, based on the classes of its neighbours across the corpus. Rare
and out-of-vocabulary words fall back to the class of their suffix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mostrador.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    from_list_array,
    hash_strings,
    offsets_to_parent_indices,
    run_starts,
    iter_slices,
    split_words,
    valid_utf8_text,
)
from mostrador.storage.scratch import materialize

MAX_CLASSES = 127

_SUFFIX_LENGTH = 3
_SUFFIX_BUCKETS = 1023
_MAX_ITERATIONS = 20
_CONTEXT_BITS = 8


@dataclass(frozen=True)
class WordClasses:
    """Fitted classes. ``vocabulary`` holds ``(word, count, word_class)``; class ``n_classes`` marks text boundaries."""

    n_classes: int
    ending_classes: np.ndarray
    vocabulary: DataFrame


def cluster_words(
    docs: DataFrame, n_classes: int = 64, min_count_to_move: int = 10
) -> WordClasses:
    """Count and cluster all words in ``docs``. The result is independent of the input partitioning."""
    if not 1 <= n_classes <= MAX_CLASSES:
        raise ValueError(f"n_classes must lie between 1 and {MAX_CLASSES}")
    texts = docs.select(valid_utf8_text())
    ending_classes, class_bigrams = run_exchange_clustering(
        count_bigrams(texts, _iter_suffix_sequences, _SUFFIX_BUCKETS + 1), n_classes
    )
    partial_counts = texts.mapInArrow(
        partial(_count_neighbour_classes, ending_classes=ending_classes),
        "word string, neighbours array<int>",
    )
    vocabulary = (
        partial_counts.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            partial(
                _reassign_word_classes,
                ending_classes=ending_classes,
                gains=_compute_likelihood_gains(class_bigrams),
                least=min_count_to_move,
            ),
            "word string, count long, word_class int",
        )
    )
    return WordClasses(n_classes, ending_classes, materialize(vocabulary))


def compute_suffix_ids(words: pa.Array) -> np.ndarray:
    """Return the hash bucket of each word's suffix."""
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    return (hash_strings(suffixes.dictionary) % _SUFFIX_BUCKETS).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def add_boundary_symbols(
    offsets: np.ndarray, symbols: np.ndarray, boundary: int
) -> np.ndarray:
    """Insert ``boundary`` at the start of the flattened ``symbols`` and after each sequence."""
    return np.insert(symbols.astype(np.int32), offsets, boundary)


def count_bigrams(
    df: DataFrame,
    iter_sequences: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
    size: int,
) -> np.ndarray:
    """Return the ``size`` by ``size`` bigram count matrix over all sequences. The last symbol is the boundary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((size, size), np.int64)
        for batch in batches:
            for offsets, symbols in iter_sequences(batch):
                padded = add_boundary_symbols(offsets, symbols, size - 1)
                counts += np.bincount(
                    padded[:-1] * size + padded[1:], minlength=size * size
                ).reshape(size, size)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        count_lists = to_list_array(
            np.arange(len(nonzero_rows) + 1) * size, counts[nonzero_rows].ravel()
        )
        yield pa.record_batch({"first": nonzero_rows, "counts": count_lists})

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            from_list_array(batch["counts"])[1].reshape(-1, size).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"first": [key[0].as_py()], "counts": [total]})

    schema = "first long, counts array<long>"
    table = (
        df.mapInArrow(count_partition, schema)
        .groupBy("first")
        .applyInArrow(merge_counts, schema)
        .toArrow()
    )
    matrix = np.zeros((size, size), np.int64)
    matrix[table["first"].to_numpy()] = from_list_array(table["counts"])[1].reshape(
        -1, size
    )
    return matrix


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's class and the class bigram counts. The last symbol stays in its own class.

    The class bigram log-likelihood is ``sum N(c, d) log N(c, d) - 2 sum N(c) log N(c)``. Each symbol in turn is
    reassigned to the class with the largest gain, until convergence or ``_MAX_ITERATIONS`` passes.
    """
    bigrams = bigrams.astype(float)
    counts = bigrams.sum(axis=1)
    order = np.argsort(-counts[:-1], kind="stable")
    classes = np.append(np.argsort(order) % n_classes, n_classes)
    membership = np.eye(n_classes + 1)[classes]
    class_bigrams = membership.T @ bigrams @ membership
    class_counts = counts @ membership

    def update_counts(symbol: int, target: int, sign: int) -> None:
        class_bigrams[target] += sign * following
        class_bigrams[:, target] += sign * preceding
        class_bigrams[target, target] += sign * bigrams[symbol, symbol]
        class_counts[target] += sign * counts[symbol]

    for _ in range(_MAX_ITERATIONS):
        previous_classes = classes.copy()
        for symbol in order[counts[order] > 0]:
            current = classes[symbol]
            self_bigrams = bigrams[symbol, symbol]
            following, preceding = np.bincount(classes, bigrams[symbol]), np.bincount(
                classes, bigrams[:, symbol]
            )
            following[current] -= self_bigrams
            preceding[current] -= self_bigrams
            update_counts(symbol, current, -1)
            bigram_gains = _n_log_n_delta(class_bigrams, following) + _n_log_n_delta(
                class_bigrams.T, preceding
            )
            np.fill_diagonal(
                bigram_gains,
                _n_log_n_delta(
                    class_bigrams.diagonal(), following + preceding + self_bigrams
                ),
            )
            gains = (
                bigram_gains.sum(axis=1)
                - 2 * _n_log_n_delta(class_counts, counts[symbol])
            )[:n_classes]
            classes[symbol] = (
                current
                if np.isclose(gains[current], gains.max(), rtol=1e-12)
                else gains.argmax()
            )
            update_counts(symbol, classes[symbol], +1)
        if np.array_equal(classes, previous_classes):
            break
    return classes.astype(np.uint8), class_bigrams


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n`` when ``increments`` is added to ``counts``."""
    new_counts = counts + increments
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )


def _compute_likelihood_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return one neighbour's log-likelihood gain per class, with left-neighbour rows first, then right."""
    class_counts = class_bigrams.sum(axis=1)
    expected = np.outer(class_counts, class_counts) / max(class_counts.sum(), 1)
    pmi = np.log((class_bigrams + 1) / (expected + 1))
    return np.concatenate([pmi, pmi.T])[:, :-1]


def _iter_suffix_sequences(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for words in map(split_words, iter_slices([batch["text"]])):
        yield words.offsets, compute_suffix_ids(words.distinct)[words.codes]


def _count_neighbour_classes(
    batches: Iterator[pa.RecordBatch], ending_classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count left and right neighbour classes per word and slice, packing each count above the context bits."""
    boundary = int(ending_classes[-1])
    for words in map(
        split_words, iter_slices((batch["text"] for batch in batches), 4 * SLICE_BYTES)
    ):
        padded = add_boundary_symbols(
            words.offsets,
            ending_classes[compute_suffix_ids(words.distinct)][words.codes],
            boundary,
        )
        positions = np.flatnonzero(padded != boundary)
        word_bits = words.codes.astype(np.int64) << _CONTEXT_BITS
        pairs = np.concatenate(
            [
                word_bits | padded[positions - 1],
                word_bits | padded[positions + 1] + boundary + 1,
            ]
        )
        pairs.sort()
        starts = run_starts(pairs)
        packed = (
            np.diff(starts, append=len(pairs)) << _CONTEXT_BITS
            | pairs[starts] & (1 << _CONTEXT_BITS) - 1
        )
        offsets = np.append(run_starts(pairs[starts] >> _CONTEXT_BITS), len(starts))
        yield pa.record_batch(
            {
                "word": words.distinct,
                "neighbours": to_list_array(offsets, packed.astype(np.int32)),
            }
        )


def _reassign_word_classes(
    batches: Iterator[pa.RecordBatch],
    ending_classes: np.ndarray,
    gains: np.ndarray,
    least: int,
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts sorted by word and assign classes. Each batch's last word carries over to the next."""

    def assign_classes(words: pa.Array, neighbour_counts: np.ndarray) -> pa.RecordBatch:
        counts = neighbour_counts.sum(axis=1).astype(np.int64) // 2
        classes = ending_classes[compute_suffix_ids(words)].astype(np.int32)
        classes[counts >= least] = (neighbour_counts[counts >= least] @ gains).argmax(
            axis=1
        )
        return pa.record_batch({"word": words, "count": counts, "word_class": classes})

    pending_word = pa.array([], pa.string())
    pending_counts = np.zeros((0, len(gains)))
    for batch in batches:
        words = pa.concat_arrays([pending_word, batch["word"]]).dictionary_encode()
        offsets, packed = from_list_array(batch["neighbours"])
        row_indices = words.indices.to_numpy()[
            len(pending_word) + offsets_to_parent_indices(offsets)
        ].astype(np.int64)
        flat_indices = row_indices * len(gains) + (packed & (1 << _CONTEXT_BITS) - 1)
        size = len(words.dictionary) * len(gains)
        neighbour_counts = np.bincount(
            flat_indices, packed >> _CONTEXT_BITS, size
        ).reshape(-1, len(gains))
        neighbour_counts[: len(pending_word)] += pending_counts
        yield assign_classes(words.dictionary[:-1], neighbour_counts[:-1])
        pending_word = words.dictionary[-1:]
        pending_counts = neighbour_counts[-1:]
    yield assign_classes(pending_word, pending_counts)
