"""Benchmark decontamination: find and remove the word n-grams of benchmark items in training texts.

The benchmark n-grams are broadcast as a hash table and every document n-gram is looked up map-side, so only the
matches are shuffled. This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.columns import (
    alias_columns,
    ascii_lower,
    join_lookup,
    bind_once,
    broadcast_if_small,
    matches,
    row_join_keys,
    text_or_empty,
)
from mostrador.operators.selection import union_by_name
from mostrador.storage.scratch import materialize

# All non-alphanumeric ASCII characters. Java regex matches a character list much faster than a union of ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = rf"[^{_SEPARATORS}]+"
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_VALUE = 24


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document that contains an n-gram of a ``benchmark`` item ``(item_id, text)``.

    An n-gram is ``width`` consecutive words, or all words of a shorter item. Matching ignores ASCII case and ASCII
    punctuation. ``hit_spans`` holds the zero-based, end-exclusive word ranges covered by matches, and ``item_ids`` the
    matched items, sorted as strings. Items without words never match, items with a null id match but are not listed,
    and duplicate items count once. The other functions in this module apply the result to ``docs``.

    A benchmark larger than ``max_broadcast_bytes`` is broadcast in chunks, with one scan of the documents per chunk.
    """
    ngrams_df = materialize(_build_benchmark_ngrams(benchmark, width))
    values = F.concat("window", "items")
    ngram_bytes = F.octet_length(F.array_join(values, "")) + _BYTES_PER_VALUE * F.size(
        values
    )
    total_bytes, ngram_lengths = ngrams_df.agg(
        F.sum(ngram_bytes), F.collect_set(F.size("window"))
    ).first()
    n_chunks = math.ceil((total_bytes or 1) / max_broadcast_bytes)
    chunk_matches = [
        _find_ngram_matches(
            docs,
            ngrams_df.filter(F.pmod("hash", F.lit(n_chunks)) == chunk),
            ngram_lengths,
        )
        for chunk in range(n_chunks)
    ]
    matches_df = (
        union_by_name(map(materialize, chunk_matches))
        if n_chunks > 1
        else chunk_matches[0]
    )

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits_df = matches_df.groupBy(*row_join_keys()).agg(
        collect_sorted_union(positions).alias("hit_spans"),
        collect_sorted_union(F.col("items")).alias("item_ids"),
    )
    return materialize(
        hits_df.withColumn("hit_spans", _positions_to_spans(F.col("hit_spans")))
    )


def mark_contamination(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``item_ids``, ``n_hit`` (matched word count) and ``contaminated``.

    Uncontaminated documents, including null or empty ones, get empty arrays.
    """
    counted_df = docs.withColumn(
        "n_words", F.size(matches(text_or_empty(), WORD)).cast("long")
    )
    joined_df = join_lookup(counted_df, hits, row_join_keys(), F.col("doc_id"))
    spans = F.coalesce(F.col("hit_spans"), F.array())
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids = F.coalesce(F.col("item_ids"), F.array())
    return joined_df.withColumns(
        {
            "hit_spans": spans,
            "item_ids": item_ids,
            "n_hit": n_hit,
            "contaminated": n_hit > 0,
        }
    )


def remove_contaminated_spans(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Apply :func:`mark_contamination` and add ``clean_text``, with matched words and their separators removed."""
    text, spans = text_or_empty(), F.col("hit_spans")
    words_with_separators = matches(text, rf"\G[{_SEPARATORS}]*+{WORD}[{_SEPARATORS}]*")

    def concat_unmatched_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        clean_segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(clean_segments), "")

    clean_text = F.when(
        F.col("contaminated"), bind_once(words_with_separators, concat_unmatched_words)
    ).otherwise(text)
    return mark_contamination(docs, hits).withColumn("clean_text", clean_text)


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark hit, unchanged."""
    keyed_df = docs.select(F.struct("*").alias("row"), *alias_columns(row_join_keys()))
    join_keys = list(row_join_keys())
    return keyed_df.join(
        broadcast_if_small(hits.select(join_keys)), join_keys, "left_anti"
    ).select("row.*")


def _normalized_words() -> Column:
    """Return the normalised words, using ``explode`` so they are computed once per text rather than per n-gram."""
    return F.explode(F.array(matches(ascii_lower(text_or_empty()), WORD))).alias(
        "words"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), _normalized_words()
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (
        items_df.withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", "start", width).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams_df: DataFrame, ngram_lengths: list[int]
) -> DataFrame:
    """Return every occurrence in ``docs`` of the n-grams in ``ngrams_df``, whose lengths are ``ngram_lengths``."""
    last_start = F.size("words") - F.col("length")
    candidates_df = (
        docs.select(*alias_columns(row_join_keys()), "text")
        .select(*row_join_keys(), _normalized_words())
        .withColumn(
            "length", F.explode(F.lit(sorted(ngram_lengths)).cast("array<int>"))
        )
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
    )
    ngram = F.slice("words", F.col("start") + 1, "length")
    # An equality condition would make the n-gram part of the join key, copying it for every lookup.
    is_exact_match = F.array_contains(F.array("window"), ngram)
    matches_df = candidates_df.join(
        F.broadcast(ngrams_df), (F.xxhash64(ngram) == F.col("hash")) & is_exact_match
    )
    return matches_df.select(*row_join_keys(), "start", "length", "items")


def _positions_to_spans(positions: Column) -> Column:
    first_positions = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    last_positions = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
