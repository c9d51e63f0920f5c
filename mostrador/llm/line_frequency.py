"""Text quality metrics and removal of boilerplate lines repeated across a host's documents.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.columns import (
    alias_columns,
    join_lookup,
    bind_once,
    matches,
    row_join_keys,
    text_or_empty,
    expand_struct,
)
from mostrador.operators.skew import lookup_join
from mostrador.storage.scratch import materialize

WORD = r"\S+"  # Only the six ASCII whitespace characters separate words.
SYMBOL_PATTERN = r"[#*$%&|<>]"


def add_quality_metrics(docs: DataFrame, ngram_size: int = 8) -> DataFrame:
    """Add count columns used to detect low-quality text. All are 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by an n-gram of ``ngram_size`` words that
    occurs more than once in the text). Requires no shuffle and takes O(n log n) time for a text of n words.
    """
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.size(matches(text, SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": bind_once(
                _ngram_hashes(words, ngram_size),
                lambda hashes: _count_repeated_words(hashes, ngram_size),
            ),
        }
        return F.struct(
            alias_columns({name: value.cast("long") for name, value in metrics.items()})
        )

    return expand_struct(docs, bind_once(matches(text, WORD), compute_metrics))


def find_frequent_lines(
    docs: DataFrame, host: str = "source", max_documents: int = 5
) -> DataFrame:
    """Return ``(host_hash, line_hash, n_documents)`` for lines in more than ``max_documents`` of a host's documents.

    The threshold is independent of host size. Lines are normalized to lowercase letters only, so footers that differ
    by a date or counter still match; lines without letters are ignored. Documents are identified by ID, or by text
    when the ID is null. A null host is treated as a regular host. Counts are pre-aggregated, so a hot host or line
    does not cause skew.
    """
    doc_key = F.coalesce(F.col("doc_id"), F.xxhash64("text")).alias("document")
    keys = [F.xxhash64(host).alias("host_hash"), doc_key]
    lines = docs.select(
        *keys, F.explode(F.array_distinct(_line_hashes())).alias("line_hash")
    ).dropna()
    line_counts = lines.groupBy("host_hash", "line_hash").agg(
        F.count_distinct("document").alias("n_documents")
    )
    return materialize(line_counts.filter(F.col("n_documents") > max_documents))


def remove_frequent_lines(
    docs: DataFrame,
    frequent_lines: DataFrame,
    host: str = "source",
    min_words: int = 20,
    min_retained_ratio: float = 0.3,
) -> DataFrame:
    """Add ``clean_text`` (without the lines from :func:`find_frequent_lines`), ``n_removed_lines`` and ``depleted``.

    A document is ``depleted`` if at least one line was removed and fewer than ``min_words`` words or less than
    ``min_retained_ratio`` of its characters remain. Unchanged documents, including null or empty text, never are.

    Lines are joined individually, with hot keys salted, and their positions are then grouped by document. This bounds
    each array by the length of its document, regardless of how many frequent lines the host has.
    """
    join_keys = row_join_keys() | {"host_hash": F.xxhash64(host)}
    doc_lines = docs.select(*alias_columns(join_keys), "text").select(
        *join_keys, F.posexplode(_line_hashes()).alias("place", "line_hash")
    )
    lookup = frequent_lines.select(
        "host_hash", "line_hash", F.lit(True).alias("frequent")
    )
    matched = lookup_join(
        doc_lines.dropna(), lookup, ["host_hash", "line_hash"], list(row_join_keys())
    ).filter("frequent")
    # Reuse an output column name for the positions array to avoid colliding with the caller's columns.
    positions_by_doc = materialize(
        matched.groupBy(*join_keys).agg(F.collect_set("place").alias("n_removed_lines"))
    )
    joined = join_lookup(docs, positions_by_doc, join_keys, F.col("doc_id"))
    text = text_or_empty()
    removed_positions = F.coalesce(F.col("n_removed_lines"), F.array())

    def build_result(retained_lines: Column) -> Column:
        clean_text = F.array_join(retained_lines, "\n")
        n_removed = F.size(F.split(text, "\n")) - F.size(retained_lines)
        has_enough_words = clean_text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
        too_short = ~has_enough_words | (
            F.length(clean_text) < min_retained_ratio * F.length(text)
        )
        fields = {"clean_text": clean_text, "n_removed_lines": n_removed.cast("long")}
        return F.struct(
            *alias_columns(fields), ((n_removed > 0) & too_short).alias("depleted")
        )

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_positions),
            lambda i: lines[i],
        )

    return expand_struct(
        joined, bind_once(bind_once(F.split(text, "\n"), filter_lines), build_result)
    )


def _line_hashes() -> Column:
    letters = F.regexp_replace(F.lower(text_or_empty()), r"[^\p{L}\n]+", "")
    return F.transform(
        F.split(letters, "\n"), lambda line: F.when(line != "", F.xxhash64(line))
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _ngram_hashes(words: Column, width: int) -> Column:
    def combine_hashes(hashes: Column) -> Column:
        first_hashes = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0))
        )
        return F.transform(
            first_hashes,
            lambda first, i: F.xxhash64(
                first, *(hashes[i + offset] for offset in range(1, width))
            ),
        )

    return bind_once(F.transform(words, lambda word: F.xxhash64(word)), combine_hashes)


def _count_repeated_words(hashes: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal hashes adjacent. Each repeated n-gram contributes the words up to the start of the next one,
    capped at ``width``.
    """

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width))
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        hashes,
        lambda ngram_hash, i: F.struct(ngram_hash.alias("hash"), i.alias("start")),
    )
    return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
        bind_once(
            bind_once(F.sort_array(indexed), find_repeated_starts), count_covered_words
        )
    )
