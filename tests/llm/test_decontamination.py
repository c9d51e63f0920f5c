"""Tests for benchmark n-gram matching against a reference implementation, and for document and span removal."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from mostrador.llm.decontamination import (
    drop_contaminated,
    find_benchmark_hits,
    mark_contamination,
    remove_contaminated_spans,
)
from mostrador.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_udfs,
    collect_sorted_by_id,
    column,
    documents,
    lower_words,
    generate_text,
    sha256,
    read_texts,
    with_edge_cases,
)
from tests.support import table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def reference_hits(texts, items):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, lower_words(text, WORD)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    lengths = set(map(len, ngram_index))
    for words in (lower_words(text, WORD) for text in texts):
        candidates = [
            (start, tuple(words[start : start + n]))
            for n in lengths
            for start in range(len(words) - n + 1)
        ]
        matches = [
            (start, ngram) for start, ngram in candidates if ngram in ngram_index
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield len(words), len(hit_positions), sorted(
            {item_id for _, ngram in matches for item_id in ngram_index[ngram]}
        )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 10_000])
def test_benchmark_hits_match_reference(spark, as_if_large, max_broadcast_bytes):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    items = [
        *enumerate(make_text(rng.randint(6, 16)) for _ in range(30)),
        (30, None),
        (31, "?!"),
        (32, "ONE"),
        (33, "é é"),
    ]
    items += [(34, "again " * 12), items[0]]
    texts = [make_text(rng.randint(0, 80)) for _ in range(100)] + EDGE_CASE_TEXTS
    docs_df = documents(spark, texts)

    marked_df = mark_contamination(
        docs_df,
        find_benchmark_hits(docs_df, benchmark(spark, items), 10, max_broadcast_bytes),
    )

    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted_by_id(marked_df)
    ] == list(reference_hits(texts, items))


def test_benchmark_contamination_query_matches_reference(spark, larger_dir):
    result_df = benchmark_contamination(spark, larger_dir)
    expected = list(
        reference_hits(
            read_texts(larger_dir), enumerate(read_texts(larger_dir, "benchmark"))
        )
    )

    assert [tuple(row.values()) for row in collect_sorted_by_id(result_df)] == [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in enumerate(expected)
    ]
    assert any(n_hit for _, n_hit, _ in expected)
    assert_no_udfs(result_df)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    item_text = generate_text(0, 12)
    docs_df = documents(
        spark,
        [
            f"- Before: {item_text}; Middle, Two-Words! End.",
            item_text,
            " Clean, text ",
            "...",
            None,
        ],
    )

    hits = find_benchmark_hits(
        docs_df, benchmark(spark, [(1, item_text), (2, "two words")])
    )

    result_df = remove_contaminated_spans(docs_df, hits)
    assert column(result_df, "clean_text") == [
        "- Before: Middle, End.",
        "",
        " Clean, text ",
        "...",
        "",
    ]
    assert column(result_df, "hit_spans")[0] == [
        {"start": 1, "end": 13},
        {"start": 14, "end": 16},
    ]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    docs_df = with_edge_cases(
        documents(spark, ["a leaked answer", "clean"]).union(
            documents(spark, ["same id"])
        )
    )

    hits = find_benchmark_hits(docs_df, benchmark(spark, [(None, "Leaked answer")]))

    assert collect_sorted_by_id(
        drop_contaminated(docs_df, hits)
    ) == collect_sorted_by_id(docs_df.filter("text != 'a leaked answer'"))
    contaminated_rows = collect_sorted_by_id(
        mark_contamination(docs_df, hits).filter("contaminated")
    )
    assert [
        (row["doc_id"], row["n_hit"], row["item_ids"]) for row in contaminated_rows
    ] == [(0, 2, []), (0, 2, []), (None, 2, [])]
