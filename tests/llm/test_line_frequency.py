"""Tests for text quality metrics against a pure-Python reference, and for per-host boilerplate line removal."""

from __future__ import annotations

import re
from collections import Counter

from mostrador.llm.line_frequency import (
    find_frequent_lines,
    add_quality_metrics,
    remove_frequent_lines,
)
from mostrador.llm.queries import quality_verdicts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_udfs,
    collect_sorted_by_id,
    column,
    documents,
    generate_text,
    read_texts,
    with_edge_cases,
)
from tests.support import table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def apply_line_filter(docs_df, **thresholds):
    return remove_frequent_lines(docs_df, find_frequent_lines(docs_df, **thresholds))


def test_quality_metrics_match_reference(spark):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        f"{ngram} x {ngram}",
        f"{ngram} {ngram.upper()}",
        "a " * 9,
        "<#>\n \n<#>\n \n<#> ",
    ]

    rows = collect_sorted_by_id(add_quality_metrics(documents(spark, texts)))

    assert [[row[name] for name in STATISTICS] for row in rows] == list(
        map(plain_statistics, texts)
    )


def test_quality_query_keeps_clean_documents_and_rejects_short_or_repetitive_ones(
    spark, larger_dir
):
    result_df = quality_verdicts(spark, larger_dir)
    rows = collect_sorted_by_id(result_df)
    expected = list(map(plain_statistics, read_texts(larger_dir)))

    assert [[row[name] for name in STATISTICS] for row in rows] == expected
    assert [row["base_failed"] for row in rows] == [
        n_words < 20 or 100 * n_repeated > 30 * n_words
        for n_words, *_, n_repeated in expected
    ]
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert sum(row["kept"] for row in rows) >= 0.98 * sum(
        not row["base_failed"] for row in rows
    )
    assert any(row["n_removed_lines"] for row in rows)
    assert_no_udfs(result_df)


def test_removes_footer_only_from_host_where_it_is_frequent(spark, as_if_large):
    bodies = [generate_text(seed, 30) for seed in range(6)] + [
        generate_text(6, 18),
        generate_text(7, 30),
    ]
    footers = [f"Posted on {day} May, ALL rights reserved" for day in range(7)] + [
        "posted on may all rights reserved"
    ]
    hosts = [None] * 7 + ["other"]
    rows = [(i, f"{bodies[i]}\n---\n{footers[i]}", "xx", hosts[i], 0) for i in range(8)]

    result = collect_sorted_by_id(
        apply_line_filter(table(spark, DOCUMENT_SCHEMA, rows))
    )

    assert [row["clean_text"] for row in result] == [
        f"{body}\n---" for body in bodies[:7]
    ] + [rows[7][1]]
    assert [row["n_removed_lines"] for row in result] == [1] * 7 + [0]
    assert [row["depleted"] for row in result] == [False] * 6 + [True, False]


def test_line_is_frequent_only_above_max_documents(spark):
    docs_df = documents(
        spark,
        [generate_text(seed, 25) + "\nmenu" * 3 * (seed < 6) for seed in range(12)],
    )

    assert find_frequent_lines(docs_df, max_documents=5).select(
        "n_documents"
    ).first() == (6,)
    assert find_frequent_lines(docs_df, max_documents=6).isEmpty()
    assert column(apply_line_filter(docs_df), "n_removed_lines") == [3] * 6 + [0] * 6


def test_removes_passage_repeated_in_small_fraction_of_large_host(spark, as_if_large):
    bodies = [generate_text(seed, 25) for seed in range(5000)]
    passage = generate_text(5000, 120, 40)
    docs_df = documents(
        spark, [f"{passage}\n{body}" for body in bodies[:20]] + bodies[20:]
    )

    rows = collect_sorted_by_id(apply_line_filter(docs_df))

    assert [(row["n_removed_lines"], row["depleted"]) for row in rows] == [
        (3, True)
    ] * 20 + [(0, False)] * 4980
    assert [row["clean_text"] for row in rows] == bodies


def test_flags_mostly_boilerplate_documents_as_depleted(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(seed, 25 if seed else 200)}\n{generate_text(99, 200)}"
            for seed in range(6)
        ],
    )

    assert column(apply_line_filter(docs_df), "depleted") == [False] + [True] * 5


def test_counts_duplicate_rows_once_and_preserves_edge_case_rows(spark):
    docs_df = with_edge_cases(documents(spark, ["stock line", *EDGE_CASE_TEXTS]))

    rows = collect_sorted_by_id(
        add_quality_metrics(apply_line_filter(docs_df, max_documents=2))
    )

    assert [row["clean_text"] for row in rows] == [
        row["text"] or "" for row in collect_sorted_by_id(docs_df)
    ]
    assert {
        (row["depleted"], row["n_removed_lines"], row["_salt"], row["odd.name"])
        for row in rows
    } == {(False, 0, "extra", "extra")}
