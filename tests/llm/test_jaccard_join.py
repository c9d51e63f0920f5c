"""Tests for the PartEnum recall guarantee, and for the Jaccard similarity join against a brute-force reference."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from mostrador.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    find_similarity_groups,
)
from mostrador.llm.partenum import PartEnum
from mostrador.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_words,
    generate_text,
    read_texts,
    with_edge_cases,
)
from tests.support import together, to_sorted_tuples


def reference_shingle_sets(texts, width):
    return [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1) if words else 0)
        }
        for words in map(lower_words, texts)
    ]


def reference_neighbor_counts(texts, width, percent):
    def is_similar(left, right):
        return (100 + percent) * len(left & right) >= percent * (len(left) + len(right))

    shingle_sets = reference_shingle_sets(texts, width)
    return [
        sum(is_similar(left, right) for right in shingle_sets) - 1 if left else 0
        for left in shingle_sets
    ]


def reference_clusters(texts, width, percent):
    shingle_sets, roots = reference_shingle_sets(texts, width), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if min_size and 100 * min_size >= percent * max_size and roots[i] != roots[j]:
            if (100 + percent) * len(left & right) >= percent * (min_size + max_size):
                min_root, max_root = sorted([roots[i], roots[j]])
                roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id])
        for doc_id in range(len(texts))
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(5)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(85), PartEnum(80), PartEnum(40), PartEnum(90, parts=5, omitted=2)],
)
def test_sets_at_similarity_threshold_share_required_signatures(scheme):
    rng = np.random.default_rng(0)
    for union_size in [*range(2, 300), *rng.integers(300, 5000, 100)]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        n_differences = union_size * (100 - scheme.percent) // 100
        for n_left_only in {0, n_differences // 2} if n_differences else ():
            result = scheme.sign(
                [
                    elements[: union_size - n_differences + n_left_only],
                    elements[n_left_only:],
                ]
            )
            signature_sets = [
                set(result.signatures[result.entries == entry])
                for entry in range(len(result.sets))
            ]
            assert any(
                len(signature_sets[i] & signature_sets[j])
                >= max(result.needs[[i, j]])
                >= min(result.needs)
                > 0
                for i, j in combinations(range(len(signature_sets)), 2)
            )


def test_similarity_groups_match_reference(spark, as_if_large):
    together(
        *(
            partial(check_groups, spark, *params)
            for params in [(4, 85, 512), (5, 80, 8), (1, 60, 4)]
        )
    )


def check_groups(spark, width, percent, tile_sets):
    rng = random.Random(percent)
    small_clusters = [
        apply_random_edits(generate_text(seed, 3 + 7 * seed), rng.randint(0, 4), rng)
        for seed in range(40)
        for _ in range(5)
    ]
    large_cluster = [
        apply_random_edits(generate_text(100, 120), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    sliding_windows = [
        " ".join(generate_text(101, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    templated = [
        f"{generate_text(102, 80)} {generate_text(200 + seed, rng.randint(3, 25))}"
        for seed in range(80)
    ]
    texts = (
        small_clusters
        + large_cluster
        + sliding_windows
        + templated
        + EDGE_CASE_TEXTS
        + [apply_random_edits(EDGE_CASE_TEXTS[-1], 200, rng), "ONE", "", None]
    )
    rng.shuffle(texts)

    groups_df = find_similarity_groups(
        documents(spark, texts).repartition(5), width, percent, tile_sets
    )

    assert to_sorted_tuples(groups_df) == reference_clusters(texts, width, percent)


def test_link_counts_match_reference_with_edge_case_rows(spark):
    rng = random.Random(0)
    large_cluster = [
        apply_random_edits(generate_text(100, 120), rng.randint(0, 4), rng)
        for _ in range(80)
    ]
    sliding_windows = [
        " ".join(generate_text(101, 400).split()[start : start + 100])
        for start in range(0, 300, 3)
    ]
    texts = large_cluster + sliding_windows + sliding_windows[:10] + ["ONE", "", None]
    rng.shuffle(texts)
    texts = [large_cluster[0], *texts, *EDGE_CASE_TEXTS]

    link_counts_df = count_links(with_edge_cases(documents(spark, texts)), tile_sets=8)

    expected = [
        (*group, n_links)
        for group, n_links in zip(
            reference_clusters(texts, 5, 80), reference_neighbor_counts(texts, 5, 80)
        )
    ]
    assert to_sorted_tuples(link_counts_df) == [
        (None, expected[0][1], None, 0),
        expected[0],
        *expected,
    ]


def test_count_links_returns_no_rows_for_empty_input(spark):
    assert count_links(documents(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(part) for part in (words[:20], words[:17], words[20:60], words[20:53])
    ]

    assert to_sorted_tuples(
        find_similarity_groups(documents(spark, texts), 1, 85), "component_id"
    ) == [(0,), (0,), (2,), (3,)]


def test_near_duplicate_groups_query_matches_reference(spark, larger_dir):
    texts = read_texts(larger_dir)
    expected = [
        (*group, n_links)
        for group, n_links in zip(
            reference_clusters(texts, 4, 85), reference_neighbor_counts(texts, 4, 85)
        )
    ]

    assert to_sorted_tuples(near_duplicate_groups(spark, larger_dir)) == expected


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    text = generate_text(0, 100)
    docs_df = documents(
        spark,
        [text, text.replace(" ", "\n"), text + " more", None, "", generate_text(1, 50)],
    )
    docs_df = with_edge_cases(
        docs_df.union(documents(spark, [*[None] * 5, "shorter"]).filter("doc_id = 5"))
    )

    groups_df = find_similarity_groups(docs_df)
    deduplicated_rows = collect_sorted_by_id(drop_near_duplicates(docs_df))

    expected = [
        (None, None),
        (0, 0),
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 4),
        (5, 5),
        (5, 5),
    ]
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == expected
    assert [row["doc_id"] for row in deduplicated_rows] == [0, 3, 4, 5, None]
    assert [row["text"] for row in deduplicated_rows] == [
        text,
        None,
        "",
        generate_text(1, 50),
        text,
    ]
    assert list(deduplicated_rows[0]) == docs_df.columns
