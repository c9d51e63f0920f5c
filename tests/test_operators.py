"""The general operators against brute force, on rows of which one key holds a third."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from mostrador.operators.cooccurrence import (
    count_cooccurrences,
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from mostrador.operators.graphs import connected_components, page_rank
from mostrador.operators.ordered import forward_fill, rank_rows
from mostrador.operators.ranges import range_index, range_starts
from mostrador.operators.selection import (
    ascending,
    deduplicate_by_key,
    count_rows_by_label,
)
from mostrador.operators.skew import (
    find_hot_keys,
    lookup_join,
    find_duplicate_candidates,
)
from tests.measures import reference_pagerank
from tests.support import sort_rows, get_physical_plan, table, to_sorted_tuples

SKEWED_SCHEMA = "id int, key string, value int"


def generate_skewed_rows(count: int = 900) -> list[tuple]:
    chance = random.Random(2)
    keys = (
        "hot" if number % 3 == 0 else f"k{chance.randrange(150)}"
        for number in range(count)
    )
    return [
        (number, key, chance.choice([None] * 20 + [1, 2, 3]))
        for number, key in enumerate(keys)
    ]


def largest_task_share(rows) -> float:
    sizes = Counter(
        to_sorted_tuples(rows.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(sizes.values()) / sizes.total()


def test_the_kept_row_is_the_smallest_with_nulls_last_also_inside_lists(spark):
    versions = [
        (1, None),
        (1, [None]),
        (1, ["b"]),
        (2, ["a", None]),
        (2, ["a"]),
        (None, ["😀"]),
        (None, ["ﬁ"]),
    ]
    rows = table(spark, "key int, tags array<string>", versions)

    assert to_sorted_tuples(
        deduplicate_by_key(rows, ["key"], ascending(rows, ["tags"]))
    ) == [(None, ["ﬁ"]), (1, ["b"]), (2, ["a"])]


def test_row_counts_keep_an_empty_frame(spark):
    counts = count_rows_by_label(
        {"some": spark.range(3), "none": spark.range(0)}, "name", "rows"
    )

    assert to_sorted_tuples(counts) == [("none", 0), ("some", 3)]


def test_only_hot_keys_are_found_null_among_them(spark, as_if_large):
    rows = table(
        spark,
        SKEWED_SCHEMA,
        generate_skewed_rows() + [(-number, None, 0) for number in range(1, 200)],
    )

    assert set(
        to_sorted_tuples(
            rows.filter(find_hot_keys(rows, ["key"], ["id"]).matches), "key"
        )
    ) == {(None,), ("hot",)}
    assert find_hot_keys(rows, ["id"], ["id"]) is None


def test_a_lookup_too_large_to_broadcast_spreads_the_hot_key(spark, as_if_large):
    facts = generate_skewed_rows() + [(-1, None, 0), (-2, "unknown", 0)]
    labels = {"hot": "HOT", **{f"k{number}": f"K{number}" for number in range(100)}}
    dimension = table(
        spark, "key string, label string", [*labels.items(), (None, "never")]
    )

    joined = lookup_join(table(spark, SKEWED_SCHEMA, facts), dimension, ["key"], ["id"])

    assert "Broadcast" not in get_physical_plan(joined)
    assert to_sorted_tuples(joined, "id", "label") == sorted(
        (number, labels.get(key)) for number, key, _ in facts
    )
    assert largest_task_share(joined) < 0.25


def test_a_small_lookup_is_broadcast(spark):
    facts = table(spark, SKEWED_SCHEMA, generate_skewed_rows())
    dimension = table(spark, "key string, label int", [("hot", 1)])

    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(facts, dimension, ["key"], ["id"])
    )


@pytest.mark.parametrize("large", [False, True])
def test_possible_repeats_are_the_rows_of_repeated_keys(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    keys = [None, None, *range(4000), *range(1500), *[7] * 2000]
    counts = Counter(keys)

    found = find_duplicate_candidates(table(spark, "key int", zip(keys)), "key")

    assert to_sorted_tuples(found) == sort_rows(
        (key,) for key in keys if counts[key] > 1
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_positions_and_running_totals_carry_across_slices(spark, as_if_large, keys):
    rows = generate_skewed_rows()
    seen = Counter()
    sums = Counter()
    expected = []
    for number, key, value in reversed(rows):
        group = key if keys else None
        seen[group] += 1
        sums[group] += value or 0
        expected.append((number, seen[group], sums[group]))

    ranked = rank_rows(
        table(spark, SKEWED_SCHEMA, rows),
        keys,
        [F.desc("id")],
        "place",
        running={"sum": "value"},
    )

    assert to_sorted_tuples(ranked, "id", "place", "sum") == sorted(expected)


def test_tied_rows_share_a_position(spark, as_if_large):
    rows = [(number, key, number % 37) for number, key, _ in generate_skewed_rows()]
    expected = [
        (n, 1 + sum(k == key and v < value for _, k, v in rows))
        for n, key, value in rows
    ]

    ranked = rank_rows(
        table(spark, SKEWED_SCHEMA, rows), ["key"], ["value"], "place", share_ties=True
    )

    assert to_sorted_tuples(ranked, "id", "place") == expected


@pytest.mark.parametrize("large", [False, True])
def test_values_are_carried_forward_over_slices_that_have_none(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [
        (number, key, None if 200 < number < 700 else value)
        for number, key, value in generate_skewed_rows()
    ]
    last, expected = {}, []
    for number, key, value in rows:
        expected.append((number, last.get(key)))
        last[key] = last.get(key) if value is None else value

    carried = forward_fill(
        table(spark, SKEWED_SCHEMA, rows),
        ["key"],
        ["id"],
        {"before": F.col("value")},
        ["id"],
    )

    assert to_sorted_tuples(carried, "id", "before") == expected


def test_keys_fall_in_ranges_of_similar_size_and_new_ones_in_the_last(
    spark, as_if_large
):
    keys = [
        f"{prefix}{number:04}" for prefix in ("V", "ñ", "😀") for number in range(1000)
    ]
    starts = range_starts(table(spark, "key string", zip(keys)), "key")
    asked = table(spark, "key string", zip([None, "", *keys, "😀1000"]))

    found = to_sorted_tuples(asked.select("key", range_index("key", starts)))

    assert found == [
        (key, bisect_right(starts, key or "")) for (key,) in to_sorted_tuples(asked)
    ]
    sizes = Counter(number for _, number in found)
    assert (
        sizes[len(starts)] == 1
        and len(starts) > 4
        and max(sizes.values()) < 3 * len(keys) / len(starts)
    )


def test_components_follow_long_chains_and_large_stars(spark):
    chance = random.Random(3)
    edges = [
        *pairwise(chance.sample(range(200), 200)),
        *((999, leaf) for leaf in range(300, 500)),
        (7, 7),
        (600, 600),
    ]
    edges += [
        (chance.randrange(1000, 1200), chance.randrange(1000, 1200)) for _ in range(130)
    ]
    groups = defaultdict(set)
    for ends in edges:
        united = groups[ends[0]] | groups[ends[1]] | set(ends)
        groups.update(dict.fromkeys(united, united))

    found = connected_components(table(spark, "src int, dst int", edges))

    assert to_sorted_tuples(found) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


def test_page_rank_reaches_the_stationary_probabilities(spark):
    chance, nodes = random.Random(4), list(range(40))
    # Nodes 30 to 36 lead nowhere, 37 and 38 trap the walk between them, and 39 has no links at all.
    weights = {
        (chance.randrange(30), chance.randrange(38)): chance.randint(1, 50)
        for _ in range(120)
    }
    weights |= {(37, 38): 1, (38, 37): 1}
    edges = table(
        spark,
        "src int, dst int, weight int",
        [(*ends, weight) for ends, weight in weights.items()],
    )

    scores = dict(
        to_sorted_tuples(page_rank(table(spark, "node int", zip(nodes)), edges))
    )

    assert scores == pytest.approx(reference_pagerank(nodes, weights), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1)


def generate_baskets(count: int, longest: int) -> list[list[str]]:
    """One basket with every item, and ``count`` others."""
    chance = random.Random(5)
    items = [*"abcdefghijklmnopq", "", "ﬁ", "😀"]
    return [
        sorted(items),
        *(
            sorted(chance.sample(items, chance.randint(1, longest)))
            for _ in range(count)
        ),
    ]


def make_baskets_df(spark, baskets):
    return table(spark, "basket int, items array<string>", enumerate(baskets))


@pytest.mark.parametrize(
    "count, long_basket",
    [(150, 99), (14, 3), (5, 3)],
    ids=["unmarked", "mixed", "mostly marked"],
)
def test_top_companions_count_every_basket(spark, count, long_basket):
    baskets = generate_baskets(count, longest=9)
    together = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    ranked = {
        item: sorted((-n, other) for (one, other), n in together.items() if one == item)
        for item in baskets[0]
    }

    with patch.multiple(
        "mostrador.operators.cooccurrence", BLOCK_ITEMS=40, LONG_BASKET=long_basket
    ):
        found = find_top_cooccurring_items(make_baskets_df(spark, baskets), 3)

    assert to_sorted_tuples(found, "item", "position", "other", "baskets") == [
        (item, place, other, -negated)
        for item in ranked
        for place, (negated, other) in enumerate(ranked[item][:3], 1)
    ]


def test_a_basket_with_every_item_gives_no_pairs(spark):
    baskets = make_baskets_df(
        spark, [[f"{number:05}" for number in range(20_000)], ["00007", "19999"]]
    )

    assert count_cooccurrences(baskets).pairs.count() == 2
    found = find_top_cooccurring_items(baskets, 2).filter("item IN ('00000', '00007')")
    assert to_sorted_tuples(found, "other", "baskets") == [
        ("00000", 1),
        ("00001", 1),
        ("00002", 1),
        ("19999", 2),
    ]


def test_frequent_sets_add_up_over_blocks_and_pages(spark):
    baskets = [*generate_baskets(150, longest=10), ["a", "rare"]]
    expected = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3, 4)
        for items in combinations(basket, size)
    )

    with patch.multiple(
        "mostrador.operators.cooccurrence", BLOCK_ITEMS=200, PAGE_SETS=50
    ):
        found = to_sorted_tuples(
            find_frequent_itemsets(
                make_baskets_df(spark, baskets), least_baskets=6, largest=4
            )
        )

    assert found == sorted(
        (list(items), count) for items, count in expected.items() if count >= 6
    )
    assert any(len(items) == 4 for items, _ in found)
