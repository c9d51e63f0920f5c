"""Exact item co-occurrence counts, without exploding each basket into one row per pair.

Each input row has a unique ``basket`` ID and an ``items`` array of distinct strings. Tasks emit partial counts for
blocks of baskets, and a basket that contains nearly every item is never expanded into pairs.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import sum_or_zero
from mostrador.operators.basket_blocks import count_extensions, count_pairs
from mostrador.operators.selection import union_by_name, top_per_group
from mostrador.operators.skew import lookup_join
from mostrador.storage.scratch import materialize

# Per-task memory bounds: the number of items in a block of baskets, and of itemsets in a page to extend.
BLOCK_ITEMS = 2_000_000
PAGE_SETS = 200_000

# Up to MAX_BITMASK_BASKETS of the largest baskets above this size are tracked in a bitmask instead of as pairs.
LONG_BASKET = 200
MAX_BITMASK_BASKETS = 8


class Cooccurrence(NamedTuple):
    """A pair's total count is its ``baskets`` in ``pairs``, if any, plus one per bit set in both items' ``marks``."""

    items: DataFrame
    """``(item, holders, marks)``: the item's basket count, and a bitmask of the large baskets that contain it."""
    pairs: DataFrame
    """``(item, other, baskets)`` in both directions, excluding the baskets tracked in the bitmask."""


def count_cooccurrences(baskets: DataFrame) -> Cooccurrence:
    """Count the baskets that contain each item and each pair of items."""
    basket_size = F.size("items")
    largest_baskets = (
        baskets.filter(basket_size > LONG_BASKET)
        .orderBy(basket_size.desc(), "basket")
        .select("basket")
        .take(MAX_BITMASK_BASKETS)
    )
    basket_mask = F.coalesce(
        *(
            F.when(F.col("basket") == row.basket, 1 << bit)
            for bit, row in enumerate(largest_baskets)
        ),
        F.lit(0),
    )
    items = (
        baskets.select(F.explode("items").alias("item"), basket_mask.alias("mark"))
        .groupBy("item")
        .agg(F.count("*").alias("holders"), F.bit_or("mark").alias("marks"))
    )
    reversed_pair = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    pairs = _count_pairs(baskets.filter(basket_mask == 0))
    symmetric_pairs = pairs.select(
        F.inline(F.array(F.struct("item", "other"), reversed_pair)), "baskets"
    )
    return Cooccurrence(materialize(items), symmetric_pairs)


def find_top_cooccurring_items(baskets: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` co-occurring items per ``item`` by shared ``baskets``, breaking ties by ``other``.

    Rows are ranked in ``position`` and include both items' basket counts, ``holders`` and ``other_holders``.
    """
    items, pairs = count_cooccurrences(baskets)
    other_items = items.toDF("other", "other_holders", "other_marks")
    shared_bit_count = F.bit_count(F.col("marks").bitwiseAND(F.col("other_marks")))

    def select_top_n(df: DataFrame, key: str, n: int) -> DataFrame:
        return top_per_group(
            df, [key], [F.desc("baskets"), F.asc("other")], n, "position"
        )

    enriched_pairs = lookup_join(
        lookup_join(pairs, items, ["item"], ["other"]), other_items, ["other"], ["item"]
    )
    top_pairs = select_top_n(
        enriched_pairs.withColumn("baskets", F.col("baskets") + shared_bit_count),
        "item",
        limit,
    )

    # Items that co-occur only in bitmask baskets rank by bitmask and name alone, so the top candidates per bitmask
    # value are sufficient. Keep limit + 1 because an item may appear among its own candidates.
    first_by_name = top_per_group(
        other_items, ["other_marks"], [F.asc("other")], limit + 1, "position"
    )
    mask_candidates = first_by_name.withColumn(
        "marks", F.explode(F.sequence(F.lit(1), F.lit(2**MAX_BITMASK_BASKETS - 1)))
    )
    top_per_mask = select_top_n(
        mask_candidates.withColumn("baskets", shared_bit_count).filter(
            F.col("baskets") > 0
        ),
        "marks",
        limit + 1,
    )
    bitmask_pairs = items.join(F.broadcast(top_per_mask), "marks").filter(
        F.col("item") != F.col("other")
    )

    grouped_candidates = union_by_name([top_pairs, bitmask_pairs]).groupBy(
        "item", "other", "holders", "other_holders"
    )
    return select_top_n(
        grouped_candidates.agg(F.max("baskets").alias("baskets")), "item", limit
    )


def find_frequent_itemsets(
    baskets: DataFrame, least_baskets: int, largest: int
) -> DataFrame:
    """Return ``(items, baskets)`` for sorted itemsets of up to ``largest`` items with support >= ``least_baskets``.

    Infrequent items are pruned from the baskets first. Itemsets then grow by one item per pass, and only frequent
    itemsets are extended (Apriori; Agrawal and Srikant, 1994).
    """

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return materialize(counts.filter(F.col("baskets") >= least_baskets))

    basket_items = baskets.select("basket", F.explode("items").alias("item"))
    frequent_items = filter_frequent(
        basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    )
    frequent_basket_items = lookup_join(
        basket_items, frequent_items, ["item"], ["basket"]
    ).dropna(subset="baskets")
    baskets = materialize(
        frequent_basket_items.groupBy("basket").agg(
            F.collect_list("item").alias("items")
        )
    )

    blocks = math.ceil(
        frequent_items.agg(sum_or_zero("baskets")).first()[0] / BLOCK_ITEMS
    )
    levels = [frequent_items.select(F.array("item").alias("items"), "baskets")]
    while len(levels) < largest and (itemset_count := levels[-1].count()):
        eligible_baskets = baskets.filter(F.size("items") > len(levels))
        if len(levels) == 1:
            counts = _count_pairs(eligible_baskets).select(
                F.array("item", "other").alias("items"), "baskets"
            )
        else:
            counts = _count_extended_itemsets(
                eligible_baskets,
                levels[-1],
                blocks,
                pages=math.ceil(itemset_count / PAGE_SETS),
            )
        levels.append(filter_frequent(counts))
    return union_by_name(levels)


def _count_pairs(baskets: DataFrame) -> DataFrame:
    pair_counter = partial(count_pairs, block_items=BLOCK_ITEMS)
    partial_counts = baskets.select("items").mapInArrow(
        pair_counter, "item string, other string, baskets bigint"
    )
    return partial_counts.groupBy("item", "other").agg(
        F.sum("baskets").alias("baskets")
    )


def _count_extended_itemsets(
    baskets: DataFrame, itemsets: DataFrame, blocks: int, pages: int
) -> DataFrame:
    """Count ``itemsets`` extended by one later item, cogrouping each basket block with each itemset page once."""
    pages = max(pages, baskets.sparkSession.sparkContext.defaultParallelism // blocks)

    def assign_bucket(num_buckets: int, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    basket_blocks = baskets.select(
        "items",
        assign_bucket(blocks, "basket").alias("block"),
        explode_buckets(pages).alias("page"),
    )
    itemset_pages = itemsets.select(
        "items",
        explode_buckets(blocks).alias("block"),
        assign_bucket(pages, "items").alias("page"),
    )
    return (
        basket_blocks.groupBy("block", "page")
        .cogroup(itemset_pages.groupBy("block", "page"))
        .applyInArrow(
            count_extensions, "prefix array<string>, other string, baskets bigint"
        )
        .groupBy(F.array_append("prefix", F.col("other")).alias("items"))
        .agg(F.sum("baskets").alias("baskets"))
    )
