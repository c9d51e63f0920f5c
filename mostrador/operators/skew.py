"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.sizing import (
    get_target_partition_count,
    in_bounded_tasks,
    is_large,
    is_broadcastable,
    get_largest_input_bytes,
    get_shuffle_partitions,
)
from mostrador.storage.scratch import materialize

# Sample this many input bytes per shuffle partition; counts below the minimum are ignored as unreliable.
_INSPECTED_BYTES = 32 << 10
_MIN_SAMPLE_OCCURRENCES = 20
_MAX_HOT_KEYS = 1000
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16
# Maximum number of 64-bit words in the Bloom filter of duplicate keys, regardless of input size.
_BLOOM_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class HotKeys:
    """Hot key values, identified by ``key_hash``, with each one's estimated share of all rows."""

    key_hash: Column
    shares: dict[int, float]

    @property
    def matches(self) -> Column:
        """Whether a row's key is hot; never null."""
        return self.key_hash.isin(*self.shares)

    def salts(self, num_partitions: int) -> Column:
        """Return the number of salt buckets for a row's key: proportional to its share if hot, otherwise one."""
        salt_counts = [
            math.ceil(share * num_partitions * _SALTS_PER_PARTITION)
            for share in self.shares.values()
        ]
        salt_count_by_hash = F.map_from_arrays(
            F.lit(list(self.shares)).cast("array<bigint>"), F.lit(salt_counts)
        )
        return F.when(self.matches, salt_count_by_hash[self.key_hash]).otherwise(1)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    num_partitions: int | None = None,
) -> HotKeys | None:
    """Return the hot values of ``keys``, or ``None`` if there are none. ``num_partitions`` defaults to the session's.

    A key is hot if it alone would fill half a shuffle partition. Frequencies are estimated by sampling on the hash
    of ``row_id``, a filter that Spark pushes down below parsing and deduplication. The estimate only affects
    partitioning, and at most a thousand key hashes are collected to the driver.
    """
    if is_broadcastable(df):
        return None
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    sample_bytes = num_partitions * _INSPECTED_BYTES
    sample_fraction = sample_bytes / max(get_largest_input_bytes(df), sample_bytes)
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    top_counts = (
        df.filter(F.hash(*row_id) < int((sample_fraction - 0.5) * 2**32))
        .select(key_hash.alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("seen"))
        .orderBy(F.desc("seen"), F.asc_nulls_first("key"))
        .take(_MAX_HOT_KEYS + 1)
    )
    if not top_counts:
        return None
    total_row, *candidates = top_counts
    min_count = max(_MIN_SAMPLE_OCCURRENCES, total_row.seen / num_partitions / 2)
    shares = {
        key: count / total_row.seen for key, count in candidates if count >= min_count
    }
    return HotKeys(key_hash, shares) if shares else None


def repartition_for_grouping(
    df: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Repartition a large input by ``keys`` into partitions of bounded size, salting hot keys across several.

    A task that then groups by ``keys`` holds only its own groups, rather than nearly one group per input row.
    """
    hot_keys = find_hot_keys(df, keys, row_id) if is_large(df) else None
    if hot_keys is None:
        return in_bounded_tasks(df, *keys)
    return in_bounded_tasks(
        df,
        *keys,
        F.pmod(
            F.xxhash64(*row_id), hot_keys.salts(get_shuffle_partitions(df.sparkSession))
        ),
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Left-join ``facts`` to a ``dimension`` that has one row per join key. Null keys never match.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled: fact rows with a hot key,
    including null, are salted by ``row_id``, and only those keys' dimension rows are replicated.
    The salt is deterministic, so a retried task sends every row to the same partition.
    """
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), list(keys), "left")
    return salted_lookup_join(facts, dimension, keys, row_id)


def salted_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Perform a :func:`lookup_join` without a broadcast hint, regardless of the dimension's size."""
    facts, dimension, keys = _salt_join_inputs(
        facts, dimension, keys, row_id, get_shuffle_partitions(facts.sparkSession)
    )
    return facts.join(dimension, keys, "left").drop("_salt")


def sort_merge_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Perform a :func:`salted_lookup_join` as a sort-merge join, scaling the partition count with input size.

    By default, Spark assigns a task more compressed rows than it can sort in memory once they are widened.
    """
    num_partitions = max(
        get_target_partition_count(facts), get_target_partition_count(dimension)
    )
    facts, dimension, keys = _salt_join_inputs(
        facts, dimension, keys, row_id, num_partitions
    )
    # Rename last: if both sides end in a shuffle, Spark raises their partition count to the session's setting.
    key_aliases = {key: f"_other_{key}" for key in keys}
    dimension = (
        dimension.repartition(num_partitions, *keys)
        .withColumnsRenamed(key_aliases)
        .hint("merge")
    )
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return (
        facts.repartition(num_partitions, *keys)
        .join(dimension, join_conditions, "left")
        .drop(*key_aliases.values())
    )


def _salt_join_inputs(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    num_partitions: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and their join keys, adding ``_salt`` if any key is hot."""
    hot_keys = find_hot_keys(facts, keys, row_id, num_partitions)
    if hot_keys is None:
        return facts, dimension, list(keys)
    salt_count = hot_keys.salts(num_partitions)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(*row_id), salt_count).cast("int")
    )
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts, replicated_dimension, [*keys, "_salt"]


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate ``key``, including null. Hash collisions may add false positives.

    Only hashes are shuffled to detect duplicates. If the duplicate hashes are too many to broadcast, the most
    frequent are selected by a filter and bypass the join.
    """
    key_hash = F.xxhash64(key)
    duplicate_hashes = materialize(
        df.groupBy(key_hash.alias("_hash")).count().filter(F.col("count") > 1)
    )
    join_condition = key_hash == F.col("_hash")
    if is_broadcastable(duplicate_hashes):
        return df.join(F.broadcast(duplicate_hashes), join_condition, "left_semi")
    is_hot = key_hash.isin(
        [
            row["_hash"]
            for row in duplicate_hashes.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
        ]
    )
    return df.filter(is_hot).unionByName(
        df.filter(~is_hot).join(duplicate_hashes, join_condition, "left_semi")
    )


def split_duplicate_candidates(
    df: DataFrame, key: str, num_words: int = _BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique ``key`` and possible duplicates. Null is a regular key value.

    Only hashes are shuffled. Duplicate hashes are added to a Bloom filter of bounded size, which is broadcast. False
    positives increase as the filter fills, but a duplicate key is never classified as unique.
    Nearly all hashes are distinct, so they are counted only after the shuffle, in partitions of bounded size. Hot keys
    are known duplicates and bypass the shuffle.
    """

    def get_word_index(key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(num_words))

    def get_bitmask(key_hash: Column) -> Column:
        bit_positions = (
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in (40, 48, 56)
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    hash_expr = F.xxhash64(key)
    hash_col = F.col("_hash")
    keys_with_id = df.select(key, F.monotonically_increasing_id().alias("_place"))
    hot_keys = find_hot_keys(
        keys_with_id, [key], ["_place"], get_target_partition_count(df)
    )
    is_hot = hot_keys.matches if hot_keys else F.lit(False)
    hashes = in_bounded_tasks(
        df.filter(~is_hot).select(hash_expr.alias("_hash")), "_hash"
    )
    duplicate_hashes = hashes.groupBy("_hash").count().filter(F.col("count") > 1)
    bloom_filter = materialize(
        duplicate_hashes.groupBy(get_word_index(hash_col).alias("_word")).agg(
            F.bit_or(get_bitmask(hash_col)).alias("_bits")
        )
    )
    joined_df = df.join(
        F.broadcast(bloom_filter), get_word_index(hash_expr) == F.col("_word"), "left"
    )
    is_candidate = is_hot | F.col("_bits").bitwiseAND(
        get_bitmask(hash_expr)
    ).eqNullSafe(get_bitmask(hash_expr))
    return joined_df.filter(~is_candidate).select(*df.columns), joined_df.filter(
        is_candidate
    ).select(*df.columns)
