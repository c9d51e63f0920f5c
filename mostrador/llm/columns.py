"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.skew import lookup_join
from mostrador.operators.types import named

MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_join_keys() -> dict[str, Column]:
    """Return non-null join keys that identify rows by id and text, so duplicate texts are distinguished by id."""
    return {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64(text_or_empty())}


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element when it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df`` as top-level columns, replacing any with the same name.

    The struct goes through ``explode`` so that a downstream filter on one of its fields does not re-evaluate it.
    """
    temp_name = "_record" + "_" * max(map(len, df.columns))
    struct_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: dict[str, Column], salt_col: Column
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must be unique on ``join_keys``, and add its non-key columns.

    A small lookup table is broadcast. Otherwise, hot keys are salted with ``salt_col`` to spread them across tasks.
    """
    lookup_columns = [name for name in lookup_df.columns if name not in join_keys]
    alias_to_name = {
        f"_{index}": name
        for index, name in enumerate(df.columns)
        if name.lower() not in lookup_columns
    }
    columns = (
        {alias: named(name) for alias, name in alias_to_name.items()}
        | join_keys
        | {"_spread": salt_col}
    )
    joined_df = lookup_join(
        df.select(alias_columns(columns)), lookup_df, list(join_keys), ["_spread"]
    )
    return joined_df.select(
        *(F.col(alias).alias(name) for alias, name in alias_to_name.items()),
        *lookup_columns,
    )


def sample_by_hash(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the smallest 64-bit ``row_hash``, independently of row order.

    A pre-filter sends only about ``2 * limit`` rows to the task that applies the limit, regardless of the task count.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width keys if it is small, to avoid shuffling the texts."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df
