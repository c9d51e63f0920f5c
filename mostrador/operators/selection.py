"""Top-N selection, deduplication and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def ascending(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for ``columns`` with nulls last, including nulls inside arrays."""
    sort_exprs = []
    for name in columns:
        sort_key = F.col(name)
        if isinstance(df.schema[name].dataType, ArrayType):
            sort_key = F.transform(
                sort_key,
                lambda item: F.struct(
                    item.isNull().alias("missing"), item.alias("item")
                ),
            )
        sort_exprs.append(sort_key.asc_nulls_last())
    return sort_exprs


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "posicion",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1. Null is treated as a regular key value.

    Spark applies the limit on both sides of the shuffle, so each map task emits at most ``limit`` rows per group,
    regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep one row per key, chosen deterministically by ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )


def create_label_df(
    spark: SparkSession, labels: Iterable[str], label_col: str
) -> DataFrame:
    """Create one row per label. Union the result with the input of an aggregation to preserve empty groups."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )


def count_rows_by_label(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return the name and row count of each DataFrame, computed in a single job."""
    labelled_df = union_with_labels(
        {name: df.select(F.lit(1).alias(count_col)) for name, df in dfs.items()},
        label_col,
    )
    return (
        union_by_name(
            [labelled_df, create_label_df(labelled_df.sparkSession, dfs, label_col)]
        )
        .groupBy(label_col)
        .agg(F.count(count_col).alias(count_col))
    )
