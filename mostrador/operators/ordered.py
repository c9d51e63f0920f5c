"""Ranks, running totals and forward fills over ordered groups of any size.

A window function processes a whole group in one task. These operators range-partition the rows into slices of
similar size instead. Each slice gets its own window, and a one-row summary per slice supplies the contribution of
the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero
from mostrador.operators.skew import find_hot_keys
from mostrador.storage.scratch import materialize

_SLICE_COLUMN = "_slice"


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    *,
    share_ties: bool = False,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rank the rows of each group from 1; without ``keys`` all rows form one group. Keys must not be null.

    With ``share_ties``, rows that tie on ``order_by`` get the same rank, as in SQL ``RANK``. ``running`` maps output
    column names to the source columns of running totals, which include the current row.
    """
    running = running or {}
    sliced_df = _partition_by_range(df, keys, order_by)
    increments = {
        rank_col: F.lit(1),
        **{name: F.col(source) for name, source in running.items()},
    }
    slice_totals = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *(F.sum(increment).alias(name) for name, increment in increments.items())
    )
    offset_exprs = {
        f"_earlier_{name}": null_to_zero(
            F.sum(name).over(_preceding_rows_window(keys, [_SLICE_COLUMN]))
        )
        for name in increments
    }
    offsets = slice_totals.withColumns(offset_exprs).drop(*increments)

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_exprs = {
        rank_col: (F.rank() if share_ties else F.row_number()).over(slice_window),
        **{
            name: null_to_zero(F.sum(source).over(running_window))
            for name, source in running.items()
        },
    }
    return (
        sliced_df.withColumns(slice_exprs)
        .join(offsets, [*keys, _SLICE_COLUMN])
        .select(
            *df.columns,
            *(
                (F.col(name) + F.col(f"_earlier_{name}")).alias(name)
                for name in increments
            ),
        )
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    row_id: Sequence[str],
) -> DataFrame:
    """Add a column for each entry in ``values`` with its last non-null value in the group's preceding rows.

    Only hot keys are range-partitioned; the others use a regular window. Keys must not be null, and ``order_by``,
    which sorts ascending, must be unique within each group.
    """

    def build_fill_exprs(partition_cols: Sequence[str]) -> dict[str, Column]:
        return {
            name: F.last(value, ignorenulls=True).over(
                _preceding_rows_window(partition_cols, order_by)
            )
            for name, value in values.items()
        }

    hot_keys = find_hot_keys(df, keys, row_id)
    if hot_keys is None:
        return df.withColumns(build_fill_exprs(keys))

    df = materialize(df)
    sliced_df = _partition_by_range(df.filter(hot_keys.matches), keys, order_by)
    last_value_exprs = {
        f"_earlier_{name}": F.max_by(
            value, F.when(value.isNotNull(), F.struct(*order_by))
        )
        for name, value in values.items()
    }
    preceding_values = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(*(value.alias(name) for name, value in last_value_exprs.items()))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(
                    _preceding_rows_window(keys, [_SLICE_COLUMN])
                )
                for name in last_value_exprs
            }
        )
    )
    filled_hot_df = (
        sliced_df.withColumns(build_fill_exprs([*keys, _SLICE_COLUMN]))
        .join(preceding_values, [*keys, _SLICE_COLUMN])
        .select(
            *df.columns,
            *(F.coalesce(name, f"_earlier_{name}").alias(name) for name in values),
        )
    )
    return (
        df.filter(~hot_keys.matches)
        .withColumns(build_fill_exprs(keys))
        .unionByName(filled_hot_df)
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Spark resamples the range boundaries on each evaluation, so materialize to give both consumers the same slices.
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
