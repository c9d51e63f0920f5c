"""Membership level history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.ordered import forward_fill, rank_rows
from mostrador.operators.selection import deduplicate_by_key, union_by_name


def build_membership_history(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one row per continuous period of a customer's level from the cleaned master and trimmed change records.

    The initial level from the master has a null start, and the current level has a null end. Changes with the same
    customer and arrival time are deduplicated to the last one. Null is treated as a level of its own.
    """
    level = F.col("nivel_membresia")
    deduped_changes = deduplicate_by_key(
        changes, ["cliente_id", "recibido"], [F.desc("entrega_id"), F.desc("posicion")]
    )
    level_records = union_by_name(
        [
            master.select("cliente_id", level),
            deduped_changes.select(
                "cliente_id", level, F.col("recibido").alias("desde")
            ),
        ]
    ).dropna(subset="cliente_id")
    fill_columns = {"before": F.struct(level)}
    with_previous = forward_fill(
        level_records, ["cliente_id"], ["desde"], fill_columns, ["cliente_id", "desde"]
    )
    period_starts = with_previous.filter(
        ~F.struct(level).eqNullSafe(F.col("before"))
    ).drop("before")
    versions = rank_rows(period_starts, ["cliente_id"], ["desde"], "version")
    period_ends = versions.select(
        "cliente_id",
        (F.col("version") - 1).alias("version"),
        F.col("desde").alias("hasta"),
    )
    periods = versions.join(
        period_ends.dropna(subset="hasta"), ["cliente_id", "version"], "left"
    )
    return periods.select(
        "cliente_id", F.col("version").cast("int"), level, "desde", "hasta"
    )
