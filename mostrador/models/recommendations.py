"""Item-based game recommendations from ownership co-occurrence.

The model is the conditional probability of owning one game given another, estimated from exact counts over all
customers. A customer's score for a candidate is the mean of those probabilities, one per owned game, and the
candidate's overall ownership rate. The model remains a DataFrame, and cost scales with owned games times candidates.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.cooccurrence import (
    count_cooccurrences,
    find_top_cooccurring_items,
)
from mostrador.operators.selection import union_by_name, top_per_group
from mostrador.operators.sizing import get_shuffle_partitions
from mostrador.plans.baskets import build_customer_baskets
from mostrador.plans.retail import Retail
from mostrador.storage.scratch import materialize

# Pseudocount added to each game's owner count so that a rarely sold game does not dominate its owners' scores.
SHRINKAGE = 5

# Fixed-point scale. Probabilities are summed as integers so that ties do not depend on row order.
_PRECISION = 10**12

# Per-task memory targets: owned games per customer block, and probability matrix cells per candidate page.
GAMES_PER_BLOCK = 500_000
PAGE_CELLS = 2_000_000

_SCORES_SCHEMA = "cliente_id string, juego_id string, puntaje double"


def recommend(sales: DataFrame, size: int, neighbours: int | None = None) -> DataFrame:
    """Return each customer's top ``size`` unpurchased games among those in ``sales``, breaking ties by game ID.

    Uses all game pairs unless ``neighbours`` limits each game to its nearest neighbours. Every customer block is
    scored against every candidate page using the final sort order, so block and page sizes do not affect the result.
    """
    baskets = build_customer_baskets(sales)
    games, pairs = count_cooccurrences(baskets)
    if neighbours is not None:
        games = games.withColumn("marks", F.lit(0))
        pairs = find_top_cooccurring_items(baskets, neighbours)
    n_customers, (n_games, total_owned) = (
        baskets.count(),
        games.agg(F.count("*"), F.sum("holders")).first(),
    )
    n_pages = max(math.ceil(n_games**2 / PAGE_CELLS), 1)
    parallelism = sales.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max((total_owned or 0) / GAMES_PER_BLOCK, parallelism / n_pages)
    )

    def hash_bucket(n_buckets: int, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def group_by_tile(df: DataFrame) -> GroupedData:
        n_partitions = max(
            n_blocks * n_pages, get_shuffle_partitions(sales.sparkSession)
        )
        return df.repartition(n_partitions, "block", "page").groupBy("block", "page")

    def score_tile(block: pa.Table, page: pa.Table) -> pa.Table:
        return _select_top_candidates(block, page, n_customers, size)

    grouped_pairs = pairs.groupBy("item", hash_bucket(n_pages, "other").alias("page"))
    paged_games = games.withColumn("page", explode_buckets(n_pages)).withColumn(
        "offered", hash_bucket(n_pages, "item") == F.col("page")
    )
    model = materialize(
        union_by_name(
            [
                paged_games,
                grouped_pairs.agg(
                    F.collect_list(F.struct("other", "baskets")).alias("shared")
                ),
            ]
        )
    )
    tiled_baskets = baskets.select(
        "*",
        hash_bucket(n_blocks, "basket").alias("block"),
        explode_buckets(n_pages).alias("page"),
    )
    scored_df = (
        group_by_tile(tiled_baskets)
        .cogroup(group_by_tile(model.withColumn("block", explode_buckets(n_blocks))))
        .applyInArrow(score_tile, _SCORES_SCHEMA)
    )
    top_games = top_per_group(
        scored_df, ["cliente_id"], [F.desc("puntaje"), F.asc("juego_id")], size
    )
    return top_games.select("cliente_id", "posicion", "juego_id", "puntaje")


def _select_top_candidates(
    baskets: pa.Table, page: pa.Table, n_customers: int, size: int
) -> pa.Table:
    """Return each customer's top candidates. ``page`` has a row per game, plus a ``shared`` row if it has pairs there."""
    games = page.filter(page["holders"].is_valid()).sort_by("item")
    candidates = games.filter(games["offered"])
    probabilities = _compute_ownership_probabilities(
        games, candidates, page.filter(page["shared"].is_valid())
    )
    popularity = candidates["holders"].to_numpy() / n_customers
    owned_games = pc.list_flatten(baskets["items"])
    row_indices = _lookup_game_indices(owned_games, games)
    column_indices = _lookup_game_indices(owned_games, candidates)
    top_indices = np.zeros((len(baskets), size), int)
    top_scores = np.full((len(baskets), size), -np.inf)
    for i, (start, end) in enumerate(
        pairwise([0, *np.cumsum(pc.list_value_length(baskets["items"]).to_numpy())])
    ):
        scores = (
            probabilities[row_indices[start:end]].sum(axis=0) / _PRECISION + popularity
        ) / (end - start + 1)
        owned_indices = column_indices[start:end]
        scores[owned_indices[owned_indices >= 0]] = -np.inf
        top_with_ties = np.flatnonzero(
            scores >= (np.partition(scores, -size)[-size] if size < len(scores) else 0)
        )
        ranked = top_with_ties[np.argsort(-scores[top_with_ties], kind="stable")[:size]]
        top_indices[i, : len(ranked)], top_scores[i, : len(ranked)] = (
            ranked,
            scores[ranked],
        )
    valid = np.nonzero(top_scores >= 0)
    id_columns = {
        "cliente_id": baskets["basket"].take(valid[0]),
        "juego_id": candidates["item"].take(top_indices[valid]),
    }
    return pa.table(id_columns | {"puntaje": top_scores[valid]})


def _compute_ownership_probabilities(
    games: pa.Table, candidates: pa.Table, pairs: pa.Table
) -> np.ndarray:
    """Return smoothed P(owns candidate | owns game) as a fixed-point matrix of ``games`` by ``candidates``."""
    cooccurrences = np.bitwise_count(
        games["marks"].to_numpy()[:, None] & candidates["marks"].to_numpy()
    ).astype(np.int64)
    other_items, pair_counts = pc.list_flatten(pairs["shared"]).flatten()
    row_indices = np.repeat(
        _lookup_game_indices(pairs["item"], games),
        pc.list_value_length(pairs["shared"]).to_numpy(),
    )
    cooccurrences[
        row_indices, _lookup_game_indices(other_items, candidates)
    ] += pair_counts.to_numpy()
    return (
        cooccurrences / (games["holders"].to_numpy()[:, None] + SHRINKAGE) * _PRECISION
    ).astype(np.int64)


def _lookup_game_indices(game_ids: pa.ChunkedArray, games: pa.Table) -> np.ndarray:
    return (
        pc.index_in(game_ids, games["item"].combine_chunks()).fill_null(-1).to_numpy()
    )


def game_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 10, 1),
    size: int = 10,
    neighbours: int | None = None,
) -> DataFrame:
    """Recommend games to each customer based on sales before ``cutoff``.

    Returns the top ``size`` games the customer had not yet bought, with their rank. Each owned game contributes to
    the scores of all co-occurring games, or only its nearest ``neighbours`` if specified.
    """
    sales = Retail(spark, data_dir).sales("cliente_id", "juego_id", "fecha")
    return recommend(sales.filter(F.col("fecha") < cutoff), size, neighbours)
