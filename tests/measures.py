"""Evaluation metrics for estimates and model outputs, computed without Spark against exact results or simple baselines."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd

from mostrador.specs import build_spec_sql
from tests.support import run_duckdb_query


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the SQL spec ``name`` in DuckDB and return the result as a pandas DataFrame."""
    return run_duckdb_query(data_dir, build_spec_sql(name)).to_pandas()


def segment_quality(segments_df: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of customers assigned to their nearest centroid, and the ratio of within-segment to total variance."""
    features = np.log1p(segments_df[["recencia", "compras", "gasto"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_df.segmento).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), centroids.index.get_indexer(segments_df.segmento)
    ]
    return (
        np.mean(assigned_sq_distances <= sq_distances.min(axis=1)),
        assigned_sq_distances.sum() / (features.to_numpy() ** 2).sum(),
    )


def recommendation_lift(
    recommendations_df: pd.DataFrame, data_dir: str, cutoff: date
) -> float:
    """Return the number of recommendations purchased on or after ``cutoff``, relative to a top-10 popularity baseline."""
    sales_df = run_reference_query(data_dir, "sales_clean").dropna(
        subset=["cliente_id", "juego_id", "fecha"]
    )
    owned_df = sales_df[sales_df.fecha < cutoff].drop_duplicates(
        ["cliente_id", "juego_id"]
    )
    held_out_purchases = set(
        sales_df[sales_df.fecha >= cutoff][["cliente_id", "juego_id"]].itertuples(
            index=False, name=None
        )
    )
    popular_games = (
        owned_df.groupby("juego_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    baseline = {
        (customer_id, game_id)
        for customer_id, owned_games in owned_df.groupby("cliente_id")
        .juego_id.agg(set)
        .items()
        for game_id in [
            game_id
            for game_id in popular_games[: len(owned_games) + 10]
            if game_id not in owned_games
        ][:10]
    }
    return len(
        held_out_purchases
        & set(zip(recommendations_df.cliente_id, recommendations_df.juego_id))
    ) / len(held_out_purchases & baseline)


def relative_rating_error(
    predictions_df: pd.DataFrame, data_dir: str, cutoff: date
) -> float:
    """Return the absolute error on held-out reviews, relative to a baseline that always predicts the training mean."""
    train_filter = (
        f"puntuacion BETWEEN 1 AND 5 AND try_cast(fecha AS DATE) < '{cutoff}'"
    )
    train_mean = run_duckdb_query(
        data_dir, f"SELECT avg(puntuacion) FROM resenas WHERE {train_filter}"
    )[0][0].as_py()
    valid_df = predictions_df[predictions_df.puntuacion.between(1, 5)]
    return (valid_df.puntuacion_estimada - valid_df.puntuacion).abs().sum() / (
        train_mean - valid_df.puntuacion
    ).abs().sum()


def relative_repurchase_error(predictions_df: pd.DataFrame) -> float:
    """Return the Brier score, relative to a baseline that always predicts the observed repurchase rate."""
    labels = predictions_df.recompro.astype(float)
    return ((predictions_df.probabilidad - labels) ** 2).mean() / labels.var(ddof=0)


def reference_pagerank(
    nodes: list, weights: dict[tuple, int], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving its linear system directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[node_index[source], node_index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, teleport_vector
            ),
        )
    )
