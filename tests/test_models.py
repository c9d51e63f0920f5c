"""Tests that the models beat naive baselines on held-out data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import math
import random
from datetime import date
from functools import partial

import pytest

from mostrador.models.demand import aggregate_daily_units, demand_forecast
from mostrador.models.recommendations import game_recommendations, recommend
from mostrador.models.repeat_purchase import repeat_purchase_model
from mostrador.models.review_scores import review_score_model
from mostrador.models.segments import customer_segments
from tests import measures
from tests.plain_parsers import day
from tests.rows import make_game, make_review, make_sale
from tests.support import (
    LARGE_DATA_CONF,
    settings,
    read_source_rows,
    table,
    together,
    to_sorted_tuples,
    write_sources,
)

AUTUMN = date(2024, 10, 1)
DECEMBER = date(2024, 12, 1)

# Each model's prediction column and its inclusive lower and upper bounds.
MODEL_OUTPUT_RANGES = {
    customer_segments: ("segmento", 0, 4),
    game_recommendations: ("puntaje", 0, 1),
    demand_forecast: ("unidades_previstas", 0, 1e6),
    review_score_model: ("puntuacion_estimada", 1, 5),
    repeat_purchase_model: ("probabilidad", 0, 1),
}


def result(model, spark, data_dir):
    return model(spark, data_dir).toArrow().to_pandas()


def test_segments_are_compact_and_converged(spark, larger_dir):
    segments = result(customer_segments, spark, larger_dir)

    converged_fraction, unexplained_variance = measures.segment_quality(segments)

    assert set(segments.segmento) == set(range(5))
    assert converged_fraction >= 0.98 and unexplained_variance <= 0.3


def test_review_score_model_beats_mean_baseline(spark, larger_dir):
    assert (
        measures.relative_rating_error(
            result(review_score_model, spark, larger_dir), larger_dir, AUTUMN
        )
        <= 0.8
    )


def test_repeat_purchase_model_beats_base_rate(spark, larger_dir):
    assert (
        measures.relative_repurchase_error(
            result(repeat_purchase_model, spark, larger_dir)
        )
        <= 0.7
    )


@pytest.mark.parametrize("model", MODEL_OUTPUT_RANGES)
@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_predictions_stay_in_range_on_edge_case_or_empty_input(
    request, spark, folder, model
):
    column, lower_bound, upper_bound = MODEL_OUTPUT_RANGES[model]

    predictions = to_sorted_tuples(
        model(spark, request.getfixturevalue(folder)), column
    )

    assert bool(predictions) == (folder == "odd_dir")
    assert all(
        math.isfinite(value) and lower_bound <= value <= upper_bound
        for (value,) in predictions
    )


@pytest.mark.parametrize(
    "model, key",
    [
        (demand_forecast, ["categoria", "fecha"]),
        (repeat_purchase_model, ["cliente_id"]),
        (game_recommendations, ["cliente_id", "juego_id"]),
    ],
)
def test_sales_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, model, key
):
    pre_cutoff_sales = [
        row
        for row in read_source_rows(sample_dir, "ventas")
        if (day(row["fecha"]) or AUTUMN) < AUTUMN
    ]
    pre_cutoff_dir = write_sources(
        tmp_path,
        ventas=pre_cutoff_sales,
        catalogo_juegos=read_source_rows(sample_dir, "catalogo_juegos"),
    )

    def predict(data_dir):
        return {
            row[:-1]: row[-1]
            for row in to_sorted_tuples(
                model(spark, data_dir, cutoff=AUTUMN),
                *key,
                MODEL_OUTPUT_RANGES[model][0],
            )
        }

    full_predictions, pre_cutoff_predictions = together(
        partial(predict, sample_dir), partial(predict, pre_cutoff_dir)
    )

    assert full_predictions == pytest.approx(pre_cutoff_predictions, rel=1e-6)


def test_models_report_exact_features_and_labels(spark, tmp_path):
    sale_dates = {
        "C1": ["2024-09-01", "2024-09-30", "2024-12-31"],
        "C2": ["2024-09-21", "2025-01-01", None],
        "C3": [None],
    }
    sales = [
        make_sale(f"{customer}{sale_date}", cliente_id=customer, fecha=sale_date)
        for customer in sale_dates
        for sale_date in sale_dates[customer]
    ]
    data_dir = write_sources(tmp_path, ventas=sales)

    segment_rows, repurchase_rows = (
        to_sorted_tuples(model(spark, data_dir))
        for model in (customer_segments, repeat_purchase_model)
    )

    assert [row[:4] for row in segment_rows] == [("C1", 1, 3, 30.0), ("C2", 0, 2, 20.0)]
    assert [row[:4] for row in repurchase_rows] == [
        ("C1", 2, 1, True),
        ("C2", 1, 10, False),
    ]


@pytest.mark.parametrize(
    "sold_on, units", [("2024-11-30", 4), ("2024-11-30", -1), ("2024-11-01", 0)]
)
def test_forecast_handles_single_sale_history(spark, tmp_path, sold_on, units):
    data_dir = write_sources(
        tmp_path,
        ventas=[make_sale("V1", fecha=sold_on, cantidad=units)],
        catalogo_juegos=[make_game("J1")],
    )

    forecast = to_sorted_tuples(
        demand_forecast(spark, data_dir, days=2), "unidades_previstas"
    )

    assert forecast == [(pytest.approx(max(units, 0), abs=0.01),)] * 2


def test_predicted_score_depends_only_on_full_review_text(spark, tmp_path):
    comments_by_score = {5: "una maravilla", 1: "un desastre"}
    training = [
        make_review(f"R{score}", score, comentario=text)
        for score, text in comments_by_score.items()
    ] * 20
    suffixes = [(5, "una maravilla"), (1, "una maravilla"), (5, "un desastre")]
    held_out = [
        make_review(
            f"H{index}",
            score,
            fecha="2024-10-01",
            comentario="relleno " * 3000 + suffix,
        )
        for index, (score, suffix) in enumerate(suffixes)
    ]

    predictions = to_sorted_tuples(
        review_score_model(spark, write_sources(tmp_path, resenas=training + held_out))
    )

    positive_score, relabeled_positive_score, negative_score = (
        row[-1] for row in predictions
    )
    assert positive_score == relabeled_positive_score > negative_score


def test_daily_units_zero_fill_long_gaps(spark):
    history_df = table(
        spark,
        "fecha date, units long",
        [(date(2024, 8, 31), 5), (date(2024, 11, 30), 7)],
    )

    assert [
        units
        for _, units in to_sorted_tuples(
            aggregate_daily_units(history_df, DECEMBER).select("fecha", "units")
        )
    ] == [5, *[0] * 90, 7]


def test_rare_term_affects_prediction_with_large_vocabulary(spark, tmp_path):
    filler = " ".join(f"palabra{index}" for index in range(140_000))
    training = [
        make_review("R", score, comentario=text)
        for score in (1, 5)
        for text in (filler, f"raro{score}")
    ]
    held_out = [
        make_review(f"H{score}", fecha="2024-10-01", comentario=f"raro{score}")
        for score in (1, 5)
    ]

    low_score_row, high_score_row = to_sorted_tuples(
        review_score_model(spark, write_sources(tmp_path, resenas=training + held_out))
    )

    assert low_score_row[-1] < 2.9 and high_score_row[-1] > 3.1


@pytest.mark.parametrize("neighbours", [1, 30])
@pytest.mark.parametrize("plans", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_recommends_top_scoring_unowned_games(spark, neighbours, plans):
    libraries = {
        "all": "abcdef",
        "most": "abcde",
        "C1": "ab",
        "C2": "abc",
        "C3": "a",
        "C4": "ef",
        "C5": "f",
    }

    def count_owners(*games):
        return sum(set(games) <= set(library) for library in libraries.values())

    def get_nearest_neighbours(owned_game):
        return sorted(
            set("abcdef") - {owned_game},
            key=lambda other: (-count_owners(owned_game, other), other),
        )[:neighbours]

    def compute_score(library, game):
        probabilities = [
            count_owners(owned_game, game) / (count_owners(owned_game) + 5)
            for owned_game in library
            if game in get_nearest_neighbours(owned_game)
        ]
        return (count_owners(game) / len(libraries) + sum(probabilities)) / (
            len(library) + 1
        )

    purchases = [
        (customer, game) for customer in libraries for game in libraries[customer]
    ]
    sales_df = table(spark, "cliente_id string, juego_id string", purchases)

    with settings(spark, plans):
        actual = to_sorted_tuples(recommend(sales_df, 2, neighbours))

    assert actual == [
        (customer, rank, game, pytest.approx(compute_score(library, game), rel=1e-5))
        for customer, library in sorted(libraries.items())
        for rank, game in enumerate(
            sorted(
                set("abcdef") - set(library),
                key=lambda g: (-compute_score(library, g), g),
            )[:2],
            1,
        )
    ]


@pytest.mark.parametrize("page_cells", [10_000, 1_000_000])
def test_recommendations_count_every_pair_of_games(spark, monkeypatch, page_cells):
    monkeypatch.setattr(
        "mostrador.models.recommendations.PAGE_CELLS", page_cells, raising=False
    )
    rng = random.Random(0)
    games = [f"J{n:03d}" for n in range(220)]
    libraries = {f"C{n:02d}": set(rng.sample(games, 40)) for n in range(12)} | {
        "counter": set(games[5:])
    }
    owners = {
        game: {customer for customer in libraries if game in libraries[customer]}
        for game in set().union(*libraries.values())
    }

    def compute_score(library, game):
        scaled_probabilities = [
            int(
                len(owners[owned_game] & owners[game])
                / (len(owners[owned_game]) + 5)
                * 10**12
            )
            for owned_game in library
        ]
        return (
            sum(scaled_probabilities) / 10**12 + len(owners[game]) / len(libraries)
        ) / (len(library) + 1)

    sales_df = table(
        spark,
        "cliente_id string, juego_id string",
        [(customer, game) for game in owners for customer in owners[game]],
    )

    assert to_sorted_tuples(recommend(sales_df, 10)) == [
        (customer, rank, game, pytest.approx(compute_score(library, game)))
        for customer, library in sorted(libraries.items())
        for rank, game in enumerate(
            sorted(
                owners.keys() - library, key=lambda g: (-compute_score(library, g), g)
            )[:10],
            1,
        )
    ]
