"""Tests that approximate and iterative queries stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from mostrador.jobs.extracts import approx_unique_customers
from mostrador.plans.browsing import game_browse_rank
from mostrador.plans.estimates import approx_platform_overlap, approx_spend_quantiles
from mostrador.plans.quality import PROFILED_SOURCES, source_profile
from mostrador.specs import build_spec_sql
from tests.measures import reference_pagerank
from tests.rows import make_sale
from tests.support import (
    to_dicts,
    run_duckdb_query,
    read_source_rows,
    to_sorted_tuples,
    write_sources,
)

DATA_DIR_FIXTURES = ["sample_dir", "odd_dir", "empty_dir", "crowded_dir"]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write high-cardinality sales data with more distinct customers than a sketch can count exactly."""
    rng = random.Random(8)

    def make_random_sale(sale_id):
        customer_id = f"C{rng.randrange(90_000)}"
        sale_date = f"2024-0{rng.randint(3, 4)}-1{rng.randint(0, 1)}"
        price = str(rng.randint(1, 999))
        platform = rng.choice("AAB")
        return make_sale(
            str(sale_id),
            price,
            cliente_id=customer_id,
            fecha=sale_date,
            plataforma=platform,
        )

    return write_sources(
        tmp_path_factory.mktemp("crowded"),
        ventas=list(map(make_random_sale, range(120_000))),
    )


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, spec_name, *columns):
    return [
        tuple(row.values())
        for row in to_dicts(
            run_duckdb_query(data_dir, build_spec_sql(spec_name)).select(columns)
        )
    ]


def near(expected, scale=None):
    return pytest.approx(expected, abs=max(2, 0.05 * (scale or expected)))


def test_source_profile(spark, data_dir):
    rows_by_source = {
        source: read_source_rows(data_dir, source) for source in PROFILED_SOURCES
    }

    profile_rows = to_sorted_tuples(source_profile(spark, data_dir))

    assert len(profile_rows) == 26
    for source, column, *stats in profile_rows:
        values = [row[column] for row in rows_by_source[source]]
        blank_count = sum(
            isinstance(value, str) and not value.strip(" ") for value in values
        )
        assert stats == [
            len(values),
            values.count(None),
            blank_count,
            near(len(set(values) - {None})),
        ]


@pytest.mark.parametrize("data_dir", DATA_DIR_FIXTURES[:3], indirect=True)
def test_browse_rank(spark, data_dir):
    events = query_exact_rows(
        data_dir, "log_events", "actor", "ts", "num_linea", "objeto", "evento"
    )
    views = sorted(
        event[:4]
        for event in events
        if event[4] == "VIEW_GAME" and event[3] and event[0] != "SISTEMA"
    )
    edge_weights = Counter(
        (game, next_game)
        for (actor, ts, _, game), (next_actor, next_ts, _, next_game) in pairwise(views)
        if actor == next_actor
        and game != next_game
        and (next_ts - ts).total_seconds() <= 1800
    )
    scores = (
        reference_pagerank(sorted({view[3] for view in views}), edge_weights)
        if views
        else {}
    )

    assert to_sorted_tuples(game_browse_rank(spark, data_dir)) == [
        (
            game,
            sum(
                weight for (_, target), weight in edge_weights.items() if target == game
            ),
            pytest.approx(score, rel=1e-4),
        )
        for game, score in scores.items()
    ]
