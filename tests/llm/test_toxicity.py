"""Tests for the factorization machine toxicity classifier on held-out rows. All insults and groups are fictional."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from mostrador.llm.factorization import FactorizationMachine, SparseFeatures
from mostrador.llm.queries import toxicity_scores
from mostrador.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    documents,
    generate_text,
    with_edge_cases,
    write_corpus,
)
from tests.support import table


def labels(spark, toxic_labels):
    return table(spark, "doc_id long, toxic int", enumerate(toxic_labels))


def generate_toxicity_texts(count):
    return [
        generate_text(seed, 60) + " Grobnik!" * (seed % 4 == 0) for seed in range(count)
    ]


def test_logit_sums_bias_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.arange(5), np.ones(5), rng.normal(size=5), rng.normal(size=(3, 5)), 0.3
    )
    values = rng.random(5)
    interaction_sum = sum(
        model.vectors[:, i] @ model.vectors[:, j] * values[i] * values[j]
        for i, j in combinations(range(5), 2)
    )

    (probability,) = model.probabilities(
        SparseFeatures(1, np.zeros(5, int), np.arange(5), values)
    )

    assert np.log(probability / (1 - probability)) == pytest.approx(
        0.3 + model.weights @ values + interaction_sum
    )


def test_learns_interactions_between_individually_uninformative_terms(spark):
    labels_by_pair = {
        "vermin zorgs": 1,
        "stinking blips": 1,
        "vermin blips": 0,
        "stinking zorgs": 0,
    }
    texts = [
        f"{generate_text(seed, 12)} {pair}"
        for seed, pair in enumerate([*labels_by_pair] * 250)
    ]
    toxic_labels = [*labels_by_pair.values()] * 250
    docs_df = documents(spark, texts)

    scores = column(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, labels(spark, toxic_labels[:800]))
        ),
        "score",
    )

    assert np.mean((np.array(scores) >= 0.7)[800:] == toxic_labels[800:]) >= 0.95


def test_toxicity_scores_query_separates_held_out_classes(spark, larger_dir):
    labels_by_id = dict(
        zip(
            *pq.read_table(f"{larger_dir}/labels.parquet", columns=["doc_id", "toxic"])
            .to_pydict()
            .values()
        )
    )

    rows = collect_sorted_by_id(toxicity_scores(spark, larger_dir))

    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    clean_scores, toxic_scores = (
        np.array(
            [
                row["score"]
                for row in rows
                if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) >= 0.9
    assert np.mean(toxic_scores >= 0.7) >= 0.7 and np.mean(clean_scores >= 0.7) <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    labels_by_id = {doc_id: int(doc_id % 4 == 0) for doc_id in range(90)}
    flipped_labels = {
        doc_id: label ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, label in labels_by_id.items()
    }

    data_dirs = [
        write_corpus(
            tmp_path_factory.mktemp("labels"),
            generate_toxicity_texts(90),
            toxic_labels,
            [],
        )
        for toxic_labels in (labels_by_id, flipped_labels)
    ]

    assert collect_sorted_by_id(
        toxicity_scores(spark, data_dirs[0])
    ) == collect_sorted_by_id(toxicity_scores(spark, data_dirs[1]))


def test_drops_long_text_with_trailing_insult_and_keeps_edge_case_texts(spark):
    toxic_labels = [int(doc_id % 4 == 0) for doc_id in range(198)] + [None, 7]
    model = fit_toxicity(
        with_edge_cases(documents(spark, generate_toxicity_texts(200))),
        labels(spark, toxic_labels),
    )
    docs_df = with_edge_cases(
        documents(spark, [generate_text(500, 30_000) + " “grobnik”", *EDGE_CASE_TEXTS])
    )

    assert collect_sorted_by_id(drop_toxic(docs_df, model)) == collect_sorted_by_id(
        docs_df.filter("doc_id > 0")
    )


def test_training_sample_is_capped_and_single_class_model_predicts_prior(spark):
    docs_df = documents(spark, [f"text {i:05d}" for i in range(50)])
    labels_df = labels(spark, [0] * 50)

    for sample_limit in ({"max_rows_per_class": 8}, {"max_bytes_per_class": 80}):
        scores = column(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels_df, **sample_limit)),
            "score",
        )
        assert scores == pytest.approx([1 / 10] * 50, abs=1e-3)
