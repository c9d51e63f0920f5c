"""Tests for URL parsing, rule precedence, and tree ensemble predictions on unseen hosts."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from mostrador.llm.columns import alias_columns
from mostrador.llm.queries import URL_RULES, url_verdicts
from mostrador.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.llm.corpus import (
    assert_no_udfs,
    collect_sorted_by_id,
    column,
    documents,
    generate_text,
    with_edge_cases,
)
from tests.support import to_dicts, table


def pages(spark, urls):
    return documents(spark, urls).withColumnRenamed("text", "url")


def make_labelled_urls_df(spark, rows):
    return table(spark, "url string, blocked int", rows)


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        make_labelled_urls_df(spark, [(None, 1), ("http://a.test/", None)])
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "https://WWW.Example.COM/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/a://b": ("net", "/es/a://b", "net/es/", "block"),
        "http://É.net/fr/\n1": ("É.net", "/fr/\n1", "net/fr/", "block"),
        "http://a.net/de/": ("a.net", "/de/", None, "allow"),
        "http://a.com?next=/en/": ("a.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }

    rows = collect_sorted_by_id(
        classify_urls(pages(spark, cases), untrained, URL_RULES)
    )

    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_block_rule_takes_precedence_on_equal_length(spark, untrained):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/x/")]

    assert column(
        classify_urls(pages(spark, ["http://a.org/x/"]), untrained, rules), "rule"
    ) == ["org/x/"]


def test_lexical_features_match_hand_computed_values(spark):
    url = "http://a-1.bb/x/y2?p=1&q#z"
    url_entropy = -sum(
        url.count(char) / 26 * math.log2(url.count(char) / 26) for char in set(url)
    )

    (row,) = to_dicts(
        pages(spark, [url]).select(alias_columns(lexical_features(F.col("url"))))
    )

    host_entropy = 4 / 6 * math.log2(6) + 2 / 6 * math.log2(3)
    assert list(row.values()) == pytest.approx(
        [26, 6, 5, 2, 2, 1, 3 / 26, 1 / 6, url_entropy, host_entropy, 2, 5]
    )


def test_model_generalizes_lexical_and_suffix_features_to_unseen_hosts(
    spark, as_if_large
):
    rng = random.Random(0)

    def make_example(seed):
        name = generate_text(seed, 3).replace(" ", "")
        kind = seed % 4
        random_url = (
            f"http://{name}-{rng.getrandbits(30)}.test/{rng.getrandbits(60):x}?a=1&b=2"
        )
        return [
            random_url,
            f"http://{name}.junk/news",
            *[f"http://{name}.test/news"] * 2,
        ][kind], int(kind < 2)

    train_rows = list(map(make_example, range(600)))
    test_rows = list(map(make_example, range(600, 800)))

    predictions_df = classify_urls(
        make_labelled_urls_df(spark, test_rows),
        fit_url_model(make_labelled_urls_df(spark, train_rows), max_rows=400, trees=6),
    )

    assert (
        sum(
            (row["verdict"] == "block") == row["blocked"]
            for row in to_dicts(predictions_df)
        )
        >= 196
    )
    assert_no_udfs(predictions_df)


def test_single_class_model_predicts_same_class_including_edge_case_rows(spark):
    model = fit_url_model(
        make_labelled_urls_df(spark, [(f"http://{i}.test/", 1) for i in range(5)])
    )

    rows = collect_sorted_by_id(
        classify_urls(
            with_edge_cases(
                pages(spark, ["http://a.test/", None, "http://" + "x/" * 100_000])
            ),
            model,
        )
    )

    assert [
        (row["doc_id"], row["verdict"], row["features"], row["odd.name"])
        for row in rows
    ] == [(doc_id, "block", "extra", "extra") for doc_id in (0, 0, 1, 2, None)]


def test_url_query_falls_back_to_model_when_no_rule_matches(spark, larger_dir):
    unmatched_rows = to_dicts(url_verdicts(spark, larger_dir).filter("rule IS NULL"))

    assert {row["verdict"] for row in unmatched_rows} == {"allow", "block"}
    assert all(
        (row["verdict"] == "block") == ("-" in row["host"]) for row in unmatched_rows
    )
