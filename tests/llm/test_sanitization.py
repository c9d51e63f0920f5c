"""Tests for detecting and sanitizing PII and quasi-identifiers. All names, addresses and numbers are fictional."""

from __future__ import annotations

import math
import random
import re

import pytest

from mostrador.llm.personal_data import personal_spans
from mostrador.llm.queries import personal_data_findings
from mostrador.llm.sanitization import SanitizationPolicy, measure_disclosure, sanitize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    documents,
    generate_text,
    sha256,
    read_texts,
    with_edge_cases,
)
from tests.support import to_sorted_tuples

EMAIL = "zq@mail.test"


def plain_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def build_corpus():
    """Return texts where Zorblat and Quillon occur only with the email, Harbour also occurs without it, and "quiet" shares Quillon's prefix."""
    texts_with_email = [
        f"write to Zorblat Quillon at {EMAIL} in Harbour {word}"
        for word in ("today", "soon")
    ]
    return texts_with_email + [
        f"write to quiet Harbour at noon today soon in {generate_text(seed, 20)}"
        for seed in range(7)
    ]


def test_pii_spans_match_reference_patterns():
    rng = random.Random(0)
    fragments = (
        "a|b.c|@|@x.y|.|-| |+1|(2)|4111|4111 1111 1111 1111|1.|0255.|256.|é".split("|")
    )
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(5000)]

    assert list(map(personal_spans, texts)) == list(map(plain_spans, texts))
    assert {kind for text in texts for kind, _, _ in plain_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_personal_data_query_reports_pii_and_ignores_clean_documents(spark, larger_dir):
    for row, text in zip(
        collect_sorted_by_id(personal_data_findings(spark, larger_dir)),
        read_texts(larger_dir),
        strict=True,
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text)
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row["base_sha256"] == sha256(serialized_spans)
        assert row["spans"].startswith(serialized_spans) and bool(row["spans"]) == bool(
            serialized_spans
        )


def test_disclosure_is_fraction_of_information_revealed(spark):
    disclosure_by_term = dict(
        to_sorted_tuples(measure_disclosure(documents(spark, build_corpus())))
    )

    assert (
        disclosure_by_term["zorblat"]
        == disclosure_by_term["zor*"]
        == disclosure_by_term["quillon"]
        == pytest.approx(1)
    )
    assert (
        disclosure_by_term["harbour"]
        == disclosure_by_term["qui*"]
        == pytest.approx(math.log((2 / 9) / (2 / 10)) / math.log(10 / 2))
    )
    assert not {"noon", "mail", "zq"} & disclosure_by_term.keys()


@pytest.mark.parametrize("near", [0, 5])
def test_disclosure_is_independent_of_distance_to_entity(spark, as_if_large, near):
    footer = f"{generate_text(99, 15)} {EMAIL}"
    texts_with_email = [
        f"Zorblat {generate_text(seed, 40)} {footer}" for seed in range(near, 10)
    ]
    texts_with_email += [
        f"{generate_text(seed, 40)} {footer} Zorblat {generate_text(seed, 3)}"
        for seed in range(near)
    ]
    texts_without_email = [
        f"{generate_text(seed, 40)} Quillon" for seed in range(10, 30)
    ]
    texts = [
        f"Quillon {text}" for text in [texts_with_email[0], *texts_with_email]
    ] + texts_without_email

    disclosure_by_term = dict(
        to_sorted_tuples(measure_disclosure(documents(spark, texts)))
    )

    assert disclosure_by_term["zorblat"] == pytest.approx(1)
    assert disclosure_by_term["quillon"] == pytest.approx(
        1 + math.log(11 / 31) / math.log(32 / 11)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1000])
def test_generalizes_or_removes_quasi_identifiers_even_without_entity(
    spark, as_if_large, max_broadcast_bytes
):
    disclosure_df = measure_disclosure(documents(spark, build_corpus()))
    docs_df = with_edge_cases(
        documents(spark, [build_corpus()[0], "ask ZORBLAT.", build_corpus()[2], None])
    )

    rows = collect_sorted_by_id(
        sanitize(docs_df, disclosure_df, max_broadcast_bytes=max_broadcast_bytes)
    )

    expected_text = "write to [REMOVED] qui* at [EMAIL] in Harbour today"
    assert [row["sanitized_text"] for row in rows] == [
        expected_text,
        expected_text,
        "ask [REMOVED].",
        build_corpus()[2],
        "",
        expected_text,
    ]
    spans = [tuple(span.values()) for span in rows[0]["private_spans"]]
    assert spans == [("email", 28, 40), ("removed", 9, 16), ("generalised", 17, 24)]


def test_custom_policy_redacts_protected_terms_and_generalizes_by_taxonomy(spark):
    taxonomy = {"insulin": "medicine", "aspirin": "medicine"}
    policy = SanitizationPolicy(
        frozenset({"diabetes"}), lambda term: taxonomy.get(term, term)
    )
    docs_df = documents(
        spark,
        [
            "takes insulin for diabetes",
            "Diabetes needs insulin",
            *["takes needs for aspirin"] * 9,
        ],
    )

    sanitized_texts = column(
        sanitize(docs_df, measure_disclosure(docs_df, policy), policy), "sanitized_text"
    )

    assert sanitized_texts[:3] == [
        "takes medicine for [ENTITY]",
        "[ENTITY] needs medicine",
        "takes needs for aspirin",
    ]


def test_disclosure_ignores_duplicates_and_sanitize_preserves_edge_case_texts(spark):
    docs_df = with_edge_cases(
        documents(spark, [build_corpus()[0]] * 5 + EDGE_CASE_TEXTS)
    )

    disclosure_df = measure_disclosure(docs_df)

    assert disclosure_df.isEmpty()
    assert column(sanitize(docs_df, disclosure_df), "sanitized_text")[6:-1] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
