"""Tests for pattern-based and randomness-based secret detection, including error rates. All keys are fake."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from mostrador.llm import randomness
from mostrador.llm.queries import secret_findings
from mostrador.llm.secret_scan import RandomnessCutoffs, scan_secrets, secret_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    documents,
    sha256,
    read_texts,
    with_edge_cases,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NAME_PARTS = "get set user account element document handler factory request buffer stream index value table".split()


def plain_spans(text):
    spans = [
        (match.start(), 0, "assign", match.end())
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        (match.start(), 1, "access", match.end())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        (match.start(), 2, "hex", match.end())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def random_keys(encoding, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(encoding.alphabet, k=length)) for _ in range(count)]


def test_secret_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *'PassWord|token|api_key|ſecret|toKen|=|: |"| |é😀|AKIA|ABCD1234'.split("|"),
        "0a1b" * 4,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]

    detected_spans = column(scan_secrets(documents(spark, texts)), "secret_spans")

    pattern_spans = [
        [tuple(span.values()) for span in spans if span["kind"] != "random"]
        for spans in detected_spans
    ]
    assert pattern_spans == list(map(plain_spans, texts))
    assert {kind for spans in pattern_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_secret_findings_query_reports_known_patterns_and_ignores_prose(
    spark, larger_dir
):
    for row, text in zip(
        collect_sorted_by_id(secret_findings(spark, larger_dir)),
        read_texts(larger_dir),
        strict=True,
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text)
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert (row["base_sha256"], row["spans"]) == (
            sha256(serialized_spans),
            serialized_spans,
        )


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
@pytest.mark.parametrize("length", [20, 64, 400])
def test_p_values_of_random_strings_are_approximately_uniform(encoding, length):
    p_values = np.array(
        [
            randomness.randomness_p_value(key, encoding)
            for key in random_keys(encoding, length, 500)
        ]
    )

    assert np.mean(p_values < 0.05) < 0.1
    assert 0.4 < np.mean(p_values < 0.5) < 0.6


def test_randomness_tests_detect_bias_runs_and_serial_correlation():
    uniform_probs = np.array([0.5, 0.5])
    sequence = np.arange(64)

    assert (
        randomness.uniformity_test(sequence // 60, uniform_probs)
        < 1e-6
        < randomness.uniformity_test(sequence % 2, uniform_probs)
    )
    assert (
        max(
            randomness.runs_test(sequence // 32, uniform_probs),
            randomness.runs_test(sequence % 2, uniform_probs),
        )
        < 1e-6
    )
    assert max(map(randomness.serial_correlation_test, (sequence, sequence * 0))) < 1e-6


def test_infers_smallest_matching_encoding():
    expected_encodings = dict(
        zip(
            "0a 0A Z7 z0 aZ a+1 a_1".split(),
            "hex hex base32 base36 base62 base64 base64url".split(),
        )
    )

    assert {
        token: randomness.infer_encoding(token).name for token in expected_encodings
    } == expected_encodings
    assert not any(
        map(randomness.infer_encoding, ["2024", "word", "WORD", "snake_case", "a/b_C"])
    )


def test_redacts_random_keys_but_not_identifiers(spark):
    rng = random.Random(1)
    keys = [
        key
        for encoding in randomness.ENCODINGS[1:]
        for length in (24, 43, 88)
        for key in random_keys(encoding, length, 20)
    ]
    identifiers = [
        "".join(map(str.title, rng.choices(NAME_PARTS, k=rng.randint(5, 9)))) + "2"
        for _ in range(400)
    ]

    redacted_texts = column(
        scan_secrets(
            documents(spark, [f"see {token} here" for token in keys + identifiers])
        ),
        "redacted_text",
    )

    assert redacted_texts[: len(keys)].count("see [SECRET] here") >= 0.95 * len(keys)
    assert sum(
        "[SECRET]" in text for text in redacted_texts[len(keys) :]
    ) <= 0.02 * len(identifiers)


def test_token_inside_pattern_match_is_not_also_reported_as_random():
    text = "token=9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"

    assert secret_spans(text, RandomnessCutoffs({})) == [
        ("assign", 0, 46),
        ("hex", 6, 46),
    ]


def test_scan_secrets_handles_edge_case_rows(spark):
    rows = collect_sorted_by_id(
        scan_secrets(
            with_edge_cases(
                documents(spark, ["é passwd: 'abcdefgh' é", *EDGE_CASE_TEXTS])
            )
        )
    )

    expected_edge_case_texts = [
        "[SECRET]" if text and text.isdigit() else text or ""
        for text in EDGE_CASE_TEXTS
    ]
    assert [row["redacted_text"] for row in rows] == [
        "é [SECRET]' é"
    ] * 2 + expected_edge_case_texts + ["é [SECRET]' é"]
    assert {row["count"] for row in rows} == {"extra"}
