"""Secret scanning: detect known credential formats and long strings that are indistinguishable from random.

Each candidate string gets a p-value from the tests in :mod:`mostrador.llm.randomness`. A small p-value marks the
string as structured and therefore harmless, so a false discovery is a secret left in the corpus. The
Benjamini-Hochberg procedure controls the false discovery rate over the whole corpus. It runs separately per encoding
and length band because the tests gain power with length, and each doubling of the length halves the allowed rate.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.batches import apply_text_udf
from mostrador.llm.columns import text_or_empty, expand_struct
from mostrador.llm.randomness import infer_encoding, randomness_p_value
from mostrador.llm.spans import SPANS_TYPE, Span, drop_nested_spans, replace_spans

# Known formats as (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_CANDIDATE_SUBPATTERNS = (
    r"[A-Za-z0-9]{20,}",
    r"[A-Za-z0-9+/]{20,}",
    r"[A-Za-z0-9_-]{20,}",
)
_MAX_LENGTH_BAND = 6
# P-values are rounded up into log-scale bins, which keeps the procedure valid and its histogram small.
_BINS_PER_HALVING = 4
_MAX_P_VALUE_BIN = 64 * _BINS_PER_HALVING
_TEST_RESULTS_TYPE = pa.list_(
    pa.struct(
        {
            "encoding": pa.string(),
            "band": pa.int32(),
            "step": pa.int32(),
            "digest": pa.binary(),
        }
    )
)
_FINDINGS_TYPE = pa.struct({"secret_spans": SPANS_TYPE, "redacted_text": pa.string()})


class Tested(NamedTuple):
    """A candidate's test result: encoding, length band, p-value bin (``step``) and identifying digest."""

    encoding: str
    band: int
    step: int
    digest: bytes


@dataclass(frozen=True)
class RandomnessCutoffs:
    """The first p-value bin considered harmless, per encoding and length band. Defaults to the maximum bin."""

    steps: Mapping[tuple[str, int], int]

    def is_random(self, result: Tested) -> bool:
        return result.step < self.steps.get(
            (result.encoding, result.band), _MAX_P_VALUE_BIN
        )


def fit_cutoffs(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> RandomnessCutoffs:
    """Fit cutoffs on all distinct candidates in the corpus; ``false_discovery_rate`` applies to the shortest band.

    Candidates are shuffled only as digests, and the driver collects one cutoff per encoding and length band.
    """
    test_results = docs.select(
        F.inline(apply_text_udf(_test_candidates, _TEST_RESULTS_TYPE))
    ).distinct()
    stratum_window = Window.partitionBy("encoding", "band")
    rank_fraction = F.sum("count").over(stratum_window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(stratum_window)
    p_value = F.pow(0.5, F.col("step") / _BINS_PER_HALVING)
    alpha = false_discovery_rate * F.pow(0.5, "band")
    histogram = (
        test_results.groupBy("encoding", "band", "step")
        .count()
        .withColumn("passes", p_value <= alpha * rank_fraction)
    )
    cutoff_bins = (
        histogram.filter("passes").groupBy("encoding", "band").agg(F.min("step"))
    )
    return RandomnessCutoffs(
        {
            (encoding, band): p_value_bin
            for encoding, band, p_value_bin in cutoff_bins.collect()
        }
    )


def scan_secrets(
    docs: DataFrame, cutoffs: RandomnessCutoffs | None = None
) -> DataFrame:
    """Add ``secret_spans`` and ``redacted_text``, in which each secret is replaced by a placeholder.

    Spans are sorted by start offset, then by kind: :data:`SECRET_PATTERNS` in order, then ``random`` for strings not
    nested in another span. A null or empty text gets no spans and an empty redacted text. If ``cutoffs`` are omitted,
    they are first fitted on ``docs``. No text is shuffled.
    """
    scanned = expand_struct(
        docs,
        apply_text_udf(
            partial(_scan_batch, cutoffs=cutoffs or fit_cutoffs(docs)), _FINDINGS_TYPE
        ),
    )
    return scanned.withColumn(
        "redacted_text", F.coalesce("redacted_text", text_or_empty())
    )


def secret_spans(text: str, cutoffs: RandomnessCutoffs) -> list[Span]:
    """Return the spans of the secrets in a text, sorted by start offset."""
    pattern_spans = [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    random_spans = [
        Span(RANDOM_KIND, start, end)
        for start, end, result in _find_candidates(text)
        if cutoffs.is_random(result)
    ]
    outer_random_spans = [
        span
        for span in drop_nested_spans(pattern_spans + random_spans)
        if span.kind == RANDOM_KIND
    ]
    return sorted(pattern_spans + outer_random_spans, key=lambda span: span.start)


def _find_candidates(text: str) -> Iterator[tuple[int, int, Tested]]:
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        token_spans = {
            submatch.span()
            for pattern in _CANDIDATE_SUBPATTERNS
            for submatch in re.finditer(pattern, match[0])
        }
        for start, end in token_spans:
            token = match[0][start:end]
            if encoding := infer_encoding(token):
                neg_log2_p = -math.log2(
                    randomness_p_value(token, encoding) or math.ulp(0)
                )
                p_value_bin = min(int(neg_log2_p * _BINS_PER_HALVING), _MAX_P_VALUE_BIN)
                band = min((len(token) // 32).bit_length(), _MAX_LENGTH_BAND)
                result = Tested(
                    encoding.name,
                    band,
                    p_value_bin,
                    xxhash.xxh3_64_digest(token.encode()),
                )
                yield match.start() + start, match.start() + end, result


def _prefilter_texts(texts: pa.Array, *patterns: str) -> list[str]:
    """Replace texts that match none of ``patterns`` with empty strings. Arrow checks this much faster than Python."""
    return pc.if_else(
        pc.match_substring_regex(texts, "|".join(patterns)), texts, ""
    ).to_pylist()


def _test_candidates(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            [result for _, _, result in _find_candidates(text)]
            for text in _prefilter_texts(texts, _CANDIDATE_PATTERN)
        ],
        _TEST_RESULTS_TYPE,
    )


def _scan_batch(texts: pa.Array, cutoffs: RandomnessCutoffs) -> pa.Array:
    findings = []
    for text in _prefilter_texts(
        texts,
        _CANDIDATE_PATTERN,
        *(pattern for pattern, _, _ in SECRET_PATTERNS.values()),
    ):
        spans = secret_spans(text, cutoffs)
        findings.append(
            (
                spans,
                replace_spans(text, spans, lambda _: PLACEHOLDER) if spans else None,
            )
        )
    return pa.array(findings, _FINDINGS_TYPE)
