"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features.

The trees are trained with Spark ML and compiled to a single SQL expression. Features, rules and scores all use
built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.columns import (
    alias_columns,
    ascii_lower,
    join_lookup,
    matches,
    sample_by_hash,
    expand_struct,
)
from mostrador.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Hostname keywords for categories commonly excluded from training corpora.
BLOCKED_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SUFFIX_LABELS = (1, 2, 3)
_FOLDS = 5
_PRIOR_URLS = 10


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A SQL expression for the log-odds of blocking given a ``features`` array, plus host suffix statistics."""

    log_odds: str
    suffixes: DataFrame
    blocked_share: float


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def label_by_terms(pages: DataFrame, terms: Sequence[str] = BLOCKED_TERMS) -> DataFrame:
    """Return weak labels ``(url, blocked)`` for an unlabelled crawl: 1 if any word in the host is in ``terms``."""
    has_blocked_term = F.arrays_overlap(
        matches(extract_host(F.col("url")), "[a-z]+"), F.lit(list(terms))
    )
    return pages.select("url", has_blocked_term.cast("int").alias("blocked"))


def fit_url_model(
    labelled_df: DataFrame, max_rows: int = 100_000, trees: int = 15, depth: int = 4
) -> UrlModel:
    """Train on deduplicated ``(url, blocked)`` rows, ignoring null URLs and labels other than 0 or 1.

    Suffix statistics use all rows. The trees are trained on the ``max_rows`` rows with the smallest hashes, using
    out-of-fold statistics (folds are assigned by host) to prevent target leakage. With fewer than two classes, the
    model predicts the smoothed block rate for every URL. That rate is below 0.5 for empty input.
    """
    url, label = F.col("url"), F.col("label")
    df = labelled_df.select(url, F.col("blocked").cast("int").alias("label")).filter(
        url.isNotNull() & label.isin(0, 1)
    )
    df = materialize(df.distinct())
    n_total, n_blocked = df.agg(F.count("*"), F.count_if(label == 1)).first()
    prior = (n_blocked + 0.5) / (n_total + 2)
    fold = F.pmod(F.xxhash64(extract_host(url)), F.lit(_FOLDS)).cast("int")
    baseline = UrlModel(
        f"ln({prior / (1 - prior)!r}D)",
        materialize(_suffix_statistics(df, fold)),
        prior,
    )
    if n_blocked in (0, n_total):
        return baseline

    sample = materialize(sample_by_hash(df, F.xxhash64(url, label), max_rows))
    train_df = (
        materialize(_with_features(sample, baseline, fold))
        .coalesce(1)
        .sortWithinPartitions(url, label)
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, featureSubsetStrategy="0.7", seed=0
    )
    gbt_model = classifier.fit(
        train_df.select(array_to_vector(F.col("features")).alias("features"), label)
    )
    # Spark ML's margin is half of the log-odds.
    tree_exprs = [
        f"{2 * weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    ]
    return UrlModel(" + ".join(tree_exprs), baseline.suffixes, prior)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the URL is blocked when
    its score is at least ``threshold``. Null URLs are treated as empty strings.
    """
    url = F.col("url")
    added_columns = ["host", "path", "rule", "block_score", "verdict"]
    df = _with_features(
        pages.select(F.struct("*").alias("page"), url), model, F.lit(_FOLDS)
    )
    score = 1 / (1 + F.exp(-F.expr(model.log_odds)))
    df = df.select(
        "page",
        *alias_columns(
            {"host": extract_host(url), "path": extract_path(url), "block_score": score}
        ),
    )

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    matched_rule = F.coalesce(
        *map(match_rule, sorted_rules), F.lit(None).cast("array<string>")
    )
    prediction = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    classified_df = df.withColumns(
        {"rule": matched_rule[0], "verdict": F.coalesce(matched_rule[1], prediction)}
    )
    input_columns = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_columns
    ]
    return classified_df.select(*input_columns, *added_columns)


def lexical_features(url: Column) -> dict[str, Column]:
    """Return lexical feature expressions for a non-null URL, keyed by feature name."""
    host, path = extract_host(url), extract_path(url)
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def digit_ratio(part: Column) -> Column:
        return F.size(matches(part, "[0-9]")) / F.greatest(F.length(part), F.lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.size(matches(host, "[^.]+")),
        "path_depth": F.size(matches(path, "[^/]+")),
        "host_hyphens": F.size(matches(host, "-")),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.size(matches(query, "[^&;]+")),
        "query_length": F.length(query),
    }


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of a string in bits per character."""

    def compute_entropy(text: Column) -> Column:
        characters = F.array_distinct(matches(text, "(?s)."))
        probabilities = F.transform(
            characters,
            lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return F.transform(F.array(value), compute_entropy)[0]


def _host_suffix_hash(labels: int) -> Column:
    return F.xxhash64(
        F.lit(labels), F.substring_index(extract_host(F.col("url")), ".", -labels)
    )


def _suffix_statistics(df: DataFrame, fold: Column) -> DataFrame:
    """Count total and blocked URLs per host suffix: one entry per held-out fold, then one for all folds."""
    suffix = F.explode(F.array(*map(_host_suffix_hash, _SUFFIX_LABELS)))
    suffixes = df.select("label", fold.alias("fold"), suffix.alias("suffix"))
    fold_masks = [F.col("fold") != held_out for held_out in range(_FOLDS + 1)]
    counts = [
        F.array(F.count_if(mask), F.count_if(mask & (F.col("label") == 1)))
        for mask in fold_masks
    ]
    return suffixes.groupBy("suffix").agg(F.array(*counts).alias("counts"))


def _with_features(df: DataFrame, model: UrlModel, fold: Column) -> DataFrame:
    features = list(lexical_features(F.coalesce(F.col("url"), F.lit(""))).values())
    # Include the input partition ID in the salt so that duplicate URLs are also spread across tasks.
    salt = F.struct("url", F.spark_partition_id())
    for n_labels in _SUFFIX_LABELS:
        name = f"suffix_{n_labels}"
        df = join_lookup(
            df,
            model.suffixes.toDF("suffix", name),
            {"suffix": _host_suffix_hash(n_labels)},
            salt,
        )
        n_urls, n_blocked = (F.coalesce(F.col(name)[fold][i], F.lit(0)) for i in (0, 1))
        features += [
            F.log1p(n_urls),
            (n_blocked + _PRIOR_URLS * model.blocked_share) / (n_urls + _PRIOR_URLS),
        ]
    return expand_struct(
        df, F.struct(F.array(*features).cast("array<double>").alias("features"))
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume the next subtree from the ``lines`` of a Spark ML tree debug string and convert it to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(features[{feature}] <= {threshold}D, {left}, {right})"
