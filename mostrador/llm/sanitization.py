"""Redact personal data and the terms that could disclose it (Sánchez and Batet, "C-sanitized", 2016).

Protected entities are the values detected by :mod:`mostrador.llm.personal_data` plus any caller-supplied words. An
entity c has information content ``IC(c) = -log p(c)``, of which a term t reveals ``PMI(c; t) = log p(c|t) / p(c)``.
Probabilities are estimated from document frequencies over the whole corpus. A term's *disclosure* is its maximum
PMI / IC ratio over all entities: 1 if it only ever occurs with that entity, 0 if they are independent.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mostrador.llm.batches import (
    ASCII_PUNCTUATION,
    apply_text_udf,
    iter_slices,
    split_words,
    valid_utf8_text,
)
from mostrador.llm.columns import (
    alias_columns,
    join_lookup,
    broadcast_if_small,
    row_join_keys,
    text_or_empty,
    expand_struct,
)
from mostrador.llm.personal_data import personal_spans
from mostrador.llm.spans import SPANS_TYPE, Span, drop_nested_spans, replace_spans
from mostrador.operators.skew import lookup_join
from mostrador.storage.scratch import materialize

ENTITY = "entity"
GENERALISED = "generalised"
REMOVED = "removed"
MAX_BROADCAST_BYTES = 8 << 20

_MAX_TERMS_IN_MEMORY = 500_000
_WORD_PATTERN = re.compile(r"[^\W_]+")
_ENTITIES_TYPE = pa.list_(pa.binary())
_MENTION_TYPE = pa.struct({"entity": pa.binary(), "own": pa.list_(pa.string())})
_CONTEXT_TYPE = pa.struct(
    {"terms": pa.list_(pa.string()), "mentions": pa.list_(_MENTION_TYPE)}
)
_FINDINGS_TYPE = pa.struct({"private_spans": SPANS_TYPE, "sanitized_text": pa.string()})


def truncated(term: str) -> str:
    """Generalise a term by truncation, which needs no taxonomy: ``90210`` becomes ``902*``."""
    return term[:3] + "*"


@dataclass(frozen=True)
class SanitizationPolicy:
    """Lowercase words to protect in addition to personal data, and the function used to generalise a term."""

    protected_words: frozenset[str] = frozenset()
    broader: Callable[[str], str] = truncated

    def entities(self, text: str) -> list[Span]:
        """Return the spans of protected entities: personal data ordered by kind, then protected words."""
        words = _WORD_PATTERN.finditer(text) if self.protected_words else ()
        protected_spans = [
            Span(ENTITY, *word.span())
            for word in words
            if word[0].lower() in self.protected_words
        ]
        return personal_spans(text) + protected_spans

    def terms(self, words: Collection[str]) -> set[str]:
        """Return the lowercased words and their generalisations. Disclosure is measured the same way for both."""
        lowercased = set(map(str.lower, set(words)))
        return lowercased.union(map(self.broader, lowercased))


def measure_disclosure(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    min_contexts: int = 2,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(term, disclosure)`` for terms that co-occur with the same entity in at least ``min_contexts`` contexts.

    A context is the set of a document's terms outside the entity's own mentions, at any distance. Only distinct
    contexts count towards the minimum, so exact duplicates are not mistaken for evidence. Every row counts as a
    document for the probabilities, including null and empty texts. Entities are counted by digest, and all counts are
    pre-aggregated. If the candidate terms fit in ``max_broadcast_bytes``, tasks count only those terms.
    """
    texts = docs.select(F.xxhash64(text_or_empty()).alias("text_hash"), "text")
    doc_entities = texts.select(
        "text_hash",
        F.explode(
            apply_text_udf(partial(_extract_entities, policy=policy), _ENTITIES_TYPE)
        ).alias("entity"),
    )
    mentions = materialize(doc_entities.groupBy("entity", "text_hash").count())
    entity_counts = mentions.groupBy("entity").agg(
        F.sum("count").alias("with_entity"), F.count("*").alias("texts")
    )
    entity_counts = materialize(entity_counts.where(F.col("texts") >= min_contexts))
    recurring_mentions = lookup_join(
        mentions, entity_counts, ["entity"], ["text_hash"]
    ).dropna(subset="with_entity")
    cooccurrences = _count_entity_contexts(recurring_mentions, texts, policy).select(
        "entity", "count", F.explode("wording").alias("term")
    )
    pair_counts = cooccurrences.groupBy("entity", "term").agg(
        F.sum("count").alias("together"), F.count("*").alias("wordings")
    )
    pair_counts = materialize(
        pair_counts.where(F.col("wordings") >= min_contexts).drop("wordings")
    )

    candidates = pair_counts.select("term").distinct()
    count_terms = partial(
        _count_terms,
        policy=policy,
        wanted=_broadcast_terms_if_small(candidates, max_broadcast_bytes),
    )
    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_terms, "term string, count long"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))
    term_counts = materialize(term_counts.join(candidates, "term", "left_semi"))
    pair_stats = lookup_join(
        materialize(lookup_join(pair_counts, term_counts, ["term"], ["entity"])),
        entity_counts,
        ["entity"],
        ["term"],
    )
    # Add one to the document count so that an entity present in every document has positive information content.
    information_content = F.log((docs.count() + 1) / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    return materialize(
        pair_stats.groupBy("term").agg(
            F.max(pmi / information_content).alias("disclosure")
        )
    )


def sanitize(
    docs: DataFrame,
    disclosure: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    threshold: float = 0.95,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``private_spans`` and ``sanitized_text``; a null or empty text gets no spans and an empty sanitised text.

    Each entity is replaced by its kind, e.g. ``[EMAIL]``. A word whose ``disclosure`` is at least ``threshold`` is
    generalised if its broader term is below the threshold, and removed otherwise. Spans list the entities first, then
    these words by start offset. Revealing terms are broadcast if they fit in ``max_broadcast_bytes``, otherwise joined.
    """
    revealing = disclosure.where(F.col("disclosure") >= threshold).select("term")
    if broadcast_terms := _broadcast_terms_if_small(revealing, max_broadcast_bytes):
        sanitized = expand_struct(
            docs,
            apply_text_udf(
                partial(_sanitize_batch, policy=policy, revealing=broadcast_terms),
                _FINDINGS_TYPE,
            ),
        )
    else:

        def sanitize_with_terms(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), term_lists.to_pylist())
            return pa.array(
                [
                    _sanitize_text(text, policy, set(doc_terms or ()))
                    for text, doc_terms in pairs
                ],
                _FINDINGS_TYPE,
            )

        docs_with_terms = join_lookup(
            docs,
            _terms_by_document(docs, revealing, policy),
            row_join_keys(),
            F.col("doc_id"),
        )
        sanitize_udf = F.arrow_udf(sanitize_with_terms, from_arrow_type(_FINDINGS_TYPE))
        sanitized = expand_struct(
            docs_with_terms, sanitize_udf(valid_utf8_text(), "private_spans")
        )
    return sanitized.withColumn(
        "sanitized_text", F.coalesce("sanitized_text", text_or_empty())
    )


def _broadcast_terms_if_small(terms: DataFrame, max_bytes: int) -> Broadcast | None:
    if (terms.agg(F.sum(F.octet_length("term"))).first()[0] or 0) > max_bytes:
        return None
    return terms.sparkSession.sparkContext.broadcast(
        frozenset(terms.toArrow()["term"].to_pylist())
    )


def _terms_by_document(
    docs: DataFrame, wanted: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Collect each document's ``wanted`` terms in ``private_spans``, a column the findings later overwrite."""

    def extract_term_lists(texts: pa.Array) -> pa.Array:
        return pa.array(_extract_terms(texts, policy), pa.list_(pa.string()))

    join_keys = list(row_join_keys())
    doc_terms = docs.select(*alias_columns(row_join_keys()), "text")
    doc_terms = doc_terms.select(
        *join_keys,
        F.explode(apply_text_udf(extract_term_lists, pa.list_(pa.string()))).alias(
            "term"
        ),
    )
    matched = lookup_join(
        doc_terms, wanted.withColumn("wanted", F.lit(True)), ["term"], join_keys
    ).where("wanted")
    return materialize(
        matched.groupBy(join_keys).agg(F.collect_set("term").alias("private_spans"))
    )


def _count_entity_contexts(
    mentions: DataFrame, texts: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return context counts as ``(entity, wording, count)``. Only texts that appear in ``mentions`` are tokenized."""

    def extract_contexts(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_context(text, policy) for text in text_batch.to_pylist()],
            _CONTEXT_TYPE,
        )

    entities_by_text = materialize(
        mentions.groupBy("text_hash").agg(F.collect_list("entity").alias("wanted"))
    )
    matched_texts = texts.join(
        broadcast_if_small(entities_by_text.select("text_hash")),
        "text_hash",
        "left_semi",
    )
    distinct_texts = (
        matched_texts.groupBy("text_hash", "text")
        .count()
        .join(entities_by_text, "text_hash")
    )
    contexts = expand_struct(
        distinct_texts, apply_text_udf(extract_contexts, _CONTEXT_TYPE)
    )
    matched_mentions = F.filter(
        "mentions", lambda mention: F.array_contains("wanted", mention["entity"])
    )
    exploded = contexts.select("terms", "count", F.inline(matched_mentions))
    return exploded.groupBy(
        "entity", F.array_except("terms", "own").alias("wording")
    ).agg(F.sum("count").alias("count"))


def _extract_entities(texts: pa.Array, policy: SanitizationPolicy) -> pa.Array:
    return pa.array(
        [list(_find_mentions(text, policy)) for text in texts.to_pylist()],
        _ENTITIES_TYPE,
    )


def _find_mentions(text: str, policy: SanitizationPolicy) -> dict[bytes, list[Span]]:
    """Return the mention spans in a text, grouped by entity digest."""
    mentions: dict[bytes, list[Span]] = defaultdict(list)
    for span in policy.entities(text):
        normalized = re.sub(r"[ ()-]", "", text[span.start : span.end].lower())
        mentions[xxhash.xxh3_128_digest(normalized.encode())].append(span)
    return mentions


def _extract_context(
    text: str, policy: SanitizationPolicy
) -> tuple[list[str], list[tuple[bytes, list[str]]]]:
    """Return a text's distinct terms and, for each entity, the terms that occur only within its mentions."""

    def count_occurrences(matches: Iterable[re.Match]) -> Counter[str]:
        lowercased = [word[0].lower() for word in matches]
        return Counter(chain(lowercased, map(policy.broader, lowercased)))

    def find_exclusive_terms(spans: list[Span]) -> list[str]:
        word_indices: set[int] = set()
        for _, start, end in spans:
            first_index = bisect_right(words, start, key=re.Match.end)
            word_indices.update(
                range(first_index, bisect_left(words, end, key=re.Match.start))
            )
        return [
            term
            for term, count in count_occurrences(words[i] for i in word_indices).items()
            if count == term_counts[term]
        ]

    words = list(_WORD_PATTERN.finditer(text))
    term_counts = count_occurrences(words)
    mentions = [
        (entity, find_exclusive_terms(spans))
        for entity, spans in _find_mentions(text, policy).items()
    ]
    return sorted(policy.terms([word[0] for word in words])), mentions


def _extract_terms(
    texts: pa.Array, policy: SanitizationPolicy, wanted: frozenset[str] | None = None
) -> list[set[str]]:
    """Return each text's terms, limited to ``wanted`` if given. Python processes each distinct token only once."""
    terms_by_text: list[set[str]] = [set() for _ in texts]
    if wanted is not None and not wanted:
        return terms_by_text
    tokens = split_words(texts, ASCII_PUNCTUATION)
    terms_by_code: dict[int, list[str]] = defaultdict(list)
    for code, token in enumerate(tokens.distinct.to_numpy(False)):
        for word in (
            (token.lower(),)
            if token.isalnum()
            else map(str.lower, _WORD_PATTERN.findall(token))
        ):
            for term in (word, policy.broader(word)):
                if wanted is None or term in wanted:
                    terms_by_code[code].append(term)
    match_indices = np.flatnonzero(np.isin(tokens.codes, list(terms_by_code)))
    for doc_terms, codes in zip(
        terms_by_text,
        np.split(
            tokens.codes[match_indices],
            np.searchsorted(match_indices, tokens.offsets[1:-1]),
        ),
    ):
        doc_terms.update(*map(terms_by_code.get, set(codes.tolist())))
    return terms_by_text


def _count_terms(
    batches: Iterator[pa.RecordBatch],
    policy: SanitizationPolicy,
    wanted: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term: one batch per task, with early flushes to bound memory use."""
    counts: Counter[str] = Counter()

    def build_counts_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "term": pa.array(counts, pa.string()),
                "count": pa.array(counts.values(), pa.int64()),
            }
        )

    for texts in iter_slices(batch["text"] for batch in batches):
        counts.update(
            chain.from_iterable(_extract_terms(texts, policy, wanted and wanted.value))
        )
        if len(counts) > _MAX_TERMS_IN_MEMORY:
            yield build_counts_batch()
            counts.clear()
    yield build_counts_batch()


def _sanitize_batch(
    texts: pa.Array, policy: SanitizationPolicy, revealing: Broadcast
) -> pa.Array:
    pairs = zip(texts.to_pylist(), _extract_terms(texts, policy, revealing.value))
    return pa.array(
        [_sanitize_text(text, policy, doc_terms) for text, doc_terms in pairs],
        _FINDINGS_TYPE,
    )


def _sanitize_text(
    text: str, policy: SanitizationPolicy, revealing: set[str]
) -> tuple[list[Span], str | None]:
    spans = policy.entities(text)
    if revealing:
        term_spans = [
            Span(
                REMOVED if policy.broader(term) in revealing else GENERALISED,
                *word.span(),
            )
            for word in _WORD_PATTERN.finditer(text)
            if (term := word[0].lower()) in revealing
        ]
        spans += [
            span
            for span in drop_nested_spans(spans + term_spans)
            if span.kind in (REMOVED, GENERALISED)
        ]

    def get_replacement(span: Span) -> str:
        if span.kind == GENERALISED:
            return policy.broader(text[span.start : span.end].lower())
        return f"[{span.kind.upper()}]"

    return spans, replace_spans(text, spans, get_replacement) if spans else None
