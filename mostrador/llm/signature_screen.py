"""Prefilter for the Jaccard join: find the few sets that share enough signatures to be similar to another set.

This is the only stage that shuffles data for every signature in the corpus, so signatures are packed into one array
per shard and truncated to the bits not used for sharding. Once a signature is known to be shared, it is counted
locally for its owners and forwarded once without them, so no task collects all the owners of a hot signature.
Hash collisions and duplicates can only increase a count, so the filter has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.batches import (
    to_list_array,
    from_list_array,
    release_memory,
    run_starts,
    iter_slices,
    valid_utf8_text,
)
from mostrador.llm.partenum import PartEnum, compute_shingle_sets
from mostrador.operators.sizing import get_shuffle_partitions

_SIGNATURES_PER_SHARD = 2_000_000
_NO_OWNER = -1
_NO_SIGNATURES = pa.nulls(1, pa.list_(pa.int32()))
# `amounts` holds each owner's signature count or, when `signatures` is null, the number of matches it still requires.
_SHARD_MESSAGE_SCHEMA = (
    "shard long, holders array<long>, amounts array<int>, signatures array<int>"
)
_SHARED_COUNTS_SCHEMA = "holder long, shared long, need long"


def set_key(shingles: np.ndarray) -> int:
    """Hash a shingle set to a key, reserving the lowest bit to distinguish the set's two entries."""
    return xxhash.xxh3_64_intdigest(shingles) >> 2 << 1


def screen_sets(
    docs: DataFrame, width: int, scheme: PartEnum, n_shingles: int
) -> DataFrame:
    """Return the ``set_key`` of each set that may be similar to a different set; ``n_shingles`` sizes the shards."""
    estimated_signatures = n_shingles * scheme.signatures_per_shingle()
    n_shards = max(
        math.ceil(estimated_signatures / _SIGNATURES_PER_SHARD),
        get_shuffle_partitions(docs.sparkSession),
    )
    messages = docs.select(valid_utf8_text()).mapInArrow(
        partial(_shard_signatures, width=width, scheme=scheme, shards=n_shards),
        _SHARD_MESSAGE_SCHEMA,
    )
    shared_counts = (
        messages.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_count_shared_signatures, _SHARED_COUNTS_SCHEMA)
    )
    candidates = (
        shared_counts.groupBy("holder")
        .agg((F.sum("shared") >= F.min("need")).alias("passed"))
        .filter("passed")
    )
    return candidates.select(F.col("holder").bitwiseAND(~1).alias("set_key"))


def _deduplicate_signatures(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct signatures, each one's sole owner (or ``_NO_OWNER``), and the owners of shared signatures."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = signatures[1:] != signatures[:-1]
    group_ids = np.cumsum(is_first, out=order) - 1
    is_shared = np.zeros(np.count_nonzero(is_first), bool)
    is_shared[group_ids[1:][~is_first[1:] & (owners[1:] != owners[:-1])]] = True
    matched_owners = owners[is_shared[group_ids] & (owners != _NO_OWNER)]
    sole_owners = owners[is_first]
    sole_owners[is_shared] = _NO_OWNER
    return signatures[is_first], sole_owners, matched_owners


def _shard_signatures(
    batches: Iterator[pa.RecordBatch], width: int, scheme: PartEnum, shards: int
) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, yield one message with the matches still required and a signature message per shard."""
    for texts in iter_slices(batch["text"] for batch in batches):
        sets_by_key = {
            set_key(shingles): shingles
            for shingles in compute_shingle_sets(texts, width)
        }
        signature_batch = scheme.sign(list(sets_by_key.values()))
        if not len(signature_batch.sets):
            continue
        owners = (
            np.array(list(sets_by_key))[signature_batch.sets]
            | signature_batch.bands & 1
        )
        signatures, entries, matched_entries = _deduplicate_signatures(
            signature_batch.signatures, signature_batch.entries
        )
        required_matches = signature_batch.needs - np.bincount(
            matched_entries, minlength=len(owners)
        )
        yield _build_shard_messages(
            owners[:1] // 2 % shards,
            np.array([0, len(owners)]),
            owners,
            required_matches,
            _NO_SIGNATURES,
        )

        sort_keys = (signatures >> 32) % shards << 32 | entries + 1
        order = np.argsort(sort_keys)
        run_offsets = np.append(run_starts(sort_keys[order]), len(order))
        run_shards = sort_keys[order[run_offsets[:-1]]] >> 32
        run_owners = np.append(owners, _NO_OWNER)[entries[order[run_offsets[:-1]]]]
        shard_offsets = np.append(run_starts(run_shards), len(run_shards))
        payload = to_list_array(
            run_offsets[shard_offsets], signatures[order].astype(np.int32)
        )
        yield _build_shard_messages(
            run_shards[shard_offsets[:-1]],
            shard_offsets,
            run_owners,
            np.diff(run_offsets),
            payload,
        )


def _build_shard_messages(
    shards: np.ndarray,
    offsets: np.ndarray,
    owners: np.ndarray,
    counts: np.ndarray,
    signatures: pa.Array,
) -> pa.RecordBatch:
    list_columns = {
        "holders": to_list_array(offsets, owners),
        "amounts": to_list_array(offsets, counts.astype(np.int32)),
    }
    return pa.record_batch({"shard": shards, **list_columns, "signatures": signatures})


def _count_shared_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each owner's shared signatures within a shard, and pass through the required match counts."""
    signatures = [np.zeros(0, np.int32)]
    owners = [np.zeros(0, np.int64)]
    n_buffered = 0

    def compact_and_count() -> pa.RecordBatch:
        distinct_signatures, sole_owners, matched_owners = _deduplicate_signatures(
            np.concatenate(signatures), np.concatenate(owners)
        )
        signatures[:], owners[:] = [distinct_signatures], [sole_owners]
        owner_ids, shared_counts = np.unique(matched_owners, return_counts=True)
        return pa.record_batch(
            {
                "holder": owner_ids,
                "shared": shared_counts,
                "need": pa.nulls(len(owner_ids), pa.int64()),
            }
        )

    for batch in batches:
        requirement_rows = batch.filter(batch["signatures"].is_null())
        signature_rows = batch.filter(batch["signatures"].is_valid())
        required_matches = from_list_array(requirement_rows["amounts"])[1].astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "holder": requirement_rows["holders"].flatten(),
                "shared": np.zeros_like(required_matches),
                "need": required_matches,
            }
        )
        signatures.append(from_list_array(signature_rows["signatures"])[1])
        owners.append(
            np.repeat(
                from_list_array(signature_rows["holders"])[1],
                from_list_array(signature_rows["amounts"])[1],
            )
        )
        n_buffered += len(owners[-1])
        if n_buffered > 2 * _SIGNATURES_PER_SHARD:
            n_buffered = 0
            yield compact_and_count()
    yield compact_and_count()
    del signatures[:], owners[:]
    release_memory()
