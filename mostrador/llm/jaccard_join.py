"""Exact Jaccard similarity self-join of documents on their word shingles, and the resulting connected components.

1. Documents with identical shingle sets are exact duplicates, represented by the one with the smallest id.
2. :mod:`~mostrador.llm.signature_screen` keeps the sets that share enough PartEnum signatures with other sets.
3. Signature buckets are merged into candidate *clusters* (column ``circle``), so every similar pair shares a cluster.
4. Sets are compared in *tiles* of bounded size, which emit one edge per set rather than all pairs. A small cluster is
   one tile. A large one is hash-partitioned into tiles twice, which connects many near-duplicates in linear time.
5. If a large cluster still has several components, the sets outside its largest component that share enough shingles
   to have a match are compared with the rest, tile by tile. This ensures no edge between components is missed.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.batches import (
    from_binary_array,
    from_list_array,
    offsets_to_parent_indices,
    apply_text_udf,
    run_starts,
    iter_slices,
)
from mostrador.llm.columns import broadcast_if_small, expand_struct
from mostrador.llm.partenum import PartEnum, compute_shingle_sets
from mostrador.llm.signature_screen import screen_sets, set_key
from mostrador.operators.graphs import connected_components
from mostrador.operators.selection import deduplicate_by_key
from mostrador.operators.skew import lookup_join
from mostrador.storage.scratch import materialize

# For tile sizing, each set counts as at least this many shingles; larger sets count in proportion to their size.
_SHINGLES_PER_SLOT = 1024
_COLUMN_CHUNK_SIZE = 4096
_PROFILE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "set_key": pa.int64()}
)
_SHINGLE_SET_TYPE = pa.struct({"digest": pa.binary(), "shingles": pa.binary()})


class _Candidates(NamedTuple):
    """Each row's set size, each document's canonical id (``original``), the candidate sets, and their clusters."""

    profiles: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame


def find_similarity_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_sets: int = 512
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labelling each connected component by its smallest id.

    A document's set is its distinct ASCII-lowercased shingles of ``width`` words; a shorter text is a single shingle.
    Two documents are linked if ``100 * intersection >= percent * union``. Null texts and texts without words have an
    empty set and no links. Rows with a null id have no links and a null component. For duplicate ids, the row with the
    largest set determines the links. Other columns are ignored. ``tile_sets`` affects task size but not the result.
    """
    return _assign_components(
        _find_candidates(docs, width, percent), percent, tile_sets
    )


def count_links(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_sets: int = 512
) -> DataFrame:
    """Extend :func:`find_similarity_groups` with ``n_links``, the count of other linked ids, exact duplicates included.

    The count is 0 for rows with a null id or no links, and equal for rows that share an id. Exact duplicates are
    counted without comparison, and each tile emits one subtotal per set rather than pairs. Unlike grouping, counting
    must compare all pairs of distinct sets in a cluster, so the tile count is quadratic in the cluster size.
    """
    candidates = _find_candidates(docs, width, percent)
    doc_counts_df = materialize(
        candidates.copies.groupBy(F.col("original").alias("id")).agg(
            F.count("*").alias("documents")
        )
    )

    def count_links_in_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, percent)

    assignments_df = materialize(
        _assign_all_pairs_tiles(candidates.members.join(doc_counts_df, "id"), tile_sets)
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("circle")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members_df = candidates.members.select(
        "id", "circle", F.collect_list("circle").over(preceding_window).alias("earlier")
    )
    tiles_df = broadcast_if_small(assignments_df).join(
        members_df.join(candidates.sets.select("id", "shingles"), "id"),
        ["id", "circle"],
    )
    subtotals_df = tiles_df.groupBy("circle", "row", "column").applyInArrow(
        count_links_in_tile, "id long, links long"
    )
    set_links_df = (
        subtotals_df.union(doc_counts_df.select("id", F.col("documents") - 1))
        .groupBy("id")
        .agg(F.sum("links"))
    )
    joined_df = lookup_join(
        candidates.copies,
        materialize(set_links_df.toDF("original", "n_links")),
        ["original"],
        ["id"],
    )
    doc_links_df = joined_df.select(F.col("id").alias("doc_id"), "n_links")
    return (
        _assign_components(candidates, percent, tile_sets)
        .join(doc_links_df, "doc_id", "left")
        .fillna({"n_links": 0})
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_similarity_groups`, unchanged.

    Rows with a null id and texts without words are kept. For duplicate ids, the row with the longest text is kept.
    """
    groups_df = find_similarity_groups(docs, width, percent).dropna(subset="doc_id")
    keep_flags_df = groups_df.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
    ).count()
    duplicates_df = materialize(
        keep_flags_df.filter(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_df = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids_df = duplicates_df.filter("stays").select("doc_id")
    if not repeated_ids_df.isEmpty():
        order_by = [F.length("row.text").desc(), F.to_json("row")]
        deduplicated_df = deduplicated_df.union(
            deduplicate_by_key(
                keyed_df.join(
                    broadcast_if_small(repeated_ids_df), "doc_id", "left_semi"
                ),
                ["doc_id"],
                order_by,
            )
        )
    return deduplicated_df.select("row.*")


def _find_candidates(docs: DataFrame, width: int, percent: int) -> _Candidates:
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must lie between 1 and 100, and width be at least 1")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    profiles_df = materialize(
        expand_struct(
            texts,
            apply_text_udf(partial(_compute_profiles, width=width), _PROFILE_TYPE),
        ).drop("text")
    )
    valid_df = profiles_df.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    deduplicated_df = deduplicate_by_key(
        valid_df, ["id"], [F.desc("n_shingles"), F.col("digest")]
    )
    canonical_df = materialize(
        deduplicated_df.groupBy("digest", "set_key").agg(F.min("id").alias("original"))
    )
    id_mapping_df = lookup_join(
        deduplicated_df.select("id", "digest"),
        canonical_df.drop("set_key"),
        ["digest"],
        ["id"],
    )

    scheme = PartEnum(percent)
    candidate_keys_df = screen_sets(
        texts, width, scheme, profiles_df.agg(F.sum("n_shingles")).first()[0] or 0
    )
    candidates_df = materialize(
        canonical_df.join(candidate_keys_df, "set_key", "left_semi").withColumnRenamed(
            "original", "id"
        )
    )
    sets_df = materialize(
        _build_shingle_sets(candidates_df.select("id", "digest"), texts, width)
    )
    return _Candidates(
        profiles_df,
        materialize(id_mapping_df.drop("digest")),
        sets_df,
        materialize(_build_candidate_clusters(sets_df, scheme)),
    )


def _assign_components(
    candidates: _Candidates, percent: int, tile_sets: int
) -> DataFrame:
    roots_df = _link_similar_sets(
        candidates.members, candidates.sets, percent, tile_sets
    ).toDF("original", "root")
    joined_df = lookup_join(candidates.copies, roots_df, ["original"], ["id"])
    components_df = joined_df.select(
        "id", F.coalesce("root", "original").alias("component_id")
    )
    component_id = F.coalesce("component_id", "id").alias("component_id")
    return candidates.profiles.join(components_df, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component_id
    )


def _build_shingle_sets(wanted: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return ``(id, shingles, size)`` for each ``(id, digest)`` in ``wanted``, packed as eight bytes per shingle."""
    selected_df = texts.join(
        broadcast_if_small(wanted.withColumnRenamed("digest", "wanted")), "id"
    ).distinct()
    sets_df = expand_struct(
        selected_df,
        apply_text_udf(partial(_pack_shingle_sets, width=width), _SHINGLE_SET_TYPE),
    ).filter("digest = wanted")
    return sets_df.select(
        "id", "shingles", (F.octet_length("shingles") / 8).cast("long").alias("size")
    )


def _build_candidate_clusters(sets_df: DataFrame, scheme: PartEnum) -> DataFrame:
    """Cluster the sets that must be compared with each other, returning ``(circle, id, size, popularity)``.

    Each signature bucket is assigned to the cluster of its smallest id, the pivot. Similar sets share ``need``
    signatures, so each can skip its ``need - 1`` largest buckets and still share a bucket. A pivot's cluster is then
    merged into the first cluster that contains the pivot, to avoid comparing the same near-duplicates once per pivot.
    """
    schema = "id long, band int, need int, signature long"
    signatures_df = sets_df.select("id", "shingles").mapInArrow(
        partial(_explode_signatures, scheme=scheme), schema
    )
    buckets_df = signatures_df.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("id").alias("pivot")
    )
    shared_signatures_df = lookup_join(
        signatures_df,
        materialize(buckets_df.filter("holders > 1")),
        ["signature"],
        ["id"],
    ).dropna(subset="pivot")
    band_window = Window.partitionBy("id", "band")
    ranked_df = (
        shared_signatures_df.groupBy("id", "band", "need", "holders", "pivot")
        .count()
        .withColumn(
            "rank",
            F.sum("count").over(
                band_window.orderBy(F.desc("holders"), F.desc("pivot"))
            ),
        )
        .withColumn(
            "popularity", F.sum(F.col("count") * F.col("holders")).over(band_window)
        )
    )
    pruned_df = materialize(
        ranked_df.filter("rank >= need")
        .groupBy("id", "pivot")
        .agg(F.max("popularity").alias("popularity"))
    )
    pivot_clusters_df = (
        pruned_df.groupBy("id").agg(F.min("pivot")).toDF("pivot", "home")
    )
    grouped_members = lookup_join(
        pruned_df, pivot_clusters_df, ["pivot"], ["id"]
    ).groupBy(F.coalesce("home", "pivot").alias("circle"), "id")
    return grouped_members.agg(F.max("popularity").alias("popularity")).join(
        sets_df.select("id", "size"), "id"
    )


def _link_similar_sets(
    members_df: DataFrame, sets_df: DataFrame, percent: int, tile_sets: int
) -> DataFrame:
    """Return ``(node, root)`` for each set that is connected to a set with a smaller id."""
    clusters_df = members_df.groupBy("circle").agg(
        _required_block_count(tile_sets).alias("blocks"),
        F.max_by("id", F.struct("popularity", "id")).alias("centre"),
        F.count("*").alias("members"),
    )
    members_df = materialize(
        lookup_join(members_df, clusters_df, ["circle"], ["id"]).filter("members > 1")
    )

    def find_edges_in_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_components(tile, percent)

    def find_edges(assignments_df: DataFrame) -> DataFrame:
        tiles = _join_shingles(materialize(assignments_df), sets_df).groupBy(
            "circle", "row", "column"
        )
        return materialize(tiles.applyInArrow(find_edges_in_tile, "src long, dst long"))

    roots_df = connected_components(find_edges(_assign_initial_tiles(members_df)))
    multi_block_df = members_df.filter("blocks > 1")
    if multi_block_df.isEmpty():
        return roots_df
    components_df = multi_block_df.join(
        roots_df.toDF("id", "root"), "id", "left"
    ).withColumn("root", F.coalesce("root", "id"))
    linkable_df = materialize(
        _filter_linkable_members(materialize(components_df), sets_df, percent)
    )
    edges_df = find_edges(
        _assign_remaining_tiles(linkable_df, _required_block_count(tile_sets))
    )
    return (
        roots_df
        if edges_df.isEmpty()
        else connected_components(edges_df.union(roots_df))
    )


def _join_shingles(df: DataFrame, sets_df: DataFrame) -> DataFrame:
    return broadcast_if_small(df).join(sets_df.select("id", "shingles"), "id")


def _required_block_count(tile_sets: int) -> Column:
    return F.ceil(
        F.sum(F.greatest(F.col("size") / _SHINGLES_PER_SLOT, F.lit(1))) / tile_sets
    )


def _block_id(block_count_col: str, deal: int = 0) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(deal)), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _assign_initial_tiles(members_df: DataFrame) -> DataFrame:
    """Hash-partition each cluster into tiles, twice if large. Replicate its most typical set to all first-pass tiles."""
    block_ids = F.when(
        F.col("id") == F.col("centre"), _all_block_ids("blocks")
    ).otherwise(F.array(_block_id("blocks")))
    first_pass_df = members_df.select(
        "circle", F.lit(0).alias("row"), F.explode(block_ids).alias("column"), "id"
    )
    return first_pass_df.union(
        members_df.filter("blocks > 1").select(
            "circle", F.lit(1), _block_id("blocks", deal=1), "id"
        )
    )


def _assign_all_pairs_tiles(members_df: DataFrame, tile_sets: int) -> DataFrame:
    """Assign sets to tiles, with one tile per block and one per pair of blocks in each cluster."""
    clusters_df = members_df.groupBy("circle").agg(
        _required_block_count(tile_sets).alias("blocks")
    )
    blocked_df = lookup_join(members_df, clusters_df, ["circle"], ["id"]).withColumn(
        "block", _block_id("blocks")
    )
    block_pairs_df = blocked_df.withColumn("other", F.explode(_all_block_ids("blocks")))
    tile_keys = [
        F.least("block", "other").alias("row"),
        F.greatest("block", "other").alias("column"),
    ]
    return block_pairs_df.select("circle", *tile_keys, "block", "id", "documents")


def _filter_linkable_members(
    members_df: DataFrame, sets_df: DataFrame, percent: int
) -> DataFrame:
    """Keep the members that share enough shingles with other components in their cluster to possibly link to one."""
    aggregations = [
        F.min("size").alias("smallest"),
        (F.min("root") != F.max("root")).alias("divided"),
    ]
    clusters_df = members_df.groupBy("circle").agg(*aggregations)
    members_df = materialize(
        lookup_join(members_df, clusters_df, ["circle"], ["id"]).filter("divided")
    )
    member_sets_df = materialize(
        _join_shingles(members_df.select("circle", "root", "id"), sets_df)
    )
    shingles_df = member_sets_df.mapInArrow(
        _explode_shingles, "id long, circle long, root long, shingle long"
    )
    shingle_flags_df = shingles_df.groupBy("circle", "shingle").agg(
        (F.min("root") != F.max("root")).alias("spread")
    )
    cross_component_df = lookup_join(
        shingles_df,
        materialize(shingle_flags_df.filter("spread")),
        ["circle", "shingle"],
        ["id"],
    ).filter("spread")
    overlaps_df = cross_component_df.groupBy("circle", "id").agg(
        F.count("*").alias("overlap")
    )
    min_match_size = F.greatest("smallest", F.floor(percent * F.col("size") / 100))
    can_meet_threshold = (100 + percent) * F.col("overlap") >= percent * (
        F.col("size") + min_match_size
    )
    return (
        members_df.join(overlaps_df, ["circle", "id"])
        .filter(can_meet_threshold)
        .select("circle", "root", "id", "size")
    )


def _assign_remaining_tiles(members_df: DataFrame, block_count: Column) -> DataFrame:
    """Build a tile grid per cluster: blocks of sets outside its largest component (rows) by blocks of all sets."""
    component_sizes_df = members_df.groupBy("circle", "root").count()
    largest_components_df = component_sizes_df.groupBy("circle").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest")
    )
    members_df = materialize(
        lookup_join(members_df, largest_components_df, ["circle"], ["id"])
    )
    is_outside_largest = F.col("root") != F.col("largest")
    grid_heights_df = (
        members_df.filter(is_outside_largest)
        .groupBy("circle")
        .agg(block_count.alias("rows"))
    )
    grids_df = grid_heights_df.join(
        members_df.groupBy("circle").agg(block_count.alias("columns")), "circle"
    )
    members_df = lookup_join(
        members_df, materialize(grids_df), ["circle"], ["id"]
    ).dropna(subset="rows")
    row_assignments_df = members_df.filter(is_outside_largest).select(
        "circle", _block_id("rows"), F.explode(_all_block_ids("columns")), "id"
    )
    column_assignments_df = members_df.select(
        "circle", F.explode(_all_block_ids("rows")), _block_id("columns"), "id"
    )
    return (
        row_assignments_df.union(column_assignments_df)
        .toDF("circle", "row", "column", "id")
        .distinct()
    )


def _compute_profiles(texts: pa.Array, width: int) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, width)
    return pa.array(
        [
            (len(shingles), xxhash.xxh3_128_digest(shingles), set_key(shingles))
            for shingles in shingle_sets
        ],
        _PROFILE_TYPE,
    )


def _pack_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(
        [
            (xxhash.xxh3_128_digest(shingles), shingles.tobytes())
            for shingles in compute_shingle_sets(texts, width)
        ],
        _SHINGLE_SET_TYPE,
    )


def _unpack_shingles(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = from_binary_array(packed)
    return offsets // 8, np.frombuffer(data, np.uint64)


def _iter_unpacked_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Unpack sets in slices with a bounded number of shingles, yielding ``(other columns, offsets, shingles)``."""
    for batch in batches:
        remaining = batch.drop_columns("shingles")
        for packed in iter_slices([batch["shingles"]]):
            yield remaining[: len(packed)], *_unpack_shingles(packed)
            remaining = remaining[len(packed) :]


def _explode_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    for rows, offsets, shingles in _iter_unpacked_slices(batches):
        signature_batch = scheme.sign(np.split(shingles, offsets[1:-1]))
        entries = rows.take(signature_batch.sets).append_column(
            "band", pa.array(signature_batch.bands, pa.int32())
        )
        entries = entries.append_column(
            "need", pa.array(signature_batch.needs, pa.int32())
        )
        yield entries.take(signature_batch.entries).append_column(
            "signature", pa.array(signature_batch.signatures)
        )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets, shingles in _iter_unpacked_slices(batches):
        yield rows.take(offsets_to_parent_indices(offsets)).append_column(
            "shingle", pa.array(shingles.view(np.int64))
        )


def _find_tile_components(tile: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each non-root set to the smallest id in its connected component within the tile."""
    ids = tile["id"].to_numpy()
    adjacency = _build_adjacency_matrix(tile, percent)
    roots, previous_roots = ids, None
    while not np.array_equal(roots, previous_roots):
        roots, previous_roots = (
            np.where(adjacency, roots, roots[:, None]).min(axis=1).clip(max=roots),
            roots,
        )
    return pa.table({"src": ids[roots != ids], "dst": roots[roots != ids]})


def _count_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """Sum the document counts of each set's matches. A pair counts only in one tile of its first shared cluster."""
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    pairing_keys = ids if tile["row"][0] == tile["column"][0] else blocks
    is_first_comparison = (pairing_keys[:, None] != pairing_keys) & (
        _compute_intersection_sizes(*from_list_array(tile["earlier"])) == 0
    )
    link_counts = (_build_adjacency_matrix(tile, percent) & is_first_comparison) @ tile[
        "documents"
    ].to_numpy()
    return pa.table({"id": ids[link_counts > 0], "links": link_counts[link_counts > 0]})


def _build_adjacency_matrix(tile: pa.Table, percent: int) -> np.ndarray:
    """Return a boolean matrix marking the pairs of distinct sets in a tile that meet the Jaccard threshold."""
    offsets, shingles = _unpack_shingles(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    overlaps = _compute_intersection_sizes(offsets, shingles)
    return 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)


def _compute_intersection_sizes(
    offsets: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes of distinct sets as ``M @ M.T`` for the incidence matrix of sets by shared shingles."""
    order = np.argsort(shingles)
    n_sets = len(offsets) - 1
    frequencies = np.diff(run_starts(shingles[order]), append=len(order))
    rows = offsets_to_parent_indices(offsets)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    for first_column in range(0, len(frequencies), _COLUMN_CHUNK_SIZE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _COLUMN_CHUNK_SIZE]
        )
        incidence = np.zeros(
            (n_sets, min(_COLUMN_CHUNK_SIZE, len(frequencies) - first_column)),
            np.float32,
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
