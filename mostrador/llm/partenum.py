"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are compared within size bands, where a Jaccard threshold implies a Hamming distance of at most k shingles.
Shingles are hash-partitioned into groups, and each group into parts. A signature hashes all but a few parts of one
group, and every such subset of parts is enumerated. If two sets have d differences within a group, they share at least
``omitted + 1 - d`` of its signatures, so enough groups guarantee a match. Using 25% more groups than that guarantees
many matches, so pairs that share only a footer or boilerplate phrase are pruned before comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mostrador.llm.batches import (
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BAND = 8
_BAND_GROWTH = 1.5
_LARGEST_SET = 1 << 31
_SPARE_GROUPS = 1.25


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    # Zero-pad after each text so that a short text still fills one shingle.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.codes)) + width * offsets_to_parent_indices(words.offsets)
    ] = hash_strings(words.distinct)[words.codes]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        shingles = shingles * _HASH_MULTIPLIER + padded[shift : shift - width]
    shingles, lengths = mix64(shingles), np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


class SetSignatures(NamedTuple):
    """Signatures for a batch of sets.

    Each set has an entry in its own size band, and another in the band below if it could match a set there. Any two
    similar sets have entries in a common band whose number of shared signatures is at least either entry's ``needs``.
    """

    sets: np.ndarray
    bands: np.ndarray
    needs: np.ndarray
    entries: np.ndarray
    signatures: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard threshold of ``percent``. Each signature omits ``omitted`` of ``parts`` parts."""

    percent: int
    parts: int = 3
    omitted: int = 1

    def sign(self, sets: list[np.ndarray]) -> SetSignatures:
        """Compute signatures for ``sets``, skipping those so small that only an exact duplicate could match."""
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        upper_bounds = self._band_tops()
        primary_bands = np.searchsorted(upper_bounds, sizes)
        min_bands = np.searchsorted(100 * upper_bounds, self.percent * sizes)
        eligible_ids = np.flatnonzero(self._differences(sizes) > 0)
        cross_band_ids = eligible_ids[
            min_bands[eligible_ids] < primary_bands[eligible_ids]
        ]
        set_ids = np.concatenate([eligible_ids, cross_band_ids])
        bands = np.concatenate([primary_bands[eligible_ids], min_bands[cross_band_ids]])
        n_groups = (
            np.ceil(
                _SPARE_GROUPS
                * (self._differences(upper_bounds[bands]) + 1)
                / (self.omitted + 1)
            ).astype(int)
            + 1
        )
        min_matches = (self.omitted + 1) * n_groups - self._differences(
            np.minimum(sizes[set_ids], upper_bounds[bands])
        )

        group_offsets = lengths_to_offsets(n_groups)
        part_hashes = np.zeros(group_offsets[-1] * self.parts, np.uint64)
        for set_id, (start, end) in zip(
            set_ids, pairwise((group_offsets * self.parts).tolist())
        ):
            part_ids = ((sets[set_id] >> 32) * (end - start) >> 32).astype(np.int64)
            np.add.at(part_hashes[start:end], part_ids, sets[set_id])
        part_hashes, entries = part_hashes.reshape(
            -1, self.parts
        ), offsets_to_parent_indices(group_offsets)
        group_seeds = mix64(
            (
                bands[entries] << 32 | np.arange(len(entries)) - group_offsets[entries]
            ).astype(np.uint64)
        )
        signatures = [
            mix64(
                sum((part_hashes[:, part] for part in subset), group_seeds + subset_id)
            )
            for subset_id, subset in enumerate(
                combinations(range(self.parts), self.parts - self.omitted)
            )
        ]
        flat_signatures = np.stack(signatures, axis=1).ravel().view(np.int64)
        return SetSignatures(
            set_ids,
            bands,
            min_matches,
            np.repeat(entries, len(signatures)),
            flat_signatures,
        )

    def signatures_per_shingle(self) -> float:
        """Estimate the number of signatures generated per shingle in a corpus."""
        groups_per_shingle = (
            _BAND_GROWTH
            * _SPARE_GROUPS
            * (100 - self.percent)
            / self.percent
            / (self.omitted + 1)
        )
        return groups_per_shingle * math.comb(self.parts, self.omitted)

    def _differences(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given the size of the smaller one."""
        return smaller_sizes * (100 - self.percent) // self.percent

    def _band_tops(self) -> np.ndarray:
        """Return the upper bounds of the size bands, spaced so that similar sets fall in the same or adjacent bands."""
        upper_bounds = [_FIRST_BAND]
        while upper_bounds[-1] < _LARGEST_SET:
            upper_bounds.append(
                max(
                    int(upper_bounds[-1] * _BAND_GROWTH),
                    upper_bounds[-1] * 100 // self.percent + 1,
                )
            )
        return np.array(upper_bounds)
