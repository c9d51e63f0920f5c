"""Byte-pair encoding (BPE) in a single left-to-right pass, without applying merges to the text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is unchanged when re-encoded in
isolation. Each prefix of a text therefore has exactly one valid last piece: the one that ends there and is compatible
with the last piece of the preceding prefix. An Aho-Corasick automaton finds the pieces ending at each position, a
table stores the valid one, and the encoding is recovered by backtracking through the table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 17


class _MergeState(NamedTuple):
    """One step in merging characters into a piece: the first and last parts, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """BPE tokenizer equivalent to repeatedly applying the highest-scoring merge, leftmost first on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._stages = cache(self._merge_alone)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into BPE pieces. An out-of-vocabulary character becomes its own piece."""
        last_pieces = [""] * (len(text) + 1)
        is_compatible = self._compatible
        for position, piece in self._automaton.iter(text):
            end = position + 1
            if not last_pieces[end] and is_compatible(
                last_pieces[end - len(piece)], piece
            ):
                last_pieces[end] = piece
        pieces, end = [], len(text)
        while end:
            pieces.append(last_pieces[end] or text[end - 1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def _merge_alone(self, piece: str) -> list[_MergeState]:
        parts, states = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(parts)
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            states.append(_MergeState(parts[0], parts[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return states
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in priority order and check that no cross-boundary merge takes precedence."""
        right_states = self._stages(right)
        if right_states[-1].first != right:
            return False
        if not left:
            return True
        left_states = self._stages(left)
        left_index = 0
        right_index = 0
        while True:
            left_state = left_states[left_index]
            right_state = right_states[right_index]
            boundary_score = self._scores.get(
                left_state.last + right_state.first, _NO_MERGE_SCORE
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score == right_state.next_score == _NO_MERGE_SCORE:
                return True
            if left_state.next_score >= right_state.next_score:
                left_index += 1
            else:
                right_index += 1
