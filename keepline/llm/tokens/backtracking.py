"""Exact BPE segmentation by backtracking, without applying the merges to the whole text.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is *compatible*:
re-encoding the pair's concatenation yields the same two pieces. Each text has exactly one such
sequence. The search takes the longest piece compatible with the previous one, backtracks when there
is none, and records failed positions in a bitset so that they are never retried.
"""

from collections.abc import Mapping
from functools import lru_cache
from math import inf

import ahocorasick

PAIR_CACHE_SIZE = 2**18


class Segmenter:
    """BPE segmenter over the pieces in ``scores``. Higher scores merge first, with ties broken left to right."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        reachable = {piece for piece in scores if self.merged(piece) == [piece]}
        self._shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in reachable
                ),
                piece[0],
            )
            for piece in reachable
            if len(piece) > 1
        }
        # Aho-Corasick reports matches by end position, so match in reverse to get their start positions.
        self._automaton = ahocorasick.Automaton()
        for piece in reachable:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(
            lambda left, right: self.merged(left + right) == [left, right]
        )

    def merged(self, text: str) -> list[str]:
        """Apply the reference BPE algorithm. It takes quadratic time, so it is only used on up to two pieces."""
        get_score = self._scores.get
        pieces = list(text)
        pair_scores = [
            get_score(left + right, -inf) for left, right in zip(text, text[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            i = pair_scores.index(best_score)
            pieces[i] += pieces.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], -inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(pieces[i] + pieces[i + 1], -inf)
        return pieces

    def segment(self, text: str) -> list[str]:
        """Return the same pieces as ``merged`` in linear time. Each out-of-vocabulary character is its own piece."""
        last_index = len(text) - 1
        longest_matches = dict(reversed(list(self._automaton.iter(text[::-1]))))
        failed = bytearray(len(text) // 8 + 1)
        is_compatible = self._compatible
        get_shorter_prefix = self._shorter.get
        pieces, position = [], 0
        while position <= last_index:
            piece = longest_matches.get(last_index - position) or text[position]
            while True:
                end = position + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (
                    not pieces or is_compatible(pieces[-1], piece)
                ):
                    break
                while (piece := get_shorter_prefix(piece)) is None:
                    failed[position >> 3] |= 1 << (position & 7)
                    piece = pieces.pop()
                    position -= len(piece)
            pieces.append(piece)
            position = end
        return pieces
