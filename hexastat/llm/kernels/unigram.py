"""Count the tokens in a unigram tokenizer's best segmentation without materializing it."""

import math
from collections.abc import Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa

from hexastat.llm.kernels.memo import WordCache
from hexastat.llm.kernels.text import Spans, to_byte_buffer

# Unigram tokenizers score an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Token counter for a vocabulary of scored pieces.

    With `byte_fallback`, an unknown character counts as one token per byte. Otherwise, consecutive unknown
    characters are fused into a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def count(self, text: str) -> int:
        """Count tokens with Viterbi over vocabulary matches, tracking a score and count per position but no path.

        Matches ending at the same position are visited longest first, and only a strictly higher score replaces
        an earlier one. This follows the tokenizer, which breaks ties in favour of the longer final piece.
        """
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_matches(text)], key=lambda match: match[0]
            )
        best = [(0.0, 0, False)] + [(-math.inf, 0, False)] * len(text)
        for end_idx, (length, score, num_tokens, can_fuse) in matches:
            prev_score, prev_count, prev_can_fuse = best[end_idx + 1 - length]
            if prev_score + score > best[end_idx + 1][0]:
                best[end_idx + 1] = (
                    prev_score + score,
                    prev_count + num_tokens - (can_fuse and prev_can_fuse),
                    can_fuse,
                )
        return best[-1][1]

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, splitting at boundaries no piece can span so that segment counts can be cached."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Spans(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )
        return segments.sum(self._memo(segments)[0].astype(np.int64))

    def _unknown_matches(self, text: str) -> list[tuple[int, tuple]]:
        can_fuse = not self._byte_fallback
        return [
            (
                position,
                (
                    1,
                    self._unknown_score,
                    1 if can_fuse else len(character.encode()),
                    can_fuse,
                ),
            )
            for position, character in enumerate(text)
            if character not in self._alphabet
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, 1, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table marking the byte pairs that every segmentation separates with a token boundary."""
        separable = np.full((256, 256), self._byte_fallback)
        known_ascii = [
            ord(character) for character in self._alphabet if character.isascii()
        ]
        separable[known_ascii, :] = separable[:, known_ascii] = True
        separable[:, 0x80:0xC0] = False
        data, offsets = to_byte_buffer(pa.array(list(self._scores)))
        interior_idx = np.setdiff1d(np.arange(len(data)), offsets)
        separable[data[interior_idx - 1], data[interior_idx]] = False
        return separable.ravel()

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            lambda segments: (
                np.fromiter(map(self.count, segments), np.uint32),
                np.ones(len(segments), np.int64),
            )
        )
