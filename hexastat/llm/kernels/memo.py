"""A bounded-size cache for expensive per-word functions."""

from collections.abc import Callable

import numpy as np

from hexastat.llm.kernels.arrays import counts_to_offsets, ranges
from hexastat.llm.kernels.text import Spans, decode_texts

# Maps a list of words to their concatenated results and the number of results per word.
WordFunction = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """Direct-mapped cache of a function's integer results for each word, keyed by the word's 64-bit hash."""

    def __init__(self, compute: WordFunction, slots: int = 2**22):
        self._compute = compute
        self._entries = np.zeros(
            slots, dtype=[("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self._results = np.empty(3 * slots, dtype=np.uint32)
        self._used = 0

    def __call__(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results and per-word counts for `words`, computing only the cache misses."""
        if self._used > 2.5 * len(self._entries):
            self._entries.fill(0)
            self._used = 0
        hashes = words.hashes()
        slots = (hashes % len(self._entries)).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = np.sort(misses[first_indices])
        results, counts = self._compute(decode_texts(words.values(unique_misses)))
        entries["hash"][unique_misses], entries["count"][unique_misses] = (
            hashes[unique_misses],
            counts,
        )
        entries["start"][unique_misses] = (
            self._append(results) + counts_to_offsets(counts)[:-1]
        )
        entries[misses] = entries[misses[first_indices][inverse]]
        self._entries[slots[unique_misses]] = entries[unique_misses]
        counts = entries["count"].astype(np.int64)
        return self._results[ranges(entries["start"], counts)], counts

    def _append(self, results: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(results)
        if self._used > len(self._results):
            self._results = np.resize(self._results, self._used)
        self._results[start : self._used] = results
        return start
