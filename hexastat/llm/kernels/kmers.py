"""Represent texts as walks in a De Bruijn graph whose edges are k-mers (windows of k words)."""

from typing import NamedTuple

import numpy as np
import xxhash

from hexastat.llm.kernels.arrays import (
    combine,
    expand,
    counts_to_offsets,
    reduce_segments,
    run_offsets,
    reduce_sliding_windows,
)
from hexastat.llm.kernels.text import Spans, to_byte_buffer


class Walks(NamedTuple):
    """Runs of `edges` consecutive k-mers from word `start` of a `text`, each with a minimizer and a hash (`label`)."""

    text: np.ndarray
    start: np.ndarray
    edges: np.ndarray
    minimizer: np.ndarray
    label: np.ndarray


def hash_kmers(words: Spans, k: int) -> np.ndarray:
    """Hash the k-mer starting at each word. Hashes of k-mers that cross a text boundary are invalid."""
    return reduce_sliding_windows(combine, words.hashes(), k).view(np.int64)


def split_by_minimizer(words: Spans, k: int) -> Walks:
    """Split each text's walk wherever the minimizer (the smallest hash of a k-mer's half-length n-grams) changes.

    The minimizer depends only on the k-mer, so all occurrences of an edge are in walks with the same minimizer.
    """
    ngram_size = (k + 1) // 2
    ngram_hashes = reduce_sliding_windows(combine, words.hashes(), ngram_size)
    text_idx, kmer_starts = words.window_starts(k)
    minimizers = reduce_sliding_windows(np.minimum, ngram_hashes, k - ngram_size + 1)[
        kmer_starts
    ]
    runs = run_offsets(text_idx, minimizers)
    run_starts, edge_counts = runs[:-1], np.diff(runs)
    kmer_hashes = combine(
        ngram_hashes[kmer_starts], ngram_hashes[kmer_starts + k - ngram_size]
    )
    labels = reduce_segments(np.add, combine(kmer_hashes, expand(edge_counts)[1]), runs)
    start = kmer_starts[run_starts] - words.offsets[text_idx[run_starts]]
    return Walks(
        text_idx[run_starts],
        start,
        edge_counts,
        minimizers[run_starts].view(np.int64),
        labels.view(np.int64),
    )


def hash_passages(
    words: Spans, text_idx: np.ndarray, start: np.ndarray, length: np.ndarray
) -> list[bytes | None]:
    """Return a 128-bit digest of each passage's exact words, or None if it extends past the end of its text."""
    data, offsets = to_byte_buffer(words.joined(b" "))
    byte_offsets = counts_to_offsets(words.ends - words.starts + 1)
    first_word = words.offsets[text_idx]
    base_offset = offsets[text_idx] - byte_offsets[first_word]
    begins, ends = (
        base_offset + byte_offsets.take(first_word + word, mode="clip")
        for word in (start, start + length)
    )
    view = memoryview(data)
    in_bounds = start + length <= words.counts[text_idx]
    return [
        xxhash.xxh3_128_digest(view[begin : end - 1]) if is_valid else None
        for begin, end, is_valid in zip(
            begins.tolist(), ends.tolist(), in_bounds.tolist()
        )
    ]
