"""Extract hashed n-gram features from small batches of texts."""

import numpy as np
import pyarrow as pa

from hexastat.llm.kernels.arrays import SparseRows, combine, mix64, run_offsets
from hexastat.llm.kernels.text import decode_texts, split_words

FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS

# Feature index ranges for word-shape n-grams and word n-grams.
_SHAPES = range(2**14)
_WORDS = range(2**14, FEATURES)

# A prime near 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

# Maps each byte to its word-shape class. Digits, uppercase letters and lowercase letters each form one class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


def _row_tags(counts: np.ndarray) -> np.ndarray:
    """Return each item's row index, shifted above the feature bits."""
    dtype = np.uint32 if len(counts) < 2 ** (32 - FEATURE_BITS) else np.uint64
    return np.repeat(np.arange(len(counts), dtype=dtype) << FEATURE_BITS, counts)


def _count_features(tagged_features: list[np.ndarray], num_rows: int) -> SparseRows:
    keys = np.concatenate(tagged_features)
    keys.sort()
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(
        keys, np.arange(num_rows + 1, dtype=keys.dtype) << FEATURE_BITS
    )
    return SparseRows((keys & (FEATURES - 1)).astype(np.int32), np.diff(runs), offsets)


def character_ngrams(texts: pa.Array, longest: int) -> SparseRows:
    """Count character n-grams of length 1 to `longest` in each lowercased, space-padded text."""
    padded = [f" {text.lower()} " for text in decode_texts(texts)]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    )
    tags = _row_tags(np.array([len(text) for text in padded]))
    hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
    tagged_features = []
    for offset in range(longest):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[offset:]) * _MULTIPLIER
        ngram_tags = tags[: len(hashes)]
        tagged_features.append(
            (ngram_tags | hashes >> (32 - FEATURE_BITS))[ngram_tags == tags[offset:]]
        )
    return _count_features(tagged_features, len(texts))


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF rows using logarithmic term frequencies."""
    weights = (1 + np.log(counts.weights, dtype=np.float32)) * idf.take(counts.keys)
    norms = np.maximum(np.sqrt(counts.sum(weights * weights)), np.float32(1e-12))
    return counts._replace(weights=weights / np.repeat(norms, np.diff(counts.offsets)))


def word_ngrams(texts: pa.Array) -> SparseRows:
    """Extract binary unigram and bigram features for the words and word shapes in each text.

    A shape encodes the classes of a word's first byte and last two bytes, and whether it repeats the previous word.
    Word and shape features are L2-normalized separately so that long texts do not carry more weight.
    """
    words = split_words(texts)
    hashes = words.hashes()
    tags = _row_tags(words.counts)
    same_text = tags[1:] == tags[:-1]
    positions = words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1
    shapes = sum(
        _BYTE_CLASSES.take(words.data[pos]) << 8 * i
        for i, pos in enumerate(positions, start=1)
    )
    shapes[1:] |= same_text & (hashes[1:] == hashes[:-1])

    tagged_features = []
    for tokens, features in (mix64(shapes), _SHAPES), (hashes, _WORDS):
        for ngrams, ngram_tags in (tokens, tags), (
            combine(tokens[:-1], tokens[1:])[same_text],
            tags[1:][same_text],
        ):
            tagged_features.append(
                ngram_tags
                | (features.start + ((ngrams >> 32) * len(features) >> 32)).astype(
                    ngram_tags.dtype
                )
            )
    counts = _count_features(tagged_features, len(texts))
    sizes = np.diff(run_offsets(counts.owners, counts.keys < _WORDS.start))
    return counts._replace(weights=np.repeat(sizes.astype(np.float32) ** -0.5, sizes))
