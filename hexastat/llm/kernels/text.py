"""Split small batches of texts into words and lines, stored as UTF-8 byte ranges. Null texts are treated as empty."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hexastat.llm.kernels.arrays import (
    chunk_by_size,
    combine,
    ranges_to_mask,
    expand,
    mix64,
    counts_to_offsets,
    reduce_segments,
)

# Bytes of text per chunk. Intermediate arrays are tens of times larger and still fit in the CPU cache at this size.
CHUNK_BYTES = 2**18

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 512

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


def chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` bytes each. A text is never split across chunks."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(_ROW_BYTES),
        target_bytes,
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a contiguous array as Arrow binary values without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting replacement characters for invalid UTF-8."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(False)
    ]


class Spans(NamedTuple):
    """Ordered byte ranges in `data`. The spans of text `i` have indices `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values for each text."""
        return reduce_segments(np.add, values, self.offsets)

    def count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `byte_mask` in each span. Selected bytes must not fall between spans."""
        span_idx = np.searchsorted(self.starts, np.flatnonzero(byte_mask), "right") - 1
        return np.bincount(span_idx, minlength=len(self.starts))

    def values(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the selected spans (all by default). `selection` must be in ascending order."""
        bounds = np.append(
            np.column_stack([self.starts[selection], self.ends[selection]]),
            len(self.data),
        )
        return to_binary_array(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))

    def symbols(self) -> np.ndarray:
        """Encode spans as integers that match if and only if the spans are equal and belong to the same text."""
        encoded = self.values().dictionary_encode()
        return self.owners * len(encoded.dictionary) + encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx, block_idx = expand(extra_blocks)
        block_starts = self.starts[long_spans][span_idx] + 8 * (block_idx + 1)
        blocks = (
            uint64_view[block_starts]
            & _LOW_BYTES[np.minimum(self.ends[long_spans][span_idx] - block_starts, 8)]
        )
        hashes[long_spans] += reduce_segments(
            np.add, combine(mix64(blocks), block_idx), counts_to_offsets(extra_blocks)
        )
        return combine(hashes, lengths)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first span index of each sliding window of `width` spans within a text."""
        text_idx, positions = expand(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.offsets[text_idx] + positions

    def joined(self, separator: bytes, keep_mask: np.ndarray | None = None) -> pa.Array:
        """Join the spans of each text with `separator`, optionally filtering them by `keep_mask`."""
        keep_mask = (
            np.ones(len(self.starts), dtype=bool) if keep_mask is None else keep_mask
        )
        span_lists = pa.LargeListArray.from_arrays(
            counts_to_offsets(keep_mask)[self.offsets], self.values(keep_mask)
        )
        return pc.binary_join(span_lists, pa.scalar(separator, pa.large_binary())).view(
            pa.large_string()
        )


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty, newline = pa.array([b"", b"\n"], pa.large_binary())
    return to_byte_buffer(
        pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
    )


def split_words(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace: space and the control characters from tab to carriage return."""
    data, offsets = _to_newline_terminated_bytes(texts)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    bounds = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts, ends = np.ascontiguousarray(bounds.reshape(-1, 2).T)
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def split_lines(texts: pa.Array) -> Spans:
    """Split texts on line feeds. An empty text yields one empty line."""
    data, offsets = _to_newline_terminated_bytes(texts)
    ends = np.flatnonzero(data == 0x0A)
    starts = np.append(0, ends + 1)[:-1]
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def remove_words(texts: pa.Array, words: Spans, drop_mask: np.ndarray) -> pa.Array:
    """Remove the words selected by `drop_mask` and their trailing whitespace. Nulls are preserved."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    terminator_idx = counts_to_offsets(lengths + 1)[1:] - 1
    ends = np.minimum(
        np.append(words.starts, len(words.data))[1:], terminator_idx[words.owners]
    )
    is_dropped_byte = ranges_to_mask(
        words.starts[drop_mask], ends[drop_mask], len(words.data)
    )
    is_dropped_byte[terminator_idx] = True
    cleaned = to_binary_array(
        words.data[~is_dropped_byte],
        counts_to_offsets(lengths - words.sum((ends - words.starts) * drop_mask)),
    )
    return pc.if_else(texts.is_valid(), cleaned.view(pa.large_string()), None)
