"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from hexastat.llm.frames import Columns, column, flat_map_texts, broadcast_model
from hexastat.llm.kernels.arrays import expand, counts_to_offsets
from hexastat.llm.kernels.memo import WordCache
from hexastat.llm.kernels.text import to_binary_array, decode_texts, split_words
from hexastat.storage.files import Location

SEQUENCE_TOKENS = 2048

# Limit the size of vocabularies because they are broadcast.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Words that can skip normalization and pre-tokenization: ASCII letters, optionally followed by common punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([!-&(-/:;?]*)")

_PROBE_TEXT = "It's 12.5%,  Plain WORDS!!\n\tnaïve... (end)."


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path on the driver or from any URI that Spark supports."""
    remote = Location(spark, path) if "://" in path else None
    if (remote.size() if remote else Path(path).stat().st_size) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return (remote or Path(path)).read_bytes()


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split the result only if it exceeds `max_length`.

    Returns the document id, `piece` (0-based index), `start` (token offset in the document), `length`, and `ids`
    as little-endian unsigned 32-bit integers. `tokenizer_path` points to a `tokenizers` JSON file. If the
    tokenizer lowercases, drops whitespace and splits letters from punctuation, `by_word` produces the same ids
    several times faster by caching word encodings on each worker. Incompatible tokenizers are detected with a
    probe text and raise ValueError.

    Null or empty text yields one piece containing only `eos_id`. Each row is treated as a separate document, even
    if its id is duplicated or null. Other columns are dropped, and empty input gives empty output.
    """
    definition = read_vocabulary(docs.sparkSession, tokenizer_path)
    if by_word and not _Encoder(definition).agrees_by_word(_PROBE_TEXT):
        raise ValueError(f"{tokenizer_path} cannot be applied word by word")
    get_encoder = broadcast_model(docs.sparkSession, _Encoder(definition))

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, counts = (get_encoder().by_word if by_word else get_encoder().whole)(
            batch["text"]
        )
        ids = np.insert(ids, counts_to_offsets(counts)[1:], eos_id).astype(
            "<u4", copy=False
        )
        row, piece = expand(counts // max_length + 1)
        length = np.minimum(counts[row] + 1 - piece * max_length, max_length)
        piece_cols = {"piece": piece, "start": piece * max_length, "length": length}
        return {
            "id": batch["id"].take(row),
            **piece_cols,
            "ids": to_binary_array(ids, counts_to_offsets(length)),
        }

    texts = docs.select(
        column(id_col).cast("long"), column(text_col).cast("string")
    ).toDF("id", "text")
    schema = "id long, piece int, start long, length long, ids binary"
    return flat_map_texts(texts, tokenize_batch, schema).withColumnRenamed("id", id_col)


class _Encoder:
    """Encodes a batch of texts into concatenated token ids and per-text token counts."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _part_ids(self) -> Callable[[str], tuple[int, ...]]:
        model = self._tokenizer.model
        return lru_cache(2**17)(
            lambda part: tuple([token.id for token in model.tokenize(part)])
        )

    def agrees_by_word(self, text: str) -> bool:
        return np.array_equal(
            self.whole(pa.array([text]))[0], self.by_word(pa.array([text]))[0]
        )

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in decode_texts(texts)
        )
        ids = [np.array(encoding.ids, dtype=np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        ids, counts = self._memo(words)
        return ids, words.sum(counts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        ids = [
            self._part_ids(match[1].lower()) + self._part_ids(match[2]) if match else []
            for match in matches
        ]
        fallback_indices = [i for i, match in enumerate(matches) if not match]
        encoding = self._tokenizer.encode(
            [words[i] for i in fallback_indices],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        for word_id, token_id in zip(encoding.word_ids, encoding.ids):
            ids[fallback_indices[word_id]].append(token_id)
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )
