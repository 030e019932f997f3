"""Compute unigram token counts without materializing the tokens."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from hexastat.llm.frames import (
    column,
    broadcast_model,
    make_text_udf,
    with_struct_fields,
)
from hexastat.llm.kernels.text import decode_texts
from hexastat.llm.kernels.unigram import UnigramCounter
from hexastat.llm.tokenizing import read_vocabulary

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


def with_token_count(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the length of each full text's best unigram segmentation, in one pass without a shuffle.

    `model_path` points to a SentencePiece model that provides the normalization rules, pieces and scores. An
    Aho-Corasick automaton finds the pieces in a text, and a Viterbi pass tracks only the best score (in double
    precision) and its piece count. If the model was not trained as a unigram model, the count is that of a
    unigram tokenizer with the same pieces and scores; the model's own merges are not applied.

    Null or empty text has 0 tokens, and BOS and EOS tokens are not counted. Rows are counted independently, so
    duplicates get the same result and nulls in other columns have no effect. An existing `n_tokens` column is
    overwritten, and empty input gives empty output.
    """
    get_counter = broadcast_model(
        docs.sparkSession, _TokenCounter(read_vocabulary(docs.sparkSession, model_path))
    )
    count_udf = make_text_udf(
        lambda texts: {"n_tokens": get_counter().count(texts)}, "n_tokens long"
    )
    return with_struct_fields(docs, count_udf(column(text_col)))


class _TokenCounter:
    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _counter(self) -> UnigramCounter:
        model = self._processor
        ids = range(self._processor.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in regular_ids
        }
        return UnigramCounter(scores, byte_fallback=any(map(model.is_byte, ids)))

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = [
            self._processor.normalize(text).replace(SPACE_MARKER, " ")
            for text in decode_texts(texts)
        ]
        return self._counter.count_all(pa.array(normalized, pa.large_string()))
