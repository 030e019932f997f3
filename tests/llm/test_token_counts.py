"""Tests for token counts against the unigram model of the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from hexastat.llm import jobs
from hexastat.llm.kernels.unigram import UnigramCounter
from hexastat.llm.token_counts import with_token_count
from hexastat.llm.tokenizing import get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    generate_random_text,
    create_documents_df,
)
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def path():
    return get_vocabulary_path(jobs.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def count_by_tokenizer(path):
    model = SentencePieceProcessor(model_file=path)
    vocabulary = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(len(model))
    ]
    tokenizer = Tokenizer(
        models.Unigram(vocabulary, model.unk_id(), byte_fallback=True)
    )
    return lambda text: len(tokenizer.encode(model.normalize(text or "")).ids)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.lists(st.text("aabbé 😀?", max_size=30), min_size=1, max_size=5),
    st.booleans(),
)
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    special_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram([*special_tokens, *scores.items()], 0, byte_fallback)
    )
    counter = UnigramCounter(scores, byte_fallback)
    expected = [len(tokenizer.encode(text).ids) for text in texts]
    assert (
        list(map(counter.count, texts))
        == counter.count_all(pa.array(texts)).tolist()
        == expected
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    assert (
        UnigramCounter(
            {"a": -1, "b": -1, "c": -9, "d": -1, "cd": -1, "abc": -2}, False
        ).count("abcd")
        == 3
    )


def test_edge_case_long_and_duplicate_rows_match_tokenizer(
    spark, path, count_by_tokenizer
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a    b▁c \U000e0001", generate_random_text(0, 60_000)]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    actual = with_token_count(
        add_conflicting_columns(create_documents_df(spark, rows), "n_tokens"), path
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.n_tokens) for row in actual],
        [(doc_id, count_by_tokenizer(text)) for doc_id, text in rows],
    )
    assert_extra_columns_preserved(actual)
    assert (
        with_token_count(create_documents_df(spark, []), f"file://{path}").collect()
        == []
    )


def test_job_matches_tokenizer(spark, data_dir, corpus, count_by_tokenizer):
    expected = [
        (row["doc_id"], count_by_tokenizer(row["text"]))
        for row in corpus("FROM documents").to_pylist()
    ]
    assert_rows_equal(collect_sorted_rows(jobs.token_counts(spark, data_dir)), expected)
