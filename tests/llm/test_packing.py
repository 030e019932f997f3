"""Tests for chunking against the reference tokenizer, and for packing against its invariants and sequential best-fit."""

import bisect
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from string import punctuation

import numpy as np
import pytest
from tokenizers import Tokenizer

from hexastat.llm import jobs
from hexastat.llm.packing import assemble_sequences, pack
from hexastat.llm.tokenizing import tokenize_and_chunk, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    generate_random_text,
    create_documents_df,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def compute_expected_pieces(rows, vocabulary_name, max_length):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    assert (
        len(sequences)
        <= 1.01 * count_best_fit_bins([row.length for row in rows], capacity) + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 12<|endoftext|>we'll\u2028go",
        "a " * 63,
        "a " * 64,
        generate_random_text(0, 50_000),
    ]
    texts += [text.upper() for text in texts if text and len(text) < 50]
    texts += [
        " ".join(
            f"WoRd{first}{last} a{first}s"
            for first in punctuation
            for last in punctuation
        )
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    actual_df = tokenize_and_chunk(
        add_conflicting_columns(create_documents_df(spark, rows), "piece"),
        get_vocabulary_path(name),
        64,
        by_word=by_word,
    )
    assert_rows_equal(
        collect_sorted_rows(actual_df), compute_expected_pieces(rows, name, 64)
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_and_chunk(
            create_documents_df(spark, []),
            get_vocabulary_path("byte_bpe_50k.json"),
            by_word=True,
        )


def test_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [rng.choice([rng.randint(1, 100), 34, 100]) for _ in range(1500)]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    rows += [*rows[:20], (None, None, 7), (-1, 0, None), (-2, 0, 0), (-3, 0, 101)]
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    single_partition_rows, multi_partition_rows = (
        pack(
            add_conflicting_columns(
                create_df(session, PIECES_SCHEMA, rows).repartition(num_partitions),
                "offset",
            ),
            100,
        ).collect()
        for session, num_partitions in ((spark, 1), (no_coalesce_session, 5))
    )
    assert Counter(single_partition_rows) == Counter(multi_partition_rows) and Counter(
        row[:3] for row in single_partition_rows
    ) == Counter(rows)
    assert {row.doc_id for row in single_partition_rows if row.sequence_id is None} == {
        -1,
        -2,
        -3,
    }
    assert_well_packed(
        [row for row in single_partition_rows if row.sequence_id is not None], 100
    )
    assert_extra_columns_preserved(single_partition_rows)


def test_packing_follows_best_fit_decreasing(spark):
    rows = [
        (length, 0, length, bytes([length]) * length) for length in (9, 7, 6, 4, 3, 1)
    ]
    sequences_df = assemble_sequences(
        pack(create_df(spark, f"{PIECES_SCHEMA}, ids binary", rows), 10)
    )
    assert sorted(collect_sorted_rows(sequences_df, "ids", "boundaries")) == [
        (
            bytes(
                [first_length] * first_length
                + [10 - first_length] * (10 - first_length)
            ),
            [0, first_length],
        )
        for first_length in (6, 7, 9)
    ]


def test_many_small_pieces_are_packed_in_few_passes(spark, caplog):
    caplog.set_level("INFO", "hexastat.llm.packing")
    pieces_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id = 0, 2000, 1) AS length"
    )
    assert_well_packed(pack(pieces_df).collect(), 2048)
    assert (
        len(
            [
                record
                for record in caplog.records
                if record.name == "hexastat.llm.packing"
            ]
        )
        == 2
    )


def test_empty_table(spark):
    assert jobs.packing_plan(create_documents_df(spark, [])).collect() == []


def test_job_packs_every_token(spark, data_dir, corpus):
    rows = zip(*corpus("SELECT doc_id, text FROM documents").to_pydict().values())
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in compute_expected_pieces(rows, jobs.PACKING_VOCABULARY, 2048)
    ]
    actual = jobs.best_fit_packing(spark, data_dir).collect()
    assert_rows_equal([row[:5] for row in actual], expected)
    assert_well_packed(actual, 2048)
