"""Tests for the DataFrame and text helpers shared by the operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hexastat.llm import frames
from hexastat.llm.kernels.memo import WordCache
from hexastat.llm.kernels.text import chunks, split_lines, decode_texts, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_random_text, words
from tests.support import get_max_partition_share, collect_sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é😀 \n\t\x1f", max_size=40), min_size=2))
def test_word_and_line_splitting_match_reference(texts):
    column, texts = pa.array(texts, pa.string())[1:], texts[1:]
    actual = split_words(column)
    expected = [word for text in texts for word in words(text)]
    assert decode_texts(actual.values()) == expected and actual.counts.tolist() == [
        len(words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, actual.hashes())))
        == len(set(expected))
        == len(set(actual.hashes()))
    )
    assert decode_texts(split_lines(column).values()) == [
        line for text in texts for line in (text or "").split("\n")
    ]


def test_chunks_cover_each_row_once_and_isolate_long_texts():
    column = pa.array([*EDGE_CASE_TEXTS, "y" * 10**6, *[None] * 2000])
    chunk_slices = list(chunks(column))
    assert [row for chunk in chunk_slices for row in range(len(column))[chunk]] == list(
        range(len(column))
    )
    assert (
        slice(len(EDGE_CASE_TEXTS), len(EDGE_CASE_TEXTS) + 1) in chunk_slices
        and len(chunk_slices) > 3
    )


def test_word_cache_returns_correct_results_after_overflow():
    def to_code_points(batch):
        return np.array(list(map(ord, "".join(batch))), np.uint32), np.array(
            list(map(len, batch)), np.int64
        )

    cache = WordCache(to_code_points, slots=64)
    for seed in range(30):
        text = generate_random_text(seed, 7 * seed, vocabulary=90)
        results, counts = cache(split_words(pa.array([text])))
        assert "".join(map(chr, results)) == text.replace(
            " ", ""
        ) and counts.tolist() == list(map(len, words(text)))


def test_skew_join_does_not_shuffle_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    skewed_df = spark.range(0, 9000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = frames.skew_join(
        skewed_df,
        frames.materialize_step(skewed_df.groupBy("key").count()),
        ["key"],
        "count",
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("key") == 0))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 9000
        and max(row[2] for row in partition_counts) == 500
    )


def test_lookup_join_avoids_skew_on_duplicate_and_null_ids(unaided):
    docs_df = unaided.range(4000).selectExpr(
        "if(id % 2 = 0, 7, NULL) AS doc_id", "string(id) AS text"
    )
    lookup_df = frames.materialize_step(
        frames.select_versioned_texts(docs_df, "doc_id", "text")
    )
    joined_df = frames.with_lookup_fields(
        docs_df,
        "doc_id",
        lookup_df,
        lambda row: F.struct(row["text"].alias("found")),
        "text",
    )
    assert (
        joined_df.count() == 4000
        and joined_df.filter("found = text").count() == 2000
        and get_max_partition_share(joined_df) < 0.2
    )


def test_running_total_carries_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(300).selectExpr("if(id < 250, NULL, 'b') AS key", "id")
    totals_df = frames.with_running_total(
        df, ["key"], [F.col("id")], F.col("id")
    ).orderBy("id")
    assert [row.running for row in totals_df.collect()] == [
        *accumulate(range(250)),
        *accumulate(range(250, 300)),
    ]


def test_materialize_step_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    assert collect_sorted_rows(
        frames.materialize_step(spark.range(2).repartition(2).select("id", "id"))
    ) == [(0, 0), (1, 1)]
    assert spark.conf.get(config_key) == original_value
