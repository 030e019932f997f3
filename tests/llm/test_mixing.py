"""Tests for source mixing: targets match hand-computed water-filling, and samples match their targets."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hexastat.llm import jobs, sql
from hexastat.llm.mixing import (
    MixConfig,
    build_cyclic_weights,
    mix_sources,
    with_repetitions,
)
from tests.llm.corpora import assert_extra_columns_preserved, add_conflicting_columns
from tests.support import assert_tables_equal, create_df, collect_sorted_rows

WORD_COUNTS_SCHEMA = "doc_id long, source string, words long"
WORD_COUNT_COLUMN = "words"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    doc_counts = {"tiny": 10, "small": 100, "large": 700, None: 150, "unweighted": 40}
    rows = [
        (doc_id, source, 10)
        for source, count in doc_counts.items()
        for doc_id in range(count)
    ]
    rows += [(1, "empty", 0), (2, "empty", None), (None, "tiny", None)]
    weights = {"tiny": 1, "small": 1, "large": 1, None: 1, "empty": 5, "absent": 9}
    docs_df = add_conflicting_columns(
        create_df(spark, WORD_COUNTS_SCHEMA, rows), "target"
    )
    actual = with_repetitions(docs_df, F.col(WORD_COUNT_COLUMN), weights).collect()

    # "small" starts below its cap and exceeds it only after the excess from "tiny" is redistributed.
    targets = {
        "tiny": 300,
        "small": 3000,
        "large": 3350,
        None: 3350,
        "unweighted": 0,
        "empty": 0,
    }
    assert len(actual) == len(rows) and {
        row.source: row.target for row in actual
    } == pytest.approx(targets)
    for source, target in targets.items():
        copies = [row.copies for row in actual if row.source == source and row.words]
        assert 10 * sum(copies) == target and max(copies, default=0) <= min(
            min(copies, default=0) + 1, 3
        )
    assert_extra_columns_preserved(actual)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = create_df(
        spark, WORD_COUNTS_SCHEMA, [(i, "ab"[i % 2], i) for i in range(200)]
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            mix_sources(
                df, F.col(WORD_COUNT_COLUMN), {"a": 1, "b": 3}, MixConfig(seed=seed)
            )
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded and set(baseline) < set(
        collect_sorted_rows(docs_df)
    )


def test_unreachable_target_repeats_all_rows_up_to_cap_including_duplicates(spark):
    rows = [(1, "a", 5), (1, "a", 5), (2, "a", 10**12)]
    assert collect_sorted_rows(
        mix_sources(
            create_df(spark, WORD_COUNTS_SCHEMA, rows),
            F.col(WORD_COUNT_COLUMN),
            {"a": 1},
            MixConfig(share=9),
        )
    ) == sorted(rows * 3)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sorted_sources = ["", "B", "a", "a10", "a2", "é", "\uffff", "😀", None]
    weights_df = build_cyclic_weights(
        create_df(
            spark, "source string", [(source,) for source in sorted_sources[::-1] * 2]
        )
    )
    assert dict(weights_df.collect()) == dict(zip(sorted_sources, [1, 2, 3] * 3))


def test_empty_table(spark):
    empty_df = create_df(spark, WORD_COUNTS_SCHEMA, [])
    assert (
        with_repetitions(
            empty_df, F.col(WORD_COUNT_COLUMN), build_cyclic_weights(empty_df)
        ).collect()
        == []
    )


def test_job_totals_are_within_half_a_document_of_each_target(spark, data_dir, corpus):
    actual = jobs.source_mix(spark, data_dir).toArrow()
    assert_tables_equal(
        actual.select(["doc_id", "size", "source_size"]), corpus(sql.SOURCE_SIZES)
    )
    rows_by_source = defaultdict(list)
    for row in actual.to_pylist():
        rows_by_source[row["source"], row["target"]].append(row)
    assert sum(target for _, target in rows_by_source) == pytest.approx(
        sum(actual["size"].to_pylist())
    )
    for (_, target), rows in rows_by_source.items():
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
