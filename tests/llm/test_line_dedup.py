"""Tests for the minimal perfect hash, and for line deduplication against a brute-force reference."""

import random

import numpy as np
import pytest

from hexastat.llm import jobs, sql
from hexastat.llm.frames import materialize_step
from hexastat.llm.kernels.perfect_hash import PerfectHash
from hexastat.llm.line_dedup import LineIndex, drop_repeated_lines, compute_line_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    generate_random_text,
    create_documents_df,
)
from tests.support import (
    assert_df_matches_table,
    assert_rows_equal,
    collect_sorted_rows,
)


@pytest.mark.parametrize("count", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    high = np.arange(count, dtype=np.uint64) % 3
    low = np.arange(count, dtype=np.uint64) // 3
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert (
        perfect_hash.slots(high + 5, low).max() < count
        and 64 * len(perfect_hash.bits) < 3.5 * count + 1000
    )


def deduplicate_lines_brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_edge_case_long_and_duplicate_rows_match_brute_force(spark):
    rng = random.Random(0)
    shared_lines = [
        "ten points",
        " TEN Points\r",
        "nine only",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "😀" * 9,
        "\u00a0ten points",
        "",
    ]
    texts = [
        "\n".join(rng.choices([*shared_lines, generate_random_text(seed % 40, 4)], k=5))
        for seed in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(generate_random_text(seed, 4) for seed in range(20_000)),
    ]
    rows = [(70 - i, text) for i, text in enumerate(texts)]
    rows += [
        *rows[:3],
        rows[-1],
        (None, "ten points\nonly here and there"),
        (500, "only here and there"),
    ]
    actual = drop_repeated_lines(
        add_conflicting_columns(create_documents_df(spark, rows), "n_lines"),
        lines_per_shard=1000,
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual],
        deduplicate_lines_brute_force(rows),
    )
    assert_extra_columns_preserved(actual)


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    rows = [
        (1, "a common footer"),
        (2, "a common footer\nfirst draft"),
        (2, "second draft\na common footer"),
    ]
    rows += [(2, None), (2, "short"), *[(3, "second draft\nthird draft")] * 300]
    assert_rows_equal(
        collect_sorted_rows(drop_repeated_lines(create_documents_df(spark, rows))),
        deduplicate_lines_brute_force(rows),
    )


def test_index_counts_documents_and_fingerprints_reject_unindexed_lines(spark):
    shared_text = "in two of them\nin all three"
    rows = [
        (7, f"{shared_text}\nin two of them"),
        (8, shared_text),
        (9, "in all three"),
    ]
    index = LineIndex.of(
        materialize_step(compute_line_hashes(create_documents_df(spark, rows)))
    )
    query_text = "\n".join(
        [
            "In all three",
            "in two of them",
            *(generate_random_text(seed, 5) for seed in range(5000)),
        ]
    )
    repeats_df = index.repeats(
        compute_line_hashes(create_documents_df(spark, [(1, query_text)]))
    )
    assert collect_sorted_rows(repeats_df, "id", "line", "count", "owner") == [
        (1, 0, 3, 7),
        (1, 1, 2, 7),
    ]
    deduplicated_df = drop_repeated_lines(
        create_documents_df(spark, rows), min_documents=3, counts=False
    )
    assert collect_sorted_rows(deduplicated_df) == [
        rows[0],
        (8, "in two of them"),
        (9, ""),
    ]


def test_empty_table(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql(spark, data_dir, corpus):
    assert_df_matches_table(
        jobs.line_dedup(spark, data_dir), corpus(sql.LINES_AFTER_DEDUP)
    )
