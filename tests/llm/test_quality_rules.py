"""Tests for suffix arrays and the repetition quality rules against brute-force references."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hexastat.llm import jobs, sql
from hexastat.llm.kernels.suffix_arrays import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from hexastat.llm.quality_rules import drop_low_quality, with_quality_checks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    generate_random_text,
    create_documents_df,
    words,
)
from tests.support import (
    assert_df_matches_table,
    get_physical_plan,
    collect_sorted_rows,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_and_repeats_match_brute_force(sequence):
    symbols = np.array(sequence, dtype=np.int64)
    positions = range(len(sequence))
    suffix_order = sorted(positions, key=lambda start: sequence[start:])
    assert build_suffix_array(symbols).tolist() == suffix_order

    def get_lcp_length(a, b):
        return len(commonprefix([sequence[a:], sequence[b:]]))

    assert build_lcp_array(symbols, build_suffix_array(symbols))[1:].tolist() == list(
        map(get_lcp_length, suffix_order, suffix_order[1:])
    )
    repeat_ends = [
        a + max((get_lcp_length(a, b) for b in positions if b != a), default=0)
        for a in positions
    ]
    maximal_repeats = [
        (a, repeat_ends[a] - a)
        for a in positions
        if repeat_ends[a] > max([a, *repeat_ends[:a]])
    ]
    assert list(zip(*find_maximal_repeats(symbols))) == maximal_repeats


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_for_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "ab cd " * 60_000,
        generate_random_text(0, 100_000, vocabulary=5),
        *[generate_random_text(1, 30)] * 2,
    ]
    rows = [(None if i == 3 else i // 2, text) for i, text in enumerate(texts)]
    actual = with_quality_checks(
        add_conflicting_columns(create_documents_df(spark, rows), "kept", "n_words")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == compute_expected_metrics(row.text)
        assert row.kept == (row.text == generate_random_text(1, 30))
    assert_extra_columns_preserved(actual)


def test_each_threshold_rejects_independently(spark):
    long_words = " ".join(word * 9 for word in generate_random_text(2, 10).split())
    cases = [
        (generate_random_text(1, 20), False, True),
        (generate_random_text(1, 19), True, False),
        (
            f"{generate_random_text(2, 15)} {generate_random_text(1, 70).replace('w', 'ww')} {generate_random_text(2, 15)}",
            False,
            True,
        ),
        (
            f"{generate_random_text(2, 15)} {generate_random_text(1, 69).replace('w', 'ww')} {generate_random_text(2, 15)}",
            True,
            False,
        ),
        (f"{long_words} {generate_random_text(1, 100)} {long_words}", False, False),
        (
            f"{generate_random_text(2, 200)} {generate_random_text(1, 2000)} {generate_random_text(2, 200)}",
            False,
            True,
        ),
        (
            f"{generate_random_text(2, 201)} {generate_random_text(1, 2000)} {generate_random_text(2, 201)}",
            False,
            False,
        ),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    assert set(
        collect_sorted_rows(with_quality_checks(docs_df), "text", "base_failed", "kept")
    ) == set(cases)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(0,), (2,), (5,)]


def test_empty_table(spark):
    assert with_quality_checks(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql_in_one_pass(spark, data_dir, corpus):
    actual_df = jobs.quality_rules(spark, data_dir)
    expected = corpus(sql.BASE_QUALITY_MEASURES)
    assert_df_matches_table(actual_df.select(expected.column_names), expected)
    assert get_physical_plan(actual_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(actual_df)
