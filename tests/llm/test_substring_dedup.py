"""Tests for substring deduplication against a brute-force reference."""

import random

from pyspark.sql import functions as F

from hexastat.llm import jobs, sql, substring_dedup
from hexastat.llm.substring_dedup import remove_duplicate_spans, repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    replace_random_words,
    generate_random_text,
    create_documents_df,
    words,
)
from tests.support import (
    assert_df_matches_table,
    assert_rows_equal,
    collect_sorted_rows,
)


def deduplicate_substrings_brute_force(rows, window_size):
    def enumerate_windows(tokens):
        return enumerate(zip(*(tokens[offset:] for offset in range(window_size))))

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, window in enumerate_windows(words(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        tokens = words(text)
        duplicate_starts = [
            start
            for start, window in enumerate_windows(tokens)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ], len(tokens), len(removed_positions)


def test_branching_edge_case_long_and_duplicate_rows_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        generate_random_text(seed, rng.randrange(60), vocabulary=3)
        for seed in range(80)
    ]
    texts += [
        replace_random_words(generate_random_text(100, 80), seed, seed % 4).replace(
            "1 ", "1\n\t"
        )
        for seed in range(20)
    ]
    texts += [
        "a " * 7,
        "a " * 40,
        "a " * 6,
        "a b " * 30,
        "b a " * 9,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_random_text(200, 60_000),
        replace_random_words(generate_random_text(200, 60_000), 1, 5),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *rows[:10],
        (None, generate_random_text(100, 80)),
        (None, generate_random_text(300, 20)),
        (600, generate_random_text(300, 20)),
    ]
    actual = remove_duplicate_spans(
        add_conflicting_columns(create_documents_df(spark, rows), "n_removed"), window=7
    ).collect()
    assert_rows_equal(
        [(row.doc_id, words(row.text), row.n_words, row.n_removed) for row in actual],
        deduplicate_substrings_brute_force(rows, 7),
    )
    assert {(row.doc_id, row.text) for row in actual if not row.n_removed} <= set(rows)
    assert_extra_columns_preserved(actual)


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    passage = generate_random_text(0, 90)
    rows = [(1, replace_random_words(passage, seed, 2)) for seed in range(3)]
    rows += [
        (2, passage),
        (2, generate_random_text(0, 40)),
        (2, replace_random_words(passage, 9, 1)),
        (2, None),
        *[(3, passage)] * 300,
    ]
    actual = collect_sorted_rows(
        remove_duplicate_spans(create_documents_df(spark, rows), window=7)
    )
    assert_rows_equal(
        [(doc_id, words(text), *counts) for doc_id, text, *counts in actual],
        deduplicate_substrings_brute_force(rows, 7),
    )


def test_removes_every_occurrence_of_span_duplicated_from_another_document(spark):
    rows = [(seed, generate_random_text(seed, 50 + 3 * seed)) for seed in range(12)]
    rows += [
        (
            100 + seed,
            f"{generate_random_text(-seed - 50, 60)} {text} {generate_random_text(seed + 200, 60)} "
            * 3,
        )
        for seed, text in rows
    ]
    rows += [(doc_id, f"{text} revised") for doc_id, text in rows[-3:]]
    actual = collect_sorted_rows(
        remove_duplicate_spans(create_documents_df(spark, rows))
    )
    assert_rows_equal(
        [(doc_id, words(text), *counts) for doc_id, text, *counts in actual],
        deduplicate_substrings_brute_force(rows, 50),
    )


def test_duplicate_passage_is_one_span_and_removed_only_if_source_digest_matches(
    spark, monkeypatch
):
    passage = generate_random_text(0, 300)
    rows = [
        (1, f"x y {passage} z"),
        (2, f"a\nb c {passage}\n\nd\te"),
        (3, generate_random_text(0, 49)),
        (4, generate_random_text(0, 50)),
    ]
    docs_df = create_documents_df(spark, rows)
    spans_df = repeated_spans(docs_df)
    assert collect_sorted_rows(
        spans_df, "id", "start", "length", "source", "source_start"
    ) == [(2, 3, 300, 1, 2), (4, 0, 50, 1, 2)]

    # Simulate a hash collision by giving document 4 a digest that does not match its source.
    tampered_df = spans_df.withColumn(
        "digest", F.expr("if(id = 4, unhex(md5('')), digest)")
    )
    monkeypatch.setattr(substring_dedup, "repeated_spans", lambda *_: tampered_df)
    assert collect_sorted_rows(remove_duplicate_spans(docs_df), "doc_id", "text") == [
        rows[0],
        (2, "a\nb c d\te"),
        *rows[2:],
    ]


def test_empty_table(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql(spark, data_dir, corpus):
    assert_df_matches_table(
        jobs.substring_dedup(spark, data_dir), corpus(sql.WORDS_AFTER_SUBSTRING_DEDUP)
    )
