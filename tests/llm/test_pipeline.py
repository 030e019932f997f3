"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from hexastat.llm.frames import materialize_step
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    documents,
    replace_random_words,
    generate_random_text,
    words,
)
from tests.llm.test_packing import assert_well_packed

FOOTER = "a made-up footer on many pages"


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        (
            doc_id,
            f"{generate_random_text(doc_id, 60)}\n{FOOTER}",
            ("a", "b", None)[doc_id % 3],
        )
        for doc_id in range(90)
    ]
    rows += [
        (100, replace_random_words(generate_random_text(1, 60), 0, 1), "a"),
        (101, "spam " * 50, "a"),
        (None, generate_random_text(200, 60), "a"),
        rows[5],
    ]
    rows += [(doc_id, text, "b") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 300)]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "kept", "n_lines", "copies", "length"
    )
    results = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_step(stage(spark, docs_df, ""))
        results[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert (
        id_counts["quality_rules"]
        == id_counts["line_dedup"]
        == Counter([*range(90), 100, None, 5])
    )
    assert [row.doc_id for row in results["line_dedup"] if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert id_counts["near_dedup"] == Counter(range(90))
    words_per_source = Counter(
        row.source for row in results["source_mix"] for _ in words(row.text)
    )
    assert dict(words_per_source) == pytest.approx(
        {"a": 901, "b": 1802, None: 2703}, abs=33
    )
    assert id_counts["best_fit_packing"] == id_counts["source_mix"]
    assert_well_packed(results["best_fit_packing"], 2048)
    assert_extra_columns_preserved(results["source_mix"])


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
