"""Tests for the learning algorithms, and for both classifiers on held-out rows. Languages and junk text are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hexastat.llm import jobs
from hexastat.llm.kernels.learners import (
    FollowTheRegularizedLeader,
    fit_hinge,
    fit_sigmoid,
    fit_temperature,
    sigmoid,
)
from hexastat.llm.kernels.ngrams import FEATURES, character_ngrams, word_ngrams
from hexastat.llm.language_id import (
    LanguageTrainingConfig,
    fit_language_model,
    with_language,
)
from hexastat.llm.quality_classifier import fit_quality_model, with_quality_score
from hexastat.llm.training import (
    SampleLimits,
    compute_document_frequencies,
    sample_examples,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    generate_random_text,
    create_documents_df,
)
from tests.support import create_df, collect_sorted_rows

SYLLABLES = {
    "aa": ["ka", "ki", "tu", "na"],
    "bb": ["ak", "ik", "ut", "an"],
    "rare": ["жа", "ло", "ми"],
}


def generate_language_text(language, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def test_character_ngrams_do_not_cross_document_boundaries():
    texts = ["Ébé b", None, "ab"]
    for text, (_, counts) in zip(
        texts, character_ngrams(pa.array(texts), 3).split(), strict=True
    ):
        padded = f" {(text or '').lower()} "
        ngram_counts = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts) == sorted(ngram_counts.values())


def test_l1_penalty_zeroes_uninformative_features():
    learner = FollowTheRegularizedLeader(features=203, classes=3, rate=1, l1=1, l2=0.1)
    for step in range(200):
        learner.learn((np.array([step % 3, 3 + step]), np.ones(2)), step % 3)
    assert (
        learner.weights()[:3].argmax(axis=1).tolist() == [0, 1, 2]
        and not learner.weights()[3:].any()
    )


def test_dual_descent_maximizes_margin():
    examples = [(np.array([0]), np.array([value])) for value in (-5.0, -2.0, 2.0, 7.0)]
    weights, bias = fit_hinge(
        examples, np.array([-1, -1, 1, 1]), features=1, cost=10, epochs=100, seed=0
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.03)


def test_calibration_recovers_true_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = rng.random(5000) < sigmoid(logits)
    assert fit_temperature(
        np.column_stack([0 * logits, 4 * logits]), labels.astype(int)
    ) == pytest.approx(4, rel=0.1)
    assert fit_sigmoid(logits / 2 + 1, labels) == pytest.approx((2, -2), rel=0.1)


def test_document_frequencies_cover_all_rows_and_sampling_respects_limits(spark):
    rows = [(int(seed >= 5), generate_random_text(seed, 10)) for seed in range(500)]
    examples_df = create_df(spark, "label int, text string", rows).repartition(4)
    for label, counts in enumerate(
        compute_document_frequencies(examples_df, word_ngrams, classes=2)
    ):
        keys = word_ngrams(
            pa.array([text for row_label, text in rows if row_label == label])
        ).keys
        assert (counts == np.bincount(keys, minlength=FEATURES)).all()
    _, labels = sample_examples(
        examples_df, [5, 495], word_ngrams, SampleLimits(rows=40), seed=0
    )
    assert 20 < len(labels) <= 40 and (labels == 0).sum() == 5
    assert (
        len(
            sample_examples(
                examples_df, [5, 495], word_ngrams, SampleLimits(text_bytes=150), seed=0
            )[1]
        )
        == 2
    )


def test_language_id_handles_edge_case_long_and_duplicate_rows(spark):
    training_rows = [
        (language, generate_language_text(language, seed, 12))
        for seed in range(300)
        for language in ("aa", "bb")
    ]
    training_rows += [
        *(("rare", generate_language_text("rare", seed, 12)) for seed in range(3)),
        (None, "no label"),
        ("aa", None),
    ]
    config = LanguageTrainingConfig(sample=SampleLimits(rows=100))
    model = fit_language_model(
        add_conflicting_columns(
            create_df(spark, "lang string, text string", training_rows)
        ),
        config,
    )
    expected = {
        generate_language_text(language, 999, 5): language for language in SYLLABLES
    }
    expected |= {
        f"{generate_language_text('aa', 1, 3)} {generate_language_text('rare', 2, 60_000)}": "rare",
        None: "und",
        "": "und",
        "12 ?😀": "und",
    }
    rows = [(None, text) for text in expected] * 2
    actual = with_language(
        add_conflicting_columns(create_documents_df(spark, rows), "score"), model
    ).collect()
    assert Counter((row.text, row.lang_pred) for row in actual) == dict.fromkeys(
        expected.items(), 2
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert_extra_columns_preserved(actual)


def test_quality_classifier_handles_edge_case_long_and_duplicate_rows(spark):
    def generate_junk_text(seed, num_words):
        return generate_random_text(seed, num_words).replace(" ", " >>> ")

    training_rows = [(1, generate_random_text(seed, 40)) for seed in range(60)] + [
        (0, generate_junk_text(seed, 40)) for seed in range(60, 80)
    ]
    training_rows += [
        (None, generate_junk_text(0, 9)),
        (7, generate_junk_text(1, 9)),
        (1, None),
        training_rows[0],
    ]
    model = fit_quality_model(
        add_conflicting_columns(
            create_df(spark, "quality int, text string", training_rows)
        )
    )
    expected = {
        generate_random_text(100, 30): 1,
        generate_junk_text(101, 30): 0,
        generate_random_text(102, 60_000): 1,
        generate_junk_text(103, 60_000): 0,
    }
    rows = [(None, text) for text in (*expected, *EDGE_CASE_TEXTS)] * 2
    actual = with_quality_score(
        add_conflicting_columns(create_documents_df(spark, rows), "score"), model
    ).collect()
    assert set(Counter((row.text, row.score) for row in actual).values()) == {2}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert {
        row.text: row.predicted for row in actual if row.text in expected
    } == expected
    assert_extra_columns_preserved(actual)


def test_classifiers_handle_empty_and_single_class_input(spark):
    schema = "lang string, quality int, text string"
    docs_df = create_documents_df(spark, [(1, "word")])
    empty_df = create_df(spark, schema, [])
    single_class_df = create_df(spark, schema, [("aa", 1, "kaki")])
    assert collect_sorted_rows(
        with_language(docs_df, fit_language_model(empty_df)), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_sorted_rows(
        with_quality_score(docs_df, fit_quality_model(empty_df)), "score"
    ) == [(0.5,)]
    language_model = fit_language_model(single_class_df)
    quality_model = fit_quality_model(single_class_df)
    assert collect_sorted_rows(
        with_language(docs_df, language_model), "lang_pred", "score"
    ) == [("aa", 1)]
    assert with_quality_score(docs_df, quality_model).first().score > 0.5
    assert (
        with_language(empty_df, language_model).collect()
        == with_quality_score(empty_df, quality_model).collect()
        == []
    )


@pytest.mark.parametrize(
    ("job", "prediction", "truth"),
    [
        (
            jobs.language_id,
            "lang_pred",
            "SELECT doc_id, lang FROM documents WHERE text != '' AND lang IS NOT NULL",
        ),
        (
            jobs.quality_classifier,
            "predicted",
            "SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL",
        ),
    ],
    ids=["language", "quality"],
)
def test_job_meets_per_class_accuracy_on_held_out_rows(
    spark, data_dir, corpus, job, prediction, truth
):
    actual = job(spark, data_dir).collect()
    labels = dict(zip(*corpus(truth).to_pydict().values()))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in actual
    )
    for label in set(labels.values()):
        held_out_rows = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row[prediction] == label for row in held_out_rows]) >= 0.94
