"""Score document quality with a support vector machine on naive Bayes features (Wang and Manning, 2012)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexastat.llm.frames import (
    Columns,
    column,
    broadcast_model,
    materialize_step,
    make_text_udf,
    with_struct_fields,
)
from hexastat.llm.kernels.learners import Example, fit_hinge, fit_sigmoid, sigmoid
from hexastat.llm.kernels.ngrams import FEATURES, word_ngrams
from hexastat.llm.training import (
    SampleLimits,
    compute_document_frequencies,
    rank_in_class,
    sample_examples,
)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings: sample limits, additive n-gram smoothing, and dual coordinate descent cost and epochs."""

    sample: SampleLimits = SampleLimits()
    smoothing: float = 2.0
    cost: float = 1.0
    epochs: int = 15
    folds: int = 3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A linear model: the log-odds of label 1 are the dot product of n-gram indicators and `weights`, plus `bias`."""

    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    label_col: str = "quality",
    text_col: str = "text",
) -> QualityModel:
    """Train a quality model on rows labelled 0 or 1, treating null text as empty.

    Log-count ratios use all labelled rows, while the SVM is fitted on a bounded sample. If only one class is
    present, every score is biased towards it. With no examples, every score is 0.5.
    """
    labelled = docs.select(
        column(label_col).cast("int"), column(text_col).cast("string")
    ).toDF("label", "text")
    labelled = materialize_step(labelled.filter("label IN (0, 1)").fillna(""))
    class_sizes = list(
        labelled.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    doc_freqs = compute_document_frequencies(labelled, word_ngrams, classes=2)
    examples, labels = sample_examples(
        labelled, class_sizes, word_ngrams, config.sample, config.seed
    )

    # Smooth in proportion to class size so that unseen n-grams favour neither class.
    class_shares = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)

    def compute_log_ratios(counts: np.ndarray) -> np.ndarray:
        log_negative, log_positive = np.log(
            np.maximum(counts, 0) / class_shares + config.smoothing
        )
        return (log_positive - log_negative).astype(np.float32)

    # Use leave-one-out counts so that an example's rare n-grams do not leak its label.
    leave_one_out_ratios = [
        compute_log_ratios(doc_freqs - one_hot[:, None]) for one_hot in np.eye(2)
    ]
    for (keys, values), label in zip(examples, labels):
        values *= leave_one_out_ratios[label].take(keys)
    weights, bias = _fit_calibrated_svm(examples, labels, config)
    return QualityModel(weights * compute_log_ratios(doc_freqs), bias)


def with_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, otherwise 0).

    Each text is scored in full, independently and without a shuffle, so duplicate rows get the same result. Null
    or empty text has no n-grams and is scored on the bias alone. Existing output columns are overwritten, and
    empty input gives empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        scores = sigmoid(word_ngrams(texts).dot(get_model().weights) + get_model().bias)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_struct_fields(
        docs,
        make_text_udf(score_batch, "score double, predicted int")(column(text_col)),
    )


def _fit_calibrated_svm(
    examples: list[Example], labels: np.ndarray, config: QualityTrainingConfig
) -> tuple[np.ndarray, float]:
    """Average the cross-validation SVMs and calibrate the result to log-odds using out-of-fold margins."""
    # Skip cross-validation if a class has fewer examples than folds, as there are too few to hold out.
    n_folds = (
        config.folds if np.bincount(labels, minlength=2).min() >= config.folds else 1
    )
    fold_ids = rank_in_class(labels) % n_folds
    margins = np.zeros(len(labels))
    fold_models = []
    for fold in range(n_folds):
        train_indices = np.flatnonzero((fold_ids != fold) | (n_folds == 1))
        train_examples = [examples[row] for row in train_indices]
        signs = 2 * labels[train_indices] - 1
        weights, bias = fit_hinge(
            train_examples, signs, FEATURES, config.cost, config.epochs, config.seed
        )
        fold_models.append((weights, bias))
        for row in np.flatnonzero(fold_ids == fold):
            keys, values = examples[row]
            margins[row] = weights[keys] @ values + bias
    weights, bias = (np.mean(params, axis=0) for params in zip(*fold_models))
    slope, intercept = fit_sigmoid(margins, labels == 1)
    return slope * weights, slope * bias + intercept
