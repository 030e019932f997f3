"""Identify languages by sparse multinomial logistic regression on TF-IDF character n-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.llm.frames import (
    Columns,
    column,
    broadcast_model,
    make_text_udf,
    with_struct_fields,
)
from hexastat.llm.kernels.learners import (
    FollowTheRegularizedLeader,
    fit_temperature,
    log_softmax,
)
from hexastat.llm.kernels.ngrams import FEATURES, character_ngrams, tf_idf
from hexastat.llm.kernels.text import decode_texts
from hexastat.llm.training import (
    SampleLimits,
    compute_document_frequencies,
    rank_in_class,
    sample_examples,
)

UNDETERMINED = "und"

# Bounds the size of the broadcast model, which has one weight column per language.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings: n-gram length, sample limits, and the FTRL learning rate and elastic-net penalties."""

    longest_ngram: int = 3
    sample: SampleLimits = SampleLimits()
    epochs: int = 3
    rate: float = 2.0
    l1: float = 0.01
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language classifier.

    `weights` has a row for each feature that is nonzero after regularization. `rows` maps features to weight
    rows, with all pruned features sharing a row of zeros.
    """

    languages: list[str]
    longest_ngram: int
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, texts: pa.Array) -> Columns:
        """Predict the most likely language and its probability for each text in a small batch."""
        features = tf_idf(character_ngrams(texts, self.longest_ngram), self.idf)
        logits = features.sum(
            self.weights.take(self.rows.take(features.keys), axis=0)
            * features.weights[:, None]
        )
        probs = np.exp(log_softmax(logits.astype(np.float64) / self.temperature))
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in decode_texts(texts)]
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, dtype=object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return {
            "lang_pred": predictions,
            "score": probs.max(axis=1) * (predictions != UNDETERMINED),
        }


def fit_language_model(
    docs: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    language_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a language classifier on rows with a non-null language and text.

    Document frequencies are computed over all such rows. The weights are fitted on a bounded sample, with
    every fifth example of each language held out for temperature calibration.
    """
    labelled_docs = docs.select(
        column(language_col).cast("string"), column(text_col).cast("string")
    )
    labelled_docs = labelled_docs.toDF("language", "text").dropna()
    class_counts = dict(
        sorted(
            labelled_docs.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
        )
    )
    if len(class_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} has more than {MAX_LANGUAGES} values")
    if not class_counts:
        return LanguageModel(
            [UNDETERMINED],
            1,
            np.zeros(FEATURES),
            np.zeros(FEATURES, int),
            np.zeros((1, 1)),
            1.0,
        )

    extract_ngrams = partial(character_ngrams, longest=config.longest_ngram)
    (doc_freqs,) = compute_document_frequencies(
        labelled_docs.selectExpr("0 AS label", "text"), extract_ngrams, classes=1
    )
    idf = (
        (np.log((1 + sum(class_counts.values())) / (1 + doc_freqs)) + 1)
        * (doc_freqs > 0)
    ).astype(np.float32)
    label = (
        (F.array_position(F.lit(list(class_counts)), F.col("language")) - 1)
        .cast("int")
        .alias("label")
    )
    examples, labels = sample_examples(
        labelled_docs.select(label, "text"),
        list(class_counts.values()),
        lambda texts: tf_idf(extract_ngrams(texts), idf),
        config.sample,
        config.seed,
    )

    holdout_mask = rank_in_class(labels) % 5 == 4
    learner = FollowTheRegularizedLeader(
        FEATURES, len(class_counts), config.rate, config.l1, config.l2
    )
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for example_idx in rng.permutation(np.flatnonzero(~holdout_mask)):
            learner.learn(examples[example_idx], labels[example_idx])
    weights = learner.weights()
    logits = [
        values @ weights[keys]
        for (keys, values), is_holdout in zip(examples, holdout_mask)
        if is_holdout
    ]
    temperature = fit_temperature(np.array(logits), labels[holdout_mask])

    is_nonzero = weights.any(axis=1)
    feature_to_row = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    weights = np.vstack(
        [np.zeros(len(class_counts), dtype=np.float32), weights[is_nonzero]]
    )
    return LanguageModel(
        list(class_counts),
        config.longest_ngram,
        idf,
        feature_to_row,
        weights,
        temperature,
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, scoring each full text independently without a shuffle.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model had no training
    data. Ties resolve to the language that sorts first, and duplicate rows get identical results. Existing columns
    with the output names are overwritten. Empty input produces empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    identify_udf = make_text_udf(
        lambda texts: get_model().identify(texts), "lang_pred string, score double"
    )
    return with_struct_fields(docs, identify_udf(column(text_col)))
