"""Classifier training inputs: document frequencies over all examples and a size-limited training sample."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexastat.llm.frames import column
from hexastat.llm.kernels.arrays import SparseRows
from hexastat.llm.kernels.learners import Example
from hexastat.llm.kernels.ngrams import FEATURES
from hexastat.llm.kernels.text import chunks

Featurizer = Callable[[pa.Array], SparseRows]

# Counts are shuffled and summed in blocks of this many features.
_FEATURES_PER_BLOCK = 2**10


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of distinct examples and total bytes of text in a training sample."""

    rows: int = 6000
    text_bytes: int = 32 * 2**20


def is_held_out(
    id_col: str = "doc_id", num_folds: int = 4, holdout_fold: int = 2
) -> Column:
    """Return whether a row is in the holdout fold, based on the CRC-32 of its ID cast to a string."""
    return (
        F.crc32(column(id_col).cast("string").cast("binary")) % num_folds
        == holdout_fold
    )


def compute_document_frequencies(
    examples: DataFrame, featurize: Featurizer, classes: int
) -> np.ndarray:
    """Count the examples whose `text` contains each feature, for each `label` in `range(classes)`."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(classes * FEATURES, dtype=np.int64)
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            features = featurize(chunk["text"])
            class_offsets = chunk["label"].to_numpy() * np.int64(FEATURES)
            np.add.at(
                counts,
                np.repeat(class_offsets, np.diff(features.offsets)) + features.keys,
                1,
            )
        blocks = counts.reshape(-1, _FEATURES_PER_BLOCK)
        yield _blocks_to_record_batch(
            {block: blocks[block] for block in np.flatnonzero(blocks.any(axis=1))}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(
                    counts.as_buffer(), "<i8"
                )
        yield _blocks_to_record_batch(sums)

    schema = "block long, counts binary"
    block_totals = (
        examples.mapInArrow(count_features, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )
    frequencies = np.zeros((classes, FEATURES), dtype=np.int64)
    for block, counts in block_totals.collect():
        frequencies.reshape(-1, _FEATURES_PER_BLOCK)[block] = np.frombuffer(
            counts, "<i8"
        )
    return frequencies


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array(
        [values.astype("<i8").tobytes() for values in blocks.values()], pa.binary()
    )
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int64()), "counts": counts}
    )


def sample_examples(
    examples: DataFrame,
    class_sizes: list[int],
    featurize: Featurizer,
    limits: SampleLimits,
    seed: int,
) -> tuple[list[Example], np.ndarray]:
    """Return the features and labels of a seeded sample of untruncated texts, in random order.

    A quarter of the sample is allocated equally across classes so that rare classes are represented. Examples
    are deduplicated. The result does not depend on the partitioning.
    """
    weights = [
        0.75 / max(sum(class_sizes), 1) + 0.25 / (len(class_sizes) * max(size, 1))
        for size in class_sizes
    ]
    sampling_rate = F.lit([limits.rows * weight for weight in weights])[F.col("label")]
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(2**53)) / 2**53 / sampling_rate
    candidates = examples.withColumn("draw", draw).filter(
        f"draw < 1 AND octet_length(text) <= {limits.text_bytes}"
    )
    top_rows = candidates.distinct().orderBy("draw", "label").limit(limits.rows)
    with_cumulative_bytes = top_rows.selectExpr(
        "*", "sum(octet_length(text)) OVER (ORDER BY draw, label) AS bytes"
    )
    sample = with_cumulative_bytes.filter(f"bytes <= {limits.text_bytes}").toArrow()
    texts = sample["text"].combine_chunks()
    return [
        row for rows in chunks(texts) for row in featurize(texts[rows]).split()
    ], sample["label"].to_numpy()


def rank_in_class(labels: np.ndarray) -> np.ndarray:
    """Return each example's zero-based position within its class, for building stratified folds."""
    order = np.argsort(labels, kind="stable")
    ranks = np.empty(len(labels), dtype=np.int64)
    ranks[order] = np.arange(len(labels)) - np.searchsorted(
        labels[order], labels[order]
    )
    return ranks
