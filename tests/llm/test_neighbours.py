"""Tests for multi-index hashing against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from hexastat.llm import jobs
from hexastat.llm.kernels.hamming import Coder, MultiIndex
from hexastat.llm.neighbours import HammingIndex, IndexSettings
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("count", [1, 50, 3000])
def test_probing_retrieves_every_code_at_each_radius(count):
    codes = np.random.default_rng(count).integers(0, 2**64, count, dtype=np.uint64)
    codes = np.concatenate(
        [codes, ~codes[:1], codes[:1] ^ (codes & codes >> 7 & codes >> 19)]
    )
    distances = np.bitwise_count(codes ^ codes[0])
    rows_by_radius = [sorted(rows) for rows in MultiIndex(codes).shells(int(codes[0]))]
    assert rows_by_radius == [
        np.flatnonzero(distances == radius).tolist() for radius in range(65)
    ]


def test_training_reduces_quantization_error():
    sample = np.random.default_rng(0).normal(size=(500, 80)) * np.linspace(0.2, 3, 80)
    coders = Coder.learn(sample, 0, seed=0), Coder.learn(sample, 30, seed=0)
    untrained_l1_norm, trained_l1_norm = (
        np.abs((sample - coder.mean) @ coder.projection).sum() for coder in coders
    )
    assert trained_l1_norm > 1.03 * untrained_l1_norm and np.allclose(
        coders[1].projection.T @ coders[1].projection, np.eye(64)
    )


def compute_recall(results, vectors, query_ids):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), dtype=np.float64)
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(ids.tolist(), np.sqrt(((matrix - vectors[query_id]) ** 2).sum(axis=1)))
        )
        ranked = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        assert [rank for rank, _, _ in ranked] == list(
            range(1, 11)
        ) and ranked == sorted(ranked, key=lambda r: r[1:])
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-12)
            for _, score, vec_id in ranked
        )
        nearest_ids = sorted(
            set(distances) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        hits += len({vec_id for _, _, vec_id in ranked} & set(nearest_ids))
    return hits / (10 * len(query_ids))


def test_recall_with_clusters_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = (
        5
        + rng.normal(size=(30, 96))[rng.integers(0, 30, 3000)]
        + rng.normal(size=(3000, 96))
    )
    matrix = (matrix * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    matrix[::3] = matrix[0]
    embeddings_df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(matrix.tolist()))
    )
    index = HammingIndex.of(
        embeddings_df, IndexSettings(sample_rows=500, shard_values=10_000)
    )
    actual = index.search(embeddings_df.filter("vec_id % 20 = 0")).collect()
    assert (
        compute_recall(actual, dict(enumerate(matrix.tolist())), range(0, 3000, 20))
        >= 0.95
    )


def test_search_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0, 0.0]),
        (None, [1.0, 0.1]),
    ]
    embeddings_df = add_conflicting_columns(
        create_df(
            spark, EMBEDDINGS_SCHEMA, [*rows, *rows, *enumerate(invalid_vectors, 10)]
        ),
        "score",
        "vector",
    )
    actual_df = HammingIndex.of(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows_equal(
        collect_sorted_rows(actual_df), [(0, 1, 4, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert HammingIndex.of(embeddings_df).search(embeddings_df).collect() == []


def test_job_recall(spark, data_dir, corpus):
    table = corpus(
        "SELECT vec_id, embedding FROM embeddings WHERE list_count(embedding) = len(embedding)"
    )
    vectors = dict(zip(*table.to_pydict().values()))
    actual = jobs.embedding_neighbours(spark, data_dir).collect()
    assert (
        compute_recall(
            actual, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )
