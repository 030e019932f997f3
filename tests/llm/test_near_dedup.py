"""Tests for weighted MinHash signatures, and for near-duplicate clustering against an all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hexastat.llm import jobs
from hexastat.llm.kernels.arrays import SparseRows
from hexastat.llm.kernels.darts import compute_signatures
from hexastat.llm.kernels.shingles import count_shingles, similarity_matrix
from hexastat.llm.near_dedup import NearDedupConfig, with_duplicate_class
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
    assert_rows_equal,
    find_connected_components,
    collect_sorted_rows,
)


def shingles(text):
    """Return a set with one hash per shingle occurrence, so that plain Jaccard similarity equals weighted Jaccard."""
    tokens = words(text)
    counts = Counter(
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return {
        hash((shingle, occurrence))
        for shingle, count in counts.items()
        for occurrence in range(count)
    }


def jaccard_similarity(a, b):
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def cluster_duplicates_brute_force(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if None not in (doc_id, text)
    }

    def is_near_duplicate(a, b):
        return (
            0.7 < len(shingle_sets[a]) / len(shingle_sets[b]) < 1.3
            and jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        )

    class_ids = {
        doc_id: min(component)
        for component in find_connected_components(shingle_sets, is_near_duplicate)
        for doc_id in component
    }
    return [(doc_id, class_ids.get(doc_id, doc_id)) for doc_id, _ in rows]


@pytest.mark.parametrize("elements", [1, 3, 40, 5000])
def test_signature_match_rate_estimates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).integers(1, 20, (2, elements))
    weighted_sets = SparseRows(
        np.tile(np.arange(elements, dtype=np.uint64), 2),
        weights.ravel(),
        np.arange(3) * elements,
    )
    match_rate = np.mean(
        [
            np.equal(*compute_signatures(weighted_sets, 256, seed)).mean()
            for seed in range(40)
        ]
    )
    assert match_rate == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )
    assert (
        compute_signatures(weighted_sets.take(np.array([1])), 256, 0)
        == compute_signatures(weighted_sets, 256, 0)[1]
    ).all()


def test_similarity_matrix_matches_exact_jaccard():
    texts = [
        replace_random_words(generate_random_text(0, 60), seed, seed % 5)
        for seed in range(20)
    ] + [generate_random_text(seed, 90, 2) for seed in range(9)]
    expected = [
        [jaccard_similarity(shingles(a), shingles(b)) for b in texts] for a in texts
    ]
    assert similarity_matrix(count_shingles(pa.array(texts), 5)).tolist() == expected


def test_large_clusters_match_brute_force_with_small_block_size(spark):
    edit_chain = [generate_random_text(1, 200)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 4))
    large_cluster = [
        replace_random_words(generate_random_text(2, 150), seed, 1 + seed % 4)
        for seed in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_random_text(3, 100)} {generate_random_text(seed // 2, 16)} end{seed}"
        for seed in range(20, 80)
    ]
    threshold_texts = [
        generate_random_text(4, 84),
        generate_random_text(4, 104),
        generate_random_text(5, 83),
        generate_random_text(5, 104),
    ]
    long_texts = [
        generate_random_text(6, 80_000),
        replace_random_words(generate_random_text(6, 80_000), 0, 99),
        f"{generate_random_text(6, 40_000)} {generate_random_text(7, 40_000)}",
    ]
    weighted_texts = ["a b c " * 10, "a b c " * 11, "a b c " * 40, "a b", "a\nb", "b a"]
    texts = [
        *edit_chain,
        *large_cluster,
        *large_cluster[:30],
        *shared_prefix_texts,
        *threshold_texts,
        *long_texts,
        *weighted_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(100 - i, text) for i, text in enumerate(texts)]
    rows += [*rows[:3], (None, edit_chain[0])]
    actual = with_duplicate_class(
        add_conflicting_columns(create_documents_df(spark, rows), "kept"),
        NearDedupConfig(block_shingles=4096),
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.class_id) for row in actual],
        cluster_duplicates_brute_force(rows),
    )
    assert all(
        row.kept == (row.doc_id is not None and row.doc_id == row.class_id)
        for row in actual
    )
    assert_extra_columns_preserved(actual)


def test_empty_table(spark):
    assert with_duplicate_class(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir, corpus):
    rows = list(zip(*corpus("SELECT doc_id, text FROM documents").to_pydict().values()))
    assert_rows_equal(
        collect_sorted_rows(jobs.near_dedup(spark, data_dir), "doc_id", "class_id"),
        cluster_duplicates_brute_force(rows),
    )
