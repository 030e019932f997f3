"""Remove long passages that also appear in an earlier document by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1 words, so a text is a walk and a
duplicate passage is a path shared by two documents. The full graph is never materialized. As in minimizer-based
compaction (Chikhi, Limasset and Medvedev, 2016), texts are split into short walks with one minimizer each:

1. Drop minimizers found in only one document, as they have no duplicate edges. This prunes most of the corpus.
2. Group identical walks and mark every occurrence after the first document as a duplicate.
3. Expand walks into single edges where different walks share a minimizer, the only places the graph branches.
4. Merge duplicate walks and edges at non-branching nodes to form maximal paths.
5. Verify the words of each path against the corresponding span in the source document.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hexastat.functions.expressions import aliased_exprs, quoted
from hexastat.llm.frames import (
    Columns,
    column,
    flat_map_texts,
    skew_join,
    hint_shuffle_hash,
    materialize_step,
    make_text_udf,
    select_versioned_texts,
    with_lookup_fields,
)
from hexastat.llm.kernels.arrays import ranges_to_mask, ranges
from hexastat.llm.kernels.kmers import hash_kmers, split_by_minimizer, hash_passages
from hexastat.llm.kernels.text import remove_words, split_words
from hexastat.operators.skew import salted_left_join

WINDOW_WORDS = 50

# Key columns identifying a text and the source text it duplicates.
_DOC_KEY = ["id", "version"]
_SOURCE_KEY = ["source", "source_version"]


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every run of `window` consecutive words that also appears in a document with a smaller id.

    Replaces each text with its remaining words, preserving layout, and adds `n_words` (the count before removal)
    and `n_removed`, overwriting any input columns with those names. Windows are matched against the original input.
    A span is removed only if its digest matches the source's, so window hash collisions cannot cause false removals.

    Null and empty texts have no words and are left unchanged, as is any text shorter than a window. A text is never
    deduplicated against itself or rows with the same id. Each row is evaluated on its own text, so duplicate rows
    get the same result. Rows with a null id are neither used as sources nor modified. Empty input gives empty output.
    """
    spans = repeated_spans(docs, window, id_col, text_col)
    spans_by_doc = materialize_step(
        spans.groupBy(*_DOC_KEY).agg(
            *aliased_exprs(spans="collect_list(struct(start, length, digest))")
        )
    )
    schema = f"{quoted(text_col)} string, n_words long, n_removed long"
    remove_spans_udf = make_text_udf(partial(_remove_spans, text_col=text_col), schema)
    return with_lookup_fields(
        docs,
        id_col,
        spans_by_doc,
        lambda lookup: remove_spans_udf(column(text_col), lookup["spans"]),
        text_col,
    )


def repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the duplicate spans, one row per compacted path.

    The `length` words at word offset `start` in `id` duplicate those at `source_start` in `source`. The source has
    a smaller id, and `digest` is the digest of the source span. `version` and `source_version` distinguish texts
    that share an id.
    """
    texts = select_versioned_texts(docs, id_col, text_col)
    schema = "id long, version long, start int, edges int, minimizer long, label long"
    walks = materialize_step(
        flat_map_texts(texts, partial(_extract_walks, k=window), schema)
    )
    buckets = walks.groupBy("minimizer").agg(
        *aliased_exprs(
            walks="count(*)",
            is_shared="min(id) < max(id)",
            branches="min(label) < max(label)",
        )
    )
    buckets = materialize_step(buckets.filter("is_shared").drop("is_shared"))
    shared_walks = materialize_step(
        skew_join(walks, buckets, ["minimizer"], "walks").drop("walks")
    )

    walk_keys = ["minimizer", "label", "edges", "branches"]
    walks_with_source = skew_join(
        shared_walks,
        materialize_step(_find_first_occurrences(shared_walks, walk_keys)),
        walk_keys,
        "occurrences",
    )
    walks_with_source = materialize_step(
        walks_with_source.filter("source < id OR branches").drop(
            "minimizer", "label", "branches", "occurrences"
        )
    )
    # Expand every occurrence in a walk's first document, since each may contain edges found in an earlier document.
    branching_ranges = walks_with_source.filter("source = id").selectExpr(
        *_DOC_KEY, "start", "edges AS length"
    )
    edges = _read_ranges(
        texts,
        branching_ranges,
        partial(_extract_edges, k=window),
        "id long, version long, start int, label long",
    )
    first_edges = materialize_step(
        _find_first_occurrences(edges, ["label"]).filter("occurrences > 1")
    )

    segment_cols = *_DOC_KEY, "start", *_SOURCE_KEY, "source_start"
    repeated_walks = walks_with_source.selectExpr(*segment_cols, "edges")
    repeated_edges = skew_join(edges, first_edges, ["label"], "occurrences").selectExpr(
        *segment_cols, "1 AS edges"
    )
    segments = materialize_step(
        repeated_walks.union(repeated_edges).filter("source < id")
    )
    paths = materialize_step(_compact_paths(segments, window))

    source_span_keys = [*_SOURCE_KEY, "source_start", "length"]
    source_ranges = (
        paths.select(*source_span_keys).distinct().toDF(*_DOC_KEY, "start", "length")
    )
    digests = _read_ranges(
        texts,
        source_ranges,
        _compute_digests,
        "id long, version long, start int, length int, digest binary",
    )
    return salted_left_join(
        paths,
        digests.toDF(*source_span_keys, "digest").distinct(),
        source_span_keys,
        _DOC_KEY,
    )


def _find_first_occurrences(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    first_occurrences = occurrences.groupBy(*keys).agg(
        *aliased_exprs(first="min(struct(id, version, start))", occurrences="count(*)")
    )
    source_cols = aliased_exprs(
        source="first.id", source_version="first.version", source_start="first.start"
    )
    return first_occurrences.select(*keys, *source_cols, "occurrences")


def _read_ranges(
    texts: DataFrame,
    doc_ranges: DataFrame,
    read_fn: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Join each document's `doc_ranges` to its text, apply `read_fn`, and materialize the result."""
    ranges_by_doc = doc_ranges.groupBy(*_DOC_KEY).agg(
        *aliased_exprs(ranges="collect_set(struct(start, length))")
    )
    return materialize_step(
        flat_map_texts(
            texts.join(hint_shuffle_hash(ranges_by_doc), _DOC_KEY), read_fn, schema
        )
    )


def _compact_paths(segments: DataFrame, window: int) -> DataFrame:
    """Merge segments that are adjacent in both their document and its source into maximal paths.

    Incoming and outgoing segments are joined at each node. A match continues the path, and unmatched nodes are
    path endpoints. Segments from duplicate rows are deduplicated first to avoid a many-to-many join.
    """
    alignment_keys = [*_DOC_KEY, *_SOURCE_KEY, "shift"]
    with_shift = segments.selectExpr("*", "source_start - start AS shift")
    outgoing = (
        with_shift.selectExpr(*alignment_keys, "start AS node")
        .distinct()
        .selectExpr("*", "true AS leaves")
    )
    incoming = (
        with_shift.selectExpr(*alignment_keys, "start + edges AS node")
        .distinct()
        .selectExpr("*", "true AS arrives")
    )
    endpoints = outgoing.join(incoming, [*alignment_keys, "node"], "full").filter(
        "leaves IS NULL OR arrives IS NULL"
    )
    last_node = (
        f"lead(node) OVER (PARTITION BY {', '.join(alignment_keys)} ORDER BY node)"
    )
    span_cols = aliased_exprs(
        start="node",
        length=f"{last_node} - node + {window - 1}",
        source_start="node + shift",
    )
    return (
        endpoints.select(*_DOC_KEY, *_SOURCE_KEY, "leaves", *span_cols)
        .filter("leaves AND length > 0")
        .drop("leaves")
    )


def _flatten_ranges(range_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of range lists into arrays of row indices, starts and lengths."""
    flattened = range_lists.flatten()
    start, length = (flattened.field(name).to_numpy() for name in ("start", "length"))
    return range_lists.value_parent_indices().to_numpy(), start, length


def _take_doc_keys(batch: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: batch[name].take(rows) for name in _DOC_KEY}


def _extract_walks(batch: pa.RecordBatch, k: int) -> Columns:
    walks = split_by_minimizer(split_words(batch["text"]), k)
    return {**_take_doc_keys(batch, walks.text), **walks._asdict()}


def _extract_edges(batch: pa.RecordBatch, k: int) -> Columns:
    words, (row_idx, start, length) = split_words(batch["text"]), _flatten_ranges(
        batch["ranges"]
    )
    row_idx = np.repeat(row_idx, length)
    start = ranges(start, length)
    return {
        **_take_doc_keys(batch, row_idx),
        "start": start,
        "label": hash_kmers(words, k)[words.offsets[row_idx] + start],
    }


def _compute_digests(batch: pa.RecordBatch) -> Columns:
    row_idx, start, length = _flatten_ranges(batch["ranges"])
    digests = hash_passages(split_words(batch["text"]), row_idx, start, length)
    return {
        **_take_doc_keys(batch, row_idx),
        "start": start,
        "length": length,
        "digest": digests,
    }


def _remove_spans(texts: pa.Array, spans: pa.Array, text_col: str) -> Columns:
    words, (row_idx, start, length) = split_words(texts), _flatten_ranges(spans)
    span_digests = pa.array(hash_passages(words, row_idx, start, length), pa.binary())
    source_digests = spans.flatten().field("digest")
    verified = pc.equal(span_digests, source_digests).fill_null(False).to_numpy(False)
    first_word_idx = words.offsets[row_idx] + start
    removal_mask = ranges_to_mask(
        first_word_idx[verified], (first_word_idx + length)[verified], len(words.starts)
    )
    return {
        text_col: remove_words(texts, words, removal_mask),
        "n_words": words.counts,
        "n_removed": words.sum(removal_mask),
    }
