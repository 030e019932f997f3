"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures and exact similarity verification.

Candidate pairs are never materialized. Documents that share a band are grouped into tiles of bounded size.
Each task compares a whole tile at once and emits only a spanning forest of its similarity graph:

1. Exact duplicates are collapsed into one representative.
2. Each representative is assigned to one tile, that of its anchor (the most central nearby document). This
   connects most of each near-duplicate cluster in linear work.
3. A bucket is unresolved if it spans multiple such tiles and multiple clusters. Its members are compared in further
   tiles unless they are already in the same cluster, so no bucket is capped and no candidate is skipped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexastat.functions.expressions import aliased_exprs
from hexastat.kernels.forests import find_component_roots
from hexastat.llm.frames import (
    Columns,
    column,
    flat_map_texts,
    select_valid_texts,
    skew_join,
    hint_shuffle_hash,
    temp_column_name,
    materialize_step,
    with_lookup_fields,
)
from hexastat.llm.kernels.arrays import combine, mix64
from hexastat.llm.kernels.darts import compute_signatures
from hexastat.llm.kernels.shingles import count_shingles, similarity_matrix
from hexastat.operators.graphs import connected_components

# Minimum load per document, in shingles, when sizing blocks. This bounds the size of a tile's similarity matrix.
_MIN_LOAD = 512


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingle counts is at least `threshold`. With the
    default bands, the LSH false negative rate is 1 in 20,000 at the threshold and 1 in two million at 0.85.
    A tile consists of one or two blocks of about `block_shingles` shingles each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    seed: int = 0
    block_shingles: int = 2**18


def with_duplicate_class(
    docs: DataFrame,
    nearness: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `class_id`, the smallest id in the row's connected component, and `kept`, true if that is the row's id.

    Texts are compared in full, regardless of length. A text shorter than one shingle matches only its exact
    duplicates, so all texts without words form one cluster; null texts never match. Rows with the same id count as
    one document; if their texts differ, the one that sorts first is used for near-duplicate comparison. Rows with a
    null id get a null `class_id` and are not kept. Existing columns with the output names are overwritten. Empty
    input produces empty output.
    """
    doc_id = column(id_col).cast("long")

    def build_cluster_fields(match: Column) -> Column:
        class_id = F.coalesce(match["class_id"], doc_id)
        return F.struct(
            class_id.alias("class_id"),
            (doc_id.isNotNull() & match.isNull()).alias("kept"),
        )

    return with_lookup_fields(
        docs,
        id_col,
        _find_duplicates(select_valid_texts(docs, id_col, text_col), nearness),
        build_cluster_fields,
    )


def drop_near_duplicates(
    docs: DataFrame,
    nearness: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per `with_duplicate_class` cluster, even if that row is duplicated."""
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    duplicates = _find_duplicates(
        select_valid_texts(docs, id_col, text_col), nearness
    ).select(F.col("id").alias(key_col))
    representatives = docs.withColumn(key_col, column(id_col).cast("long")).join(
        hint_shuffle_hash(duplicates), key_col, "left_anti"
    )
    ranked = representatives.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(column(text_col))),
    )
    return ranked.filter(f"{key_col} IS NOT NULL AND {row_num_col} = 1").drop(
        key_col, row_num_col
    )


def _find_duplicates(texts: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Return every `id` except the smallest in each cluster, with that smallest id as `class_id`."""
    schema = "id long, shingles long, high long, low long, buckets array<long>"
    sketches = materialize_step(
        flat_map_texts(texts, partial(_compute_sketches, nearness=nearness), schema)
    )
    representatives = (
        sketches.groupBy("high", "low")
        .agg(*aliased_exprs(original="min(id)", copies="count(*)"))
        .filter("copies > 1")
    )
    exact_duplicates = skew_join(
        sketches, materialize_step(representatives), ["high", "low"], "copies"
    )
    exact_duplicates = materialize_step(
        exact_duplicates.filter("id != original").select("id", "original")
    )

    members = _get_bucket_members(
        sketches.join(hint_shuffle_hash(exact_duplicates), "id", "left_anti")
    )
    assignments = materialize_step(
        _assign_blocks(
            materialize_step(_with_anchor_document(members)),
            ["home"],
            nearness.block_shingles,
        )
    )
    candidate_texts = texts.join(hint_shuffle_hash(assignments), "id", "left_semi")
    candidate_texts = materialize_step(
        candidate_texts.groupBy("id").agg(*aliased_exprs(text="min(text)"))
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(candidate_texts, "id").groupBy("tile")
        return materialize_step(
            grouped.applyInArrow(
                lambda tile: _find_spanning_edges(tile, nearness), "id long, other long"
            )
        )

    edges = find_edges(
        assignments.selectExpr(
            "explode(array(id, home)) AS id", "block AS tile"
        ).distinct()
    )
    components = materialize_step(connected_components(edges))
    remaining_edges = find_edges(
        _build_remaining_tiles(
            members, assignments, components, nearness.block_shingles
        )
    )

    nodes = materialize_step(
        connected_components(components.union(remaining_edges).union(exact_duplicates))
    )
    clusters = materialize_step(
        nodes.groupBy("component").agg(
            *aliased_exprs(class_id="min(node)", size="count(*)")
        )
    )
    clustered_nodes = skew_join(nodes, clusters, ["component"], "size")
    return clustered_nodes.filter("node != class_id").selectExpr(
        "node AS id", "class_id"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document LSH buckets. A document's `centrality` is the total size of its buckets."""
    bands = sketches.selectExpr(
        "id", f"greatest(shingles, {_MIN_LOAD}) AS load", "explode(buckets) AS bucket"
    )
    bucket_sizes = materialize_step(
        bands.groupBy("bucket").agg(*aliased_exprs(size="count(*)")).filter("size > 1")
    )
    centrality = "sum(size) OVER (PARTITION BY id) AS centrality"
    return materialize_step(
        skew_join(bands, bucket_sizes, ["bucket"], "size").selectExpr(
            "id", "load", "bucket", centrality
        )
    )


def _with_anchor_document(members: DataFrame) -> DataFrame:
    """Return one row per document with its anchor (`home`): the most central document within two bucket hops.

    With only one hop, a loosely connected cluster would have dozens of anchors, whose small blocks would all need
    to be compared with each other.
    """
    anchors = members.selectExpr("bucket", "struct(centrality, id) AS home")
    for _ in range(2):
        bucket_anchors = materialize_step(
            anchors.groupBy("bucket").agg(
                *aliased_exprs(centre="max(home)", size="count(*)")
            )
        )
        anchors = skew_join(members, bucket_anchors, ["bucket"], "size")
        anchors = anchors.selectExpr(
            "id", "load", "bucket", "max(centre) OVER (PARTITION BY id) AS home"
        )
    return anchors.selectExpr("id", "load", "home.id AS home").distinct()


def _assign_blocks(
    docs: DataFrame, group_cols: list[str], block_load: int
) -> DataFrame:
    """Add `block` to materialized `docs`, hash-partitioning each group into enough blocks for its total `load`."""
    block_counts = materialize_step(
        docs.groupBy(*group_cols).agg(
            *aliased_exprs(blocks=f"ceil(sum(load) / {block_load})")
        )
    )
    block_id = F.xxhash64(*group_cols, F.pmod(F.xxhash64("id"), F.col("blocks")))
    return (
        skew_join(docs, block_counts, group_cols, "blocks")
        .withColumn("block", block_id)
        .drop("blocks")
    )


def _build_remaining_tiles(
    members: DataFrame, assignments: DataFrame, components: DataFrame, block_load: int
) -> DataFrame:
    """Return (`id`, `tile`) rows covering every pair in a bucket that is not already compared or connected."""
    labelled_docs = assignments.join(components.toDF("id", "component"), "id", "left")
    labelled_docs = labelled_docs.selectExpr(
        "id", "load", "home", "block", "coalesce(component, id) AS component"
    )
    candidates = materialize_step(
        members.select("bucket", "id").join(labelled_docs, "id")
    )
    is_unresolved = "min(component) < max(component) AND min(block) < max(block)"
    buckets = materialize_step(
        candidates.groupBy("bucket")
        .agg(*aliased_exprs(size="count(*)", is_open=is_unresolved))
        .filter("is_open")
    )
    candidates = materialize_step(
        skew_join(candidates, buckets, ["bucket"], "size").select(
            "bucket", "id", "load", "home", "component"
        )
    )

    # Give each anchor's largest cluster dedicated blocks, since those need not be compared with each other.
    docs = candidates.drop("bucket").distinct()
    cluster_sizes = docs.groupBy("home", "component").count()
    largest_clusters = cluster_sizes.groupBy("home").agg(
        *aliased_exprs(
            main="max(struct(count, component)).component", size="sum(count)"
        )
    )
    docs = skew_join(docs, materialize_step(largest_clusters), ["home"], "size")
    docs = materialize_step(
        docs.selectExpr("id", "load", "home", "component = main AS is_main")
    )
    blocks = _assign_blocks(docs, ["home", "is_main"], block_load).select("id", "block")

    single_cluster_agg = aliased_exprs(
        only_class="if(min(component) = max(component), min(component), NULL)"
    )
    bucket_blocks = materialize_step(
        candidates.join(blocks, "id")
        .groupBy("bucket", "block")
        .agg(*single_cluster_agg)
    )
    block_pairs = bucket_blocks.join(
        bucket_blocks.toDF("bucket", "other_block", "other_class"), "bucket"
    )
    block_pairs = block_pairs.filter(
        "block <= other_block AND (only_class = other_class) IS NOT TRUE"
    )
    tiles = block_pairs.selectExpr(
        "xxhash64(block, other_block) AS tile",
        "explode(array(block, other_block)) AS block",
    )
    return blocks.join(tiles.distinct(), "block").select("id", "tile")


def _compute_sketches(batch: pa.RecordBatch, nearness: NearDedupConfig) -> Columns:
    shingle_sets = count_shingles(batch["text"], nearness.shingle_words)
    signatures = compute_signatures(
        shingle_sets, nearness.bands * nearness.band_rows, nearness.seed
    )
    buckets = signatures.reshape(-1, nearness.band_rows).sum(axis=1).view(np.int64)
    content_hashes = combine(shingle_sets.keys, shingle_sets.weights)
    return {
        "id": batch["id"],
        "shingles": shingle_sets.sum(shingle_sets.weights),
        "high": shingle_sets.sum(content_hashes).view(np.int64),
        "low": shingle_sets.sum(mix64(content_hashes)).view(np.int64),
        "buckets": pa.FixedSizeListArray.from_arrays(buckets, nearness.bands),
    }


def _find_spanning_edges(tile: pa.Table, nearness: NearDedupConfig) -> pa.Table:
    ids = tile["id"].to_numpy()
    similarities = similarity_matrix(
        count_shingles(tile["text"].combine_chunks(), nearness.shingle_words)
    )
    roots = ids[
        find_component_roots(
            *np.nonzero(np.triu(similarities >= nearness.threshold, 1)), len(ids)
        )
    ]
    return pa.table({"id": ids[ids != roots], "other": roots[ids != roots]})
