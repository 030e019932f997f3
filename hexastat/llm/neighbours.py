"""Approximate nearest neighbour search over embeddings, using multi-index hashing with exact reranking."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import aliased_exprs
from hexastat.llm.frames import column, broadcast_model, materialize_step
from hexastat.llm.kernels.hamming import BITS, Coder, MultiIndex, estimate_search_radius

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a `HammingIndex`.

    The encoder is trained on at most `sample_rows` vectors, then applied to all of them. Each task holds one
    index shard and one query block, each with about `shard_values` vector components in total.
    """

    sample_rows: int = 8192
    iterations: int = 30
    seed: int = 0
    shard_values: int = 2**22
    min_shards: int = 8
    id_col: str = "vec_id"
    vector_col: str = "embedding"


@dataclass(frozen=True)
class HammingIndex:
    """A materialized index of `id`, `vector` and `code` rows, sharded by a hash of the id.

    Candidates and queries are skipped if the id is null, or if the vector is null, is all zeros, has a null or
    non-finite component, or does not have the most common dimension. Results are deduplicated by id, keeping
    the smallest distance. Other columns are ignored.
    """

    rows: DataFrame
    size: int
    coder: Coder
    settings: IndexSettings

    @classmethod
    def of(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "HammingIndex":
        """Fit the rotation and encode every vector. With no valid vectors, the index is empty and returns no matches."""
        vectors = _filter_valid_embeddings(embeddings, settings)
        dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dimension, size = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == dimension)
        sample_key = F.pmod(F.xxhash64("id", F.lit(settings.seed)), F.lit(size + 1))
        sample = (
            vectors.filter(sample_key <= settings.sample_rows)
            .orderBy(sample_key, "id")
            .limit(settings.sample_rows)
            .toArrow()
        )
        sample = (
            _to_matrix(sample["vector"].combine_chunks())
            if len(sample)
            else np.zeros((1, dimension))
        )
        coder = Coder.learn(sample, settings.iterations, settings.seed)
        return cls(
            materialize_step(_with_hash_code(vectors, coder)), size, coder, settings
        )

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and Euclidean `score`.

        Rows with the query's own id are excluded, and ties go to the smaller id. In each shard, the Hamming radius
        grows until a vector closer than the current k-th result would fall within it with probability `recall`.
        Every code within that radius is retrieved and reranked in double precision; bucket sizes are not capped.
        """
        mean, settings = self.coder.mean, self.settings
        encoded_queries = materialize_step(
            _with_hash_code(
                _filter_valid_embeddings(queries, settings).filter(
                    F.size("vector") == len(mean)
                ),
                self.coder,
            )
        )
        n_shards = max(
            settings.min_shards,
            math.ceil(self.size * len(mean) / settings.shard_values),
        )
        n_blocks = max(
            1,
            math.ceil(
                encoded_queries.count() * max(len(mean), 3 * k) / settings.shard_values
            ),
        )

        def assign_tiles(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            tile_exprs = {
                bucket_col: f"pmod(xxhash64(id), {n_buckets})",
                replica_col: f"explode(sequence(0L, {n_replicas - 1}))",
            }
            return df.select("*", *aliased_exprs(**tile_exprs))

        candidate_groups = assign_tiles(
            self.rows, "shard", n_shards, "block", n_blocks
        ).groupBy("shard", "block")
        query_groups = assign_tiles(
            encoded_queries, "block", n_blocks, "shard", n_shards
        ).groupBy("shard", "block")
        matches = candidate_groups.cogroup(query_groups).applyInArrow(
            lambda shard, query_block: _search_tile(
                shard, query_block, mean, k, recall
            ),
            "query_id long, vec_id long, score double",
        )
        ranked = matches.withColumn(
            "rank",
            F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"),
        )
        return ranked.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_embeddings(
    embeddings: DataFrame, settings: IndexSettings
) -> DataFrame:
    vectors = embeddings.select(
        column(settings.id_col).cast("long"), column(settings.vector_col)
    ).toDF("id", "vector")
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten().to_numpy(False).astype(np.float64).reshape(len(vectors), -1)
    )


def _with_hash_code(vectors: DataFrame, coder: Coder) -> DataFrame:
    get_coder = broadcast_model(vectors.sparkSession, coder)

    def encode(batch: pa.Array) -> pa.Array:
        return pa.array(get_coder().encode(_to_matrix(batch)).view(np.int64))

    return vectors.withColumn("code", F.arrow_udf(encode, "long")("vector"))


def _unpack_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["id"].to_numpy(),
        _to_matrix(rows["vector"].combine_chunks()),
        rows["code"].to_numpy().view(np.uint64),
    )


def _search_tile(
    shard: pa.Table, query_block: pa.Table, mean: np.ndarray, k: int, recall: float
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    ids, vectors, codes = _unpack_rows(shard)
    index = MultiIndex(codes)
    norms = np.linalg.norm(vectors - mean, axis=1)
    norm_range = (norms.min(), norms.max())
    results = []
    for query_id, query, code in zip(*_unpack_rows(query_block)):
        nearest_ids = ids[:0]
        scores = norms[:0]
        query_norm = np.linalg.norm(query - mean)
        max_radius = BITS
        for radius, rows in enumerate(index.shells(int(code))):
            rows = rows[ids[rows] != query_id]
            if len(rows):
                distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
                nearest_ids, scores = _best(
                    np.append(nearest_ids, ids[rows]), np.append(scores, distances), k
                )
                max_radius = (
                    estimate_search_radius(scores[-1], query_norm, norm_range, recall)
                    if len(scores) == k
                    else BITS
                )
            if radius + 1 > max_radius:
                break
        results.append((np.full(len(nearest_ids), query_id), nearest_ids, scores))
    pairs = pa.table(
        [np.concatenate(values) for values in zip(*results)], schema=_RESULT_SCHEMA
    )
    deduplicated = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "min")]
    )
    return deduplicated.rename_columns(_RESULT_SCHEMA.names)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, scores))
    top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_k], scores[top_k]
