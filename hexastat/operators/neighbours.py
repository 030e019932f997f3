"""Exact k-nearest-neighbour joins in at most two search passes, regardless of the distance to the neighbours.

1. The space is partitioned into tiles with a bounded number of points. If duplicate coordinates still leave a
   tile oversized, each location is first pruned to the k candidates that could be selected.
2. Each row searches its own tile. To avoid skew from dense areas or duplicate coordinates, the rows of a hot
   tile are split into slices of bounded size, and the tile's candidates are replicated to each slice.
3. The few rows whose neighbours could lie across a tile boundary also search every tile within their radius.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hexastat.functions.expressions import double_literal, aliased_exprs
from hexastat.kernels.batches import coordinates
from hexastat.kernels.kdtree import KdTree
from hexastat.operators.ranking import top_k_per_group
from hexastat.operators.skew import salted_left_join
from hexastat.operators.tiles import SAFETY_FACTOR, TILE_SIZE, Space, Tiling, Workload
from hexastat.storage.scratch import materialize

# A task keeps all results for one slice in memory, so tiles and slices shrink as k grows.
NEIGHBOURS_PER_SLICE = 500_000

# A row-wise transform that may add columns and replace `nearest`, and passes all other columns through.
Summarizer = Callable[[DataFrame], DataFrame]


def with_nearest(
    rows: DataFrame,
    candidates: DataFrame,
    space: Space,
    fields: Sequence[str],
    k: int,
    tile_size: int = TILE_SIZE,
    summarize: Summarizer = lambda df: df,
) -> DataFrame:
    """Add `nearest`: the `k` closest candidates, as structs of `squared_distance` and their `fields`.

    The array is sorted by distance, with ties broken by `fields`. It is shorter if there are fewer than `k`
    candidates, and empty for a row without coordinates. `tile_size` does not affect the result. `summarize` is
    applied to each row as soon as its array is final, so the data it discards is never materialized.

    Both inputs are read more than once; materialize them first if they are expensive to compute.
    """
    tile_size = min(tile_size, max(NEIGHBOURS_PER_SLICE // k, k))
    search = _KnnSearch(space, list(fields), k, tile_size, summarize)

    def assign_single_tile(df: DataFrame) -> DataFrame:
        return df.withColumn("_tile", F.expr(space.whole()))

    tiled_queries = assign_single_tile(rows)
    tiled_candidates = assign_single_tile(search.usable(candidates))
    workload = Workload.measure(
        tiled_queries,
        tiled_queries if rows is candidates else tiled_candidates,
        space,
        tile_size,
    )
    if (
        workload.most_candidates > tile_size
        and (tiling := Tiling.fit(tiled_candidates, space, tile_size)).depth > 0
    ):
        return search.across_tiles(rows, candidates, tiling)
    return summarize(
        search.in_tiles(
            tiled_queries, search.without_crowds(tiled_candidates, workload), workload
        ).drop("_tile")
    )


def with_nearest_others(
    rows: DataFrame,
    space: Space,
    identifier: str,
    value: str,
    k: int,
    tile_size: int = TILE_SIZE,
    kept: str = "nearest",
) -> DataFrame:
    """Add `nearest`, the `k` closest other rows, and `nearest_mean`, the mean of their non-null `value`.

    `identifier` must be unique within a space; ties go to the smallest identifier. `kept` is a SQL expression
    that replaces `nearest` in the output, for callers that need only part of the array.
    """
    exclude_self_sql = (
        f"slice(filter(nearest, other -> other.{identifier} != {identifier}), 1, {k})"
    )
    mean_sql = (
        "try_divide(aggregate(_known, 0D, (total, one) -> total + one), size(_known))"
    )

    def summarize(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("nearest", F.expr(exclude_self_sql))
            .withColumn("_known", F.expr(f"array_compact(nearest.{value})"))
            .withColumns({"nearest": F.expr(kept), "nearest_mean": F.expr(mean_sql)})
            .drop("_known")
        )

    return with_nearest(
        rows, rows, space, [identifier, value], k + 1, tile_size, summarize
    )


@dataclass(frozen=True)
class _KnnSearch:
    """Parameters and stages of a k-nearest-neighbour search."""

    space: Space
    fields: list[str]
    k: int
    tile_size: int
    summarize: Summarizer

    def usable(self, candidates: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the search columns and `extra_cols`, dropping candidates with a null location."""
        return candidates.select(*self.space.place, *self.fields, *extra_cols).dropna(
            subset=self.space.place
        )

    def without_crowds(self, candidates: DataFrame, workload: Workload) -> DataFrame:
        """Keep `k` candidates per location if any tile exceeds twice `tile_size`; otherwise skip the shuffle."""
        if workload.most_candidates <= 2 * self.tile_size:
            return candidates
        return materialize(
            top_k_per_group(
                candidates, self.space.place, ", ".join(self.fields), self.k
            )
        )

    def in_tiles(
        self, rows: DataFrame, candidates: DataFrame, workload: Workload
    ) -> DataFrame:
        """Add `nearest`, searching only the candidates with the same `_tile` as the row."""
        axes = list(self.space.axes)
        fields = self.fields
        k = self.k

        def search_slice(points: pa.Table, candidate_table: pa.Table) -> pa.Table:
            candidate_table = candidate_table.drop_columns(["_tile", "_slice"])
            candidate_table = candidate_table.sort_by(
                [(field, "ascending") for field in fields], null_placement="at_start"
            )
            queries = coordinates(points, axes)
            has_coordinates = ~np.isnan(queries).any(axis=0)
            indices, distances = np.zeros(0, dtype=np.int64), np.zeros(0)
            if has_coordinates.any() and len(candidate_table):
                indices, distances = KdTree(
                    coordinates(candidate_table, axes), k
                ).nearest(queries[:, has_coordinates])
            columns = [
                pa.array(distances),
                *(
                    candidate_table[field].combine_chunks().take(indices)
                    for field in fields
                ),
            ]
            offsets = np.append(
                0, np.cumsum(has_coordinates) * min(k, len(candidate_table))
            ).astype(np.int32)
            neighbours = pa.StructArray.from_arrays(
                columns, ["squared_distance", *fields]
            )
            return points.drop_columns("_slice").append_column(
                "nearest", pa.ListArray.from_arrays(offsets, neighbours)
            )

        neighbour_type = StructType(
            [
                StructField("squared_distance", DoubleType()),
                *(candidates.schema[f] for f in fields),
            ]
        )
        schema = StructType(
            [
                *rows.schema,
                StructField("nearest", ArrayType(neighbour_type.toNullable())),
            ]
        )
        return workload.apply(rows, candidates, search_slice, schema)

    def across_tiles(
        self, rows: DataFrame, candidates: DataFrame, tiling: Tiling
    ) -> DataFrame:
        """Add `nearest` by searching each row's own tile, then other tiles within its search radius if needed."""
        if rows is candidates:
            tiled_queries = tiled_candidates = materialize(tiling.assign(rows))
        else:
            tiled_queries = tiling.assign(rows)
            tiled_candidates = materialize(tiling.assign(self.usable(candidates)))
        workload = Workload.measure(
            tiled_queries, tiled_candidates, self.space, self.tile_size
        )
        location_cols = self.space.place
        candidates = self.without_crowds(
            self.usable(tiled_candidates, "_tile"), workload
        )
        radius = f"sqrt(get(nearest, {self.k - 1}).squared_distance) * {double_literal(SAFETY_FACTOR)}"
        location_is_null = " OR ".join(f"{column} IS NULL" for column in location_cols)
        local_results = (
            self.in_tiles(
                tiled_queries.select(*rows.columns, "_tile"), candidates, workload
            )
            .withColumn("_radius", F.expr(radius))
            .withColumn(
                "_settled",
                F.expr(
                    f"{location_is_null} OR {self.space.holds_ball('_tile', '_radius')}"
                ),
            )
            .withColumn(
                "_so_far", F.expr("if(_settled, NULL, struct(_tile, _radius, nearest))")
            )
        )
        first_pass = materialize(self.summarize(local_results.drop("_tile", "_radius")))
        unresolved = materialize(
            first_pass.filter("NOT _settled").select(*rows.columns, "_so_far.*")
        )
        boxes = materialize(tiling.boxes(candidates))
        search_regions = self._with_sure_radius(
            unresolved.select(*location_cols, "_tile", "_radius").distinct(), boxes
        )
        probes = tiling.reached(
            search_regions.withColumnRenamed("_tile", "_home"), boxes
        ).filter("_tile != _home")
        probes = materialize(probes.drop("_home"))
        cross_tile_results = self.in_tiles(
            probes,
            candidates,
            Workload.measure(probes, probes, self.space, self.tile_size),
        )

        neighbours = cross_tile_results.selectExpr(
            *location_cols, "_radius", "explode(nearest) AS _neighbour"
        )
        neighbours = neighbours.filter("sqrt(_neighbour.squared_distance) <= _radius")
        top_k = top_k_per_group(neighbours, location_cols, "_neighbour", self.k)
        top_k = materialize(
            top_k.groupBy(*location_cols).agg(
                *aliased_exprs(_abroad="collect_list(_neighbour)")
            )
        )
        merged = F.expr(
            f"slice(sort_array(concat(nearest, coalesce(_abroad, array()))), 1, {self.k})"
        )
        second_pass = salted_left_join(
            unresolved, top_k, location_cols, spread_by=rows.columns
        ).withColumn("nearest", merged)
        resolved = first_pass.filter("_settled").drop("_settled", "_so_far")
        return resolved.unionByName(
            self.summarize(second_pass.select(*rows.columns, "nearest"))
        )

    def _with_sure_radius(self, points: DataFrame, boxes: DataFrame) -> DataFrame:
        """Fill `_radius` where a tile has fewer than `k` candidates, using the smallest ancestor cell with enough."""
        space = self.space
        bounds = {
            f"_{agg}_{axis}": f"{agg}(_{agg}_{axis})"
            for axis in space.axes
            for agg in ("min", "max")
        }
        cells = boxes.groupBy(*space.by, "_cell").agg(
            *aliased_exprs(_count="sum(_count)", **bounds)
        )
        ancestor_bounds = (
            points.filter("_radius IS NULL")
            .select(*space.tile)
            .distinct()
            .selectExpr("*", f"explode({space.ancestors('_tile')}) AS _cell")
            .join(cells.filter(f"_count >= {self.k}"), [*space.by, "_cell"])
            .groupBy(*space.tile)
            .agg(
                *aliased_exprs(
                    **{bound: f"max_by({bound}, _cell[0])" for bound in bounds}
                )
            )
        )
        max_squared_distance = " + ".join(
            f"pow(greatest({axis} - _min_{axis}, _max_{axis} - {axis}), 2)"
            for axis in space.axes
        )
        radius = f"coalesce(_radius, sqrt({max_squared_distance}) * {double_literal(SAFETY_FACTOR)}, double('inf'))"
        return (
            points.join(ancestor_bounds, space.tile, "left")
            .withColumn("_radius", F.expr(radius))
            .drop(*bounds)
        )
