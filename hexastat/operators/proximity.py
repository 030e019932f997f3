"""Distance-based clustering and fixed-radius neighbour counts."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hexastat.functions.expressions import double_literal, aliased_exprs
from hexastat.kernels.kdtree import KdTree
from hexastat.kernels.ranges import Bundles, count_in_range
from hexastat.operators.graphs import connected_components
from hexastat.operators.grid import join_within_boxes
from hexastat.operators.joins import union_by_name
from hexastat.operators.neighbours import with_nearest
from hexastat.operators.ranking import top_k_per_group
from hexastat.operators.skew import salted_left_join, with_group_totals
from hexastat.operators.tiles import SAFETY_FACTOR, Space, Tiling, Workload
from hexastat.storage.scratch import materialize, materialize_and_measure

REPRESENTATIVES_PER_CELL = 16

# A radius count is more expensive than a k-nearest-neighbour search, so it uses smaller tiles and slices.
COUNTING_TILE_SIZE = 32_000

# An id with at most this many points forms a single chunk; larger ids are split into chunks of roughly this size.
POINTS_PER_CHUNK = 32

# A centre's matches in one tile: either an aggregate count and distance, or an individual target and its weight.
_TILE_MATCH_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "thing": pa.string(),
        "count": pa.int64(),
        "distance": pa.float64(),
    }
)


def _norm(differences: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({difference}) * ({difference})' for difference in differences)})"


def cluster_by_distance(
    points: DataFrame,
    id_col: str,
    space: Space,
    radius: float,
    max_representatives: int = REPRESENTATIVES_PER_CELL,
) -> DataFrame:
    """Assign each `id_col` value a `cluster` label, transitively linking points at most `radius` apart.

    Point pairs are never enumerated. Grid cells are small enough that all points in a cell are linked, reducing
    the problem to a graph of cells with a few dozen candidate neighbours each. Nearly all cell pairs are resolved
    using up to `max_representatives` points per cell; the rest fall back to an exact nearest-neighbour search.
    """
    axes = list(space.axes)
    cell_size = double_literal(0.999 * radius / math.sqrt(len(axes)))
    indices = (f"string(floor({axis} / {cell_size}))" for axis in axes)
    points = materialize(
        points.selectExpr(
            id_col, *axes, f"concat_ws(':', {', '.join(indices)}) AS cell"
        )
    )
    pairs, unresolved_count = materialize_and_measure(
        _find_candidate_cell_pairs(points, axes, radius, max_representatives),
        "count_if(NOT linked)",
    )
    edges = pairs.where("linked").select("cell", "other")
    if unresolved_count:
        edges = edges.union(
            _verify_cell_pairs(points, pairs.where("NOT linked"), space, radius)
        )
    components = connected_components(edges).toDF("cell", "component")
    clustered = salted_left_join(points, components, ["cell"], spread_by=[id_col])
    return clustered.selectExpr(id_col, "coalesce(component, cell) AS cluster")


def _find_candidate_cell_pairs(
    points: DataFrame, axes: list[str], radius: float, max_representatives: int
) -> DataFrame:
    """Return cell pairs that are `linked` by their representative points or could be linked by their other points."""
    radius_sql = double_literal(radius)
    position = f"struct({', '.join(axes)})"
    bounds = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for axis in axes
        for bound in ("min", "max")
    }
    distinct_points = points.select("cell", *axes).distinct()
    representatives = top_k_per_group(
        distinct_points,
        ["cell"],
        f"xxhash64({position}), {position}",
        max_representatives,
    )
    cells = distinct_points.groupBy("cell").agg(
        *aliased_exprs(is_whole=f"count(*) <= {max_representatives}", **bounds)
    )
    cells = cells.join(
        representatives.groupBy("cell").agg(
            *aliased_exprs(witnesses=f"collect_list({position})")
        ),
        "cell",
    )
    other_cells = cells.toDF("other", *(f"other_{name}" for name in cells.columns[1:]))

    search_box = {
        f"min_{axis}": (
            f"other_min_{axis} - 2 * {radius_sql}",
            f"other_max_{axis} + {radius_sql}",
        )
        for axis in axes
    }
    box_distance = _norm(
        f"greatest(min_{axis} - other_max_{axis}, other_min_{axis} - max_{axis}, 0)"
        for axis in axes
    )
    point_distance = _norm(f"a.{axis} - b.{axis}" for axis in axes)
    is_linked = f"exists(witnesses, a -> exists(other_witnesses, b -> {point_distance} <= {radius_sql}))"
    return (
        join_within_boxes(cells, other_cells, search_box, 4 * radius)
        .where(f"cell < other AND {box_distance} <= {radius_sql}")
        .withColumn("linked", F.expr(is_linked))
        .where("NOT (is_whole AND other_is_whole) OR linked")
        .select("cell", "other", "linked")
    )


def _verify_cell_pairs(
    points: DataFrame, pairs: DataFrame, space: Space, radius: float
) -> DataFrame:
    """Return the cell pairs where a point in the first cell is within `radius` of a point in the second."""
    distinct_points = points.select("cell", *space.axes).distinct()
    queries = distinct_points.join(pairs.select("cell", "other"), "cell")
    candidates = distinct_points.selectExpr("*", "cell AS other").join(
        pairs.select("other"), "other", "left_semi"
    )
    matches = with_nearest(
        queries, candidates, Space(space.axes, ["other"], space.extent), ["cell"], k=1
    )
    return matches.where(
        f"sqrt(get(nearest, 0).squared_distance) <= {double_literal(radius)}"
    ).select("cell", "other")


def count_within_radius(
    centres: DataFrame,
    targets: DataFrame,
    space: Space,
    radius: float,
    tile_size: int = COUNTING_TILE_SIZE,
    bundle_size: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Return the `count` of distinct target ids within `radius` and their minimum `distance` for each centre `id`.

    Both inputs need a string `id` and the axis columns. An id may have several points and matches if any is in range.
    """
    return (
        union_by_name(
            [
                aggregate_tile_matches(
                    centres, targets, space, radius, tile_size, bundle_size
                ),
                centres.select("id"),
            ]
        )
        .groupBy("id", "thing")
        .agg(
            *aliased_exprs(
                count="if(thing IS NULL, sum(count), max(count))",
                distance="min(distance)",
            )
        )
        .groupBy("id")
        .agg(*aliased_exprs(count="coalesce(sum(count), 0)", distance="min(distance)"))
    )


def aggregate_tile_matches(
    centres: DataFrame,
    targets: DataFrame,
    space: Space,
    radius: float,
    tile_size: int,
    bundle_size: int,
) -> DataFrame:
    """Aggregate matches into one row per centre and target tile in range, regardless of how many targets match.

    Each centre is sent to those tiles with all its points, and targets are counted there in bulk. A target that
    also lies in earlier tiles includes those points, and is not counted again if any of them is in range. Only ids
    with more than `bundle_size` points have their pairs emitted individually, to be deduplicated downstream.
    """
    axes = list(space.axes)

    def to_bundles(table: pa.Table) -> tuple[Bundles, pa.StructArray]:
        point_lists = table["points"].combine_chunks()
        points = point_lists.flatten()
        parent_indices = point_lists.value_parent_indices().to_numpy()
        positions = np.array([points.field(axis).to_numpy() for axis in axes])
        return (
            Bundles(positions, parent_indices, table["is_partial"].to_numpy()),
            points,
        )

    def count_in_tile(tile_centres: pa.Table, tile_targets: pa.Table) -> pa.Table:
        if not len(tile_centres):
            return _TILE_MATCH_SCHEMA.empty_table()
        (queries, _), (candidates, points) = to_bundles(tile_centres), to_bundles(
            tile_targets
        )
        weights = tile_targets["size"].to_numpy()
        counts, centre_indices, target_indices = count_in_range(
            queries, candidates, weights, radius
        )
        counts -= count_in_range(
            queries,
            candidates.only(points.field("is_earlier").to_numpy(False)),
            weights,
            radius,
        )[0]
        squared_distances = np.full(len(tile_centres), np.inf)
        np.minimum.at(
            squared_distances,
            queries.owner,
            KdTree(candidates.positions, 1).nearest(queries.positions)[1],
        )
        distances = pa.array(
            np.sqrt(squared_distances), mask=squared_distances > radius**2
        )
        aggregate_columns = [
            tile_centres["id"],
            pa.nulls(len(counts)),
            counts,
            distances,
        ]
        pair_columns = [
            tile_centres["id"].take(centre_indices),
            *tile_targets.select(["id", "size"]).take(target_indices),
            pa.nulls(len(target_indices)),
        ]
        return pa.concat_tables(
            pa.table(columns, schema=_TILE_MATCH_SCHEMA)
            for columns in (aggregate_columns, pair_columns)
        )

    tiling = Tiling.fit(targets, space, tile_size)
    tiled_targets = materialize(tiling.assign(targets.select("id", *axes).distinct()))
    target_chunks = materialize(
        _assign_chunks_to_tiles(
            _chunk_points(tiled_targets, [*axes, "_tile"], bundle_size), axes
        )
    )
    radius_queries = _chunk_points(
        centres.select("id", *axes).distinct(), axes, bundle_size
    )
    radius_queries = radius_queries.selectExpr(
        "*", "inline(points)", f"{double_literal(radius * SAFETY_FACTOR)} AS _radius"
    )
    centre_chunks = materialize(
        tiling.reached(radius_queries, tiling.boxes(tiled_targets))
        .drop(*axes, "_radius")
        .distinct()
    )
    workload = Workload.measure(
        centre_chunks, target_chunks, space, slice_size=tile_size // 8
    )
    return workload.apply(
        centre_chunks,
        target_chunks,
        count_in_tile,
        from_arrow_schema(_TILE_MATCH_SCHEMA),
    )


def _chunk_points(points: DataFrame, fields: list[str], chunk_size: int) -> DataFrame:
    """Collect each `id`'s `points` into arrays, flagged `is_partial` if the id has more than `chunk_size` points."""
    counted = with_group_totals(points, "id", fields, {"total": ("sum", "1")})
    chunk_keys = aliased_exprs(
        is_partial=f"total > {chunk_size}",
        number=f"pmod(xxhash64({', '.join(fields)}), ceil(total / {chunk_size}))",
    )
    aggregations = aliased_exprs(
        points=f"sort_array(collect_list(struct({', '.join(fields)})))"
    )
    return counted.groupBy("id", *chunk_keys).agg(*aggregations).drop("number")


def _assign_chunks_to_tiles(chunks: DataFrame, axes: list[str]) -> DataFrame:
    """Replicate each chunk to every tile it spans, keeping its points from that tile and earlier ones.

    Identical complete chunks are deduplicated under a single `id`, with their count in `size`.
    """
    grouped_chunks = chunks.groupBy(
        "points", "is_partial", *aliased_exprs(own_id="if(is_partial, id, NULL)")
    )
    position = ", ".join(f"point.{axis}" for axis in axes)
    cumulative_points = f"""transform(
        filter(points, point -> point._tile <= _tile), point -> struct({position}, point._tile < _tile AS is_earlier)
    )"""
    return (
        grouped_chunks.agg(*aliased_exprs(id="min(id)", size="count(*)"))
        .selectExpr("*", "explode(array_distinct(points._tile)) AS _tile")
        .selectExpr(
            "_tile", "id", "size", "is_partial", f"{cumulative_points} AS points"
        )
    )
