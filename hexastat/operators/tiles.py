"""Partition space into tiles with a bounded number of distinct points, regardless of spatial skew.

Tiles are the leaves of a quadtree (an octree in 3D): a cell is split in half along every axis while it exceeds
capacity. The tree is stored as a DataFrame of over-capacity cells and is only joined, never collected. A cell is
encoded as an array of its level followed by its index along each axis.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexastat.functions.expressions import double_literal, aliased_exprs
from hexastat.functions.sphere import CARTESIAN_AXES
from hexastat.operators.skew import slice_and_replicate
from hexastat.storage.scratch import materialize_and_measure

TILE_SIZE = 250_000

# Pads a search radius so that floating-point error does not exclude points on the boundary.
SAFETY_FACTOR = 1 + 1e-9

_MAX_LEVEL = 48
_SAMPLES_PER_TILE = 64


@dataclass(frozen=True)
class Space:
    """Coordinate columns, plus grouping columns `by` that partition the data into independent spaces.

    Points are expected within `extent` of the origin; points beyond it are clamped to the outermost cells.
    """

    axes: Sequence[str]
    by: Sequence[str] = ()
    extent: float = 256.0

    @property
    def place(self) -> list[str]:
        """The columns that identify a row's location."""
        return [*self.by, *self.axes]

    @property
    def tile(self) -> list[str]:
        """The columns that identify a tile."""
        return [*self.by, "_tile"]

    def index(self, coordinate: str, level: str) -> str:
        """Return SQL for a coordinate's cell index along its axis at `level`."""
        scale = double_literal(2**_MAX_LEVEL / (2 * self.extent))
        max_level_index = f"least(greatest(({coordinate} + {double_literal(self.extent)}) * {scale}, 0), {2**_MAX_LEVEL - 1})"
        return f"shiftright(floor({max_level_index}), int({_MAX_LEVEL} - ({level})))"

    def cell(self, level: str) -> str:
        """Return SQL for the cell at `level` that contains the row's point."""
        return f"array(bigint({level}), {', '.join(self.index(axis, level) for axis in self.axes)})"

    def whole(self) -> str:
        """Return SQL for the root cell (level 0)."""
        return f"array_repeat(0L, {len(self.axes) + 1})"

    def holds_ball(self, cell: str, radius: str) -> str:
        """Return SQL checking that `radius` is non-null and the ball around the row's point fits in its own `cell`."""
        index_bounds = (
            [self.index(f"{axis} {sign} {radius}", f"{cell}[0]") for sign in "-+"]
            for axis in self.axes
        )
        return f"({radius} IS NOT NULL AND {' AND '.join(f'{low} = {high}' for low, high in index_bounds)})"

    def ancestors(self, cell: str) -> str:
        """Return SQL for the ancestors of `cell`, from the root down to and including the cell itself."""
        indices = (
            f"shiftright({cell}[{axis + 1}], int({cell}[0] - level))"
            for axis in range(len(self.axes))
        )
        return f"transform(sequence(0L, {cell}[0]), level -> array(level, {', '.join(indices)}))"


# Cartesian positions on the Earth, as returned by `to_cartesian`.
GLOBE = Space(CARTESIAN_AXES, extent=2.0**23)


@dataclass(frozen=True)
class Tiling:
    """The over-capacity cells of a space. `depth` is the level of the smallest tiles, or 0 if no cell was split."""

    space: Space
    crowded: DataFrame
    depth: int

    @classmethod
    def fit(
        cls, points: DataFrame, space: Space, tile_size: int = TILE_SIZE
    ) -> "Tiling":
        """Find the cells with more than about `tile_size` distinct points.

        Counts are estimated from a hash-based sample. They affect only partitioning, never the results.
        """
        stride = max(tile_size // _SAMPLES_PER_TILE, 1)
        point_hash = f"xxhash64({', '.join(space.axes)})"
        split_cells = (
            points.filter(f"pmod({point_hash}, {stride}) = 0")
            .selectExpr("*", f"explode(sequence(0, {_MAX_LEVEL - 1})) AS _level")
            .groupBy(*space.by, *aliased_exprs(_cell=space.cell("_level")))
            .agg(
                *aliased_exprs(
                    _crowded=f"approx_count_distinct({point_hash}, 0.1) > {tile_size // stride}"
                )
            )
            .filter("_crowded")
        )
        return cls(
            space,
            *materialize_and_measure(split_cells, "coalesce(max(_cell[0]) + 1, 0)"),
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add `_tile`, the leaf cell containing each point, found by binary search over the levels."""
        space = self.space
        points = points.withColumn("_level", F.lit(0))
        for power in reversed(range(self.depth.bit_length())):
            step = 2**power
            points = (
                points.withColumn("_cell", F.expr(space.cell(f"_level + {step - 1}")))
                .join(self.crowded, [*space.by, "_cell"], "left")
                .withColumn("_level", F.expr(f"_level + if(_crowded, {step}, 0)"))
                .drop("_cell", "_crowded")
            )
        return points.withColumn("_tile", F.expr(space.cell("_level"))).drop("_level")

    def boxes(self, points: DataFrame) -> DataFrame:
        """Compute each tile's `_count` and bounding box from assigned points, with one row per ancestor `_cell`."""
        bounds = {
            f"_{bound}_{axis}": f"{bound}({axis})"
            for axis in self.space.axes
            for bound in ("min", "max")
        }
        tiles = points.groupBy(*self.space.by, "_tile").agg(
            *aliased_exprs(_count="count(*)", **bounds)
        )
        return tiles.selectExpr(
            "*", f"explode({self.space.ancestors('_tile')}) AS _cell"
        )

    def reached(self, queries: DataFrame, boxes: DataFrame) -> DataFrame:
        """Join each query point to every `_tile` whose bounding box is within the point's `_radius`.

        A search ball overlaps at most two cells per axis at the level matching its size. Smaller tiles are joined
        on their ancestor at that level and larger tiles on their own cell, so each pair appears exactly once.
        """
        space = self.space
        search_level = f"floor(least(greatest(log2({double_literal(space.extent)}) - log2(_radius), 0), {self.depth}))"
        cells = queries.selectExpr("*", f"{search_level} AS _fitting")
        cells = cells.selectExpr("*", "explode(sequence(0, _fitting)) AS _level")
        for axis in space.axes:
            index_bounds = space.index(f"{axis} - _radius", "_level"), space.index(
                f"{axis} + _radius", "_level"
            )
            cells = cells.selectExpr(
                "*", f"explode(sequence({', '.join(index_bounds)})) AS _index_{axis}"
            )
        cell = f"array(_level, {', '.join(f'_index_{axis}' for axis in space.axes)})"
        cells = cells.select(
            *queries.columns,
            *aliased_exprs(_cell=cell, _with_descendants="_level = _fitting"),
        )
        descendant_flags = "explode(if(_cell = _tile, array(true, false), array(true))) AS _with_descendants"
        squared_distance = " + ".join(
            f"pow(greatest(_min_{axis} - {axis}, {axis} - _max_{axis}, 0), 2)"
            for axis in space.axes
        )
        pairs = cells.join(
            boxes.selectExpr("*", descendant_flags),
            [*space.by, "_cell", "_with_descendants"],
        )
        return pairs.filter(f"sqrt({squared_distance}) <= _radius").select(
            *queries.columns, "_tile"
        )


@dataclass(frozen=True)
class Workload:
    """Size statistics for each `_tile`: its candidate count and the number of slices needed for its query rows."""

    space: Space
    tiles: DataFrame
    most_candidates: int
    most_slices: int
    slices: int

    @classmethod
    def measure(
        cls, queries: DataFrame, candidates: DataFrame, space: Space, slice_size: int
    ) -> "Workload":
        """Count queries and candidates per tile and plan slices of up to roughly `slice_size` query rows."""
        if queries is candidates:
            combined = queries
            query_count = "count(*)"
            candidate_count = "count(*)"
        else:
            combined = queries.selectExpr(*space.tile, "true AS _asks").union(
                candidates.selectExpr(*space.tile, "false")
            )
            query_count = "count_if(_asks)"
            candidate_count = "count_if(NOT _asks)"
        aggregations = aliased_exprs(
            _slices=f"ceil({query_count} / {slice_size})", _candidates=candidate_count
        )
        summary_expr = "struct(max(_candidates), max(_slices), sum(_slices))"
        tiles, stats = materialize_and_measure(
            combined.groupBy(*space.tile).agg(*aggregations), summary_expr
        )
        return cls(space, tiles, *(stat or 0 for stat in stats))

    def apply(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `function` to each slice of `queries` and all candidates in its tile; either input may be empty."""
        slice_keys = [*self.space.tile, "_slice"]
        if self.most_slices > 1:
            sides = slice_and_replicate(
                queries, candidates, self.space.tile, self.tiles.filter("_slices > 1")
            )
        else:
            sides = [
                side.withColumn("_slice", F.lit(0)) for side in (queries, candidates)
            ]
        # Slices are compute-heavy for their byte size, so prevent a few of them from being coalesced into one task.
        if 0 < self.slices <= 4 * queries.sparkSession.sparkContext.defaultParallelism:
            sides = [side.repartition(3 * self.slices, *slice_keys) for side in sides]
        # Re-alias the columns to get new expression IDs; Spark confuses the sides of a cogroup when they share IDs.
        grouped_queries, grouped_candidates = (
            side.toDF(*side.columns).groupBy(*slice_keys) for side in sides
        )
        return grouped_queries.cogroup(grouped_candidates).applyInArrow(
            function, schema
        )
