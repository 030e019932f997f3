"""Assemble valid polygons from unordered edges or rings. Vertices are complex numbers, `x + iy`."""

import cmath
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a closed ring, positive for counter-clockwise winding."""
    translated = ring - ring[0]
    return float((translated[:-1].conj() * translated[1:]).imag.sum()) / 2


def trace_rings(
    starts: Sequence[complex], ends: Sequence[complex]
) -> Iterator[np.ndarray]:
    """Chain directed edges into simple closed rings. Each edge must have the polygon interior on its left."""
    adjacency = defaultdict(list)
    for start, end in zip(starts, ends):
        adjacency[start].append(end)
    unvisited = set(zip(starts, ends))
    while unvisited:
        first_edge = edge = unvisited.pop()
        path = {edge[0]: None}
        while True:
            previous, current = edge
            if current in path:
                yield _pop_ring(path, current)
            path[current] = None
            edge = current, _pick_leftmost_turn(previous, current, adjacency[current])
            if edge == first_edge:
                break
            if edge not in unvisited:
                raise ValueError(
                    f"Outlines overlap or are not closed near ({current.real}, {current.imag})"
                )
            unvisited.remove(edge)


def _pick_leftmost_turn(
    previous: complex, current: complex, candidates: list[complex]
) -> complex | None:
    """Choose the next vertex by the leftmost turn, so polygons that only touch at a vertex stay separate."""
    if len(candidates) == 1:
        return candidates[0]
    return max(
        candidates,
        key=lambda end: cmath.phase((end - current) / (previous - current)) % math.tau,
        default=None,
    )


def _pop_ring(path: dict[complex, None], vertex: complex) -> np.ndarray:
    """Pop the tail of `path` from `vertex` onward and return it as a closed ring starting at its smallest vertex."""
    reversed_vertices = [path.popitem()[0]]
    while reversed_vertices[-1] != vertex:
        reversed_vertices.append(path.popitem()[0])
    ring = np.array(reversed_vertices[::-1])
    min_index = ring.argmin()
    return np.concatenate([ring[min_index:], ring[: min_index + 1]])


def assemble_polygons(
    rings: Sequence[np.ndarray], shells_clockwise: bool = False
) -> list[list[np.ndarray]]:
    """Classify rings as shells or holes by winding order, and assign each hole to its smallest enclosing shell."""
    areas = np.array([signed_area(ring) for ring in rings]) * (
        -1 if shells_clockwise else 1
    )
    polygons = {index: [ring] for index, ring in enumerate(rings) if areas[index] > 0}
    shells_by_area = sorted(polygons, key=areas.__getitem__)
    for index in np.flatnonzero(areas <= 0):
        hole = rings[index]
        # Test an edge midpoint: unlike a hole's vertices, it cannot lie on the shell.
        midpoint = (hole[0] + hole[1]) / 2
        enclosing = (
            s
            for s in shells_by_area
            if areas[s] > -areas[index] and _contains_point(rings[s], midpoint)
        )
        # Treat a ring with no enclosing shell as a shell with reversed winding order.
        polygons.setdefault(next(enclosing, index), []).append(hole)
    return list(polygons.values())


def _contains_point(ring: np.ndarray, point: complex) -> bool:
    start, end = ring[:-1] - point, ring[1:] - point
    crosses_line = (start.imag > 0) != (end.imag > 0)
    is_right_of_point = ((start.conj() * end).imag > 0) == (end.imag > start.imag)
    return bool(np.count_nonzero(crosses_line & is_right_of_point) % 2)


def outlines_to_arrow(shapes: Sequence[list[list[np.ndarray]]], srid: int) -> pa.Array:
    """Convert shapes to an Arrow array of geometry structs. Shapes with no polygons become null."""
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    points = np.concatenate(rings) if rings else np.zeros(0, dtype=complex)
    nested = pa.StructArray.from_arrays(
        [points.real.copy(), points.imag.copy()], ["x", "y"]
    )
    for level in (rings, polygons, shapes):
        nested = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, level)], dtype=np.int32), nested
        )
    srids = np.full(len(shapes), srid, dtype=np.int32)
    null_mask = pa.array([not shape for shape in shapes], pa.bool_())
    return pa.StructArray.from_arrays(
        [srids, nested], ["srid", "polygons"], mask=null_mask
    )
