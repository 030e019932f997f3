"""Compare sales with their nearest neighbours. Distances are planar, in degrees; ties are broken by lowest ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import double_literal
from hexastat.operators.neighbours import with_nearest, with_nearest_others
from hexastat.operators.tiles import TILE_SIZE, Space
from hexastat.sales.consolidation import SALE_KEY

# Floor area, in square metres, that a home and each of its main rooms must exceed.
LEGAL_MINIMUM_SURFACE = 9

VINTAGE_SPACE = Space(axes=("longitude", "latitude"), by=("millesime",))


def with_neighbour_price(
    sales: DataFrame, k: int = 5, predicate: str = "true", tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add `nb_voisins` and `prix_m2_knn_<k>`, the mean price of the `k` nearest other sales in the same vintage.

    Only sales matching `predicate` take part in the search, which uses just their key, coordinates and price.
    `sales` is scanned several times and should be materialized.
    """
    candidates = (
        sales.filter(predicate)
        .select(*SALE_KEY, *VINTAGE_SPACE.axes, "prix_m2")
        .dropna(subset=VINTAGE_SPACE.place)
    )
    neighbour_stats = with_nearest_others(
        candidates,
        VINTAGE_SPACE,
        "id_mutation",
        "prix_m2",
        k,
        tile_size,
        kept="size(nearest)",
    )
    neighbour_stats = neighbour_stats.selectExpr(
        *SALE_KEY, "nearest AS nb_voisins", f"nearest_mean AS prix_m2_knn_{k}"
    )
    # Put the ID first: the join sorts much faster when the leading join key has high cardinality.
    joined = sales.join(neighbour_stats, ["id_mutation", "millesime"], "left")
    return joined.selectExpr(
        *sales.columns, "coalesce(nb_voisins, 0) AS nb_voisins", f"prix_m2_knn_{k}"
    )


def with_verdict(
    sales: DataFrame,
    k: int = 10,
    max_price_ratio: float = 1.5,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add a `verdict` column: `too_small`, `no_price`, `overpriced` (relative to the `k` nearest sales) or `kept`.

    Undersized and unpriced sales are excluded from the neighbour search.
    """
    is_large_enough = f"coalesce(total_surface > {LEGAL_MINIMUM_SURFACE}, false)"
    verdict_expr = f"""
        CASE WHEN NOT {is_large_enough} THEN 'too_small'
             WHEN prix_m2 IS NULL THEN 'no_price'
             WHEN prix_m2 > {double_literal(max_price_ratio)} * prix_m2_knn_{k} THEN 'overpriced'
             ELSE 'kept'
        END"""
    enriched = with_neighbour_price(
        sales, k, f"{is_large_enough} AND prix_m2 IS NOT NULL", tile_size
    )
    return enriched.selectExpr(
        *sales.columns, f"prix_m2_knn_{k}", f"{verdict_expr} AS verdict"
    )


def comparables(sales: DataFrame, k: int = 5, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return each sale's `k` nearest priced sales of the same type from the previous year, one row per comparable."""
    candidates = sales.filter("prix_m2 IS NOT NULL").withColumn(
        "millesime", F.expr("add_months(millesime, 12)")
    )
    search_space = Space(VINTAGE_SPACE.axes, ["millesime", "type_local"])
    # Fetch one extra neighbour because the same transfer may also appear in the previous vintage.
    neighbours = with_nearest(
        sales, candidates, search_space, ["id_mutation", "prix_m2"], k + 1, tile_size
    )
    comparables_expr = (
        f"slice(filter(nearest, other -> other.id_mutation != id_mutation), 1, {k})"
    )
    return neighbours.selectExpr(
        *SALE_KEY, f"posexplode({comparables_expr}) AS (position, comparable)"
    ).selectExpr(
        *SALE_KEY,
        "position + 1 AS rang",
        "comparable.id_mutation AS id_comparable",
        "comparable.prix_m2 AS prix_m2_comparable",
        "sqrt(comparable.squared_distance) AS distance_degres",
    )


def nearby_prices(
    sales: DataFrame, k: int = 20, tolerance: float = 0.0005, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each sale's `k` approximate nearest neighbours in the same vintage, and their mean price.

    Sales without coordinates or a price are dropped. Coordinates are snapped to a grid so that sales in the same
    cell share one search. No neighbour is more than `tolerance` degrees farther than the true k-th nearest.
    Results are independent of tiling and partitioning.
    """
    # Snapping shifts a distance by at most one cell diagonal. That error counts twice: once for the true k-th
    # neighbour and once for the returned one.
    grid_step = double_literal(0.99 * tolerance / (2 * 2**0.5))
    snapped_coords = {
        axis: F.expr(f"rint({axis} / {grid_step}) * {grid_step}")
        for axis in VINTAGE_SPACE.axes
    }
    candidates = sales.dropna(subset=[*snapped_coords, "prix_m2"]).withColumns(
        snapped_coords
    )
    ids_expr = "sort_array(nearest.id_mutation)"
    return with_nearest_others(
        candidates, VINTAGE_SPACE, "id_mutation", "prix_m2", k, tile_size, kept=ids_expr
    ).selectExpr(
        *SALE_KEY,
        "size(nearest) AS nb_voisins",
        "nearest AS voisins",
        "nearest_mean AS prix_m2_voisins",
    )
