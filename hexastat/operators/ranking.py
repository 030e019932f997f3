"""Select the top-ranked rows in each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import aliased_exprs, quoted


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `k` rows per group by the SQL ordering `order_by`, with row numbers in `rank_col` if given.

    Spark also applies the limit before the shuffle, so each task shuffles at most `k` rows of a hot group.
    """
    row_number_col = rank_col or "_rank"
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by})"
    top_rows = df.withColumn(row_number_col, F.expr(row_number_expr)).filter(
        f"{row_number_col} <= {k}"
    )
    return top_rows if rank_col else top_rows.drop(row_number_col)


def get_dominant_category(
    df: DataFrame, keys: Sequence[str], category: str, weight: str
) -> DataFrame:
    """Return each group's `category` with the largest summed `weight`, that sum, and the group's `total_weight`.

    Categories with only null weights rank last. Ties are broken by ascending category, nulls last.
    """
    category_totals = df.groupBy(*keys, category).agg(
        *aliased_exprs(_sum=f"sum({weight})")
    )
    dominant_expr = (
        f"min(struct(_sum IS NULL, -_sum, {category} IS NULL, {category}, _sum))"
    )
    dominant = category_totals.groupBy(*keys).agg(
        *aliased_exprs(_best=dominant_expr, total_weight="sum(_sum)")
    )
    return dominant.selectExpr(
        *keys, f"_best.{category}", f"_best._sum AS {weight}", "total_weight"
    )


def get_nearest_to_centroid(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    weight: str,
    ties: str,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the row nearest each group's weighted centroid, adding the centroid as `mean_x` and `mean_y`.

    Pre-aggregate duplicates into `weight` so that each group contains only distinct points. Two equally weighted
    points are equidistant from their centroid up to floating-point error, so distances within `tolerance` of the
    minimum count as ties, which are broken by the SQL ordering `ties`. Rows without coordinates rank last.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)})"

    def weighted_mean_sql(axis: str) -> str:
        return f"sum({axis} * {weight}) {window} / sum(if({axis} IS NULL, NULL, {weight})) {window}"

    nearest_points = (
        points.select(
            "*",
            *aliased_exprs(mean_x=weighted_mean_sql(x), mean_y=weighted_mean_sql(y)),
        )
        .withColumn("_distance", F.expr(f"hypot({x} - mean_x, {y} - mean_y)"))
        .withColumn("_least", F.expr(f"min(_distance) {window}"))
        .filter(f"_least IS NULL OR _distance - _least <= {tolerance}")
    )
    return top_k_per_group(nearest_points, keys, ties).drop("_distance", "_least")
