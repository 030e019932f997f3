"""Estimate room counts from floor area, since the sales register often misreports them."""

from pyspark.sql import DataFrame

from hexastat.functions.expressions import double_literal, aliased_exprs
from hexastat.sales.neighbourhood import LEGAL_MINIMUM_SURFACE

_IS_PLAUSIBLE = f"coalesce(total_pieces >= 1 AND total_surface >= {LEGAL_MINIMUM_SURFACE} * total_pieces, false)"


def _fit_room_estimate_sql(sales: DataFrame) -> str:
    """Fit `base + per_m2 * surface` per property type and return the prediction as SQL.

    A type with no plausible sales falls back to the other type's model. The regression target is rooms per square
    metre, which is bounded, so the sale of a whole building has no more influence than that of a single flat.
    """
    room_density = "total_pieces / total_surface"
    inverse_surface = "1 / total_surface"
    coefficients = (
        sales.filter(_IS_PLAUSIBLE)
        .groupBy("type_local")
        .agg(
            *aliased_exprs(
                base=f"coalesce(regr_slope({room_density}, {inverse_surface}), 0)",
                per_m2=f"greatest(coalesce(regr_intercept({room_density}, {inverse_surface}), avg({room_density})), 0)",
            )
        )
    )
    sql_by_type = {
        property_type: f"{double_literal(base)} + {double_literal(per_m2)} * total_surface"
        for property_type, base, per_m2 in coefficients.filter(
            "type_local IN ('Maison', 'Appartement')"
        ).collect()
    }
    fallback = min(sql_by_type.values(), default="1")
    return f"if(type_local = 'Maison', {sql_by_type.get('Maison', fallback)}, {sql_by_type.get('Appartement', fallback)})"


def with_corrected_rooms(sales: DataFrame) -> DataFrame:
    """Keep sales above the legal minimum floor area and add `plausible`, `pieces_estimees` and `pieces_corrigees`.

    A count is plausible if there is at least one room and the area per room meets the legal minimum. `sales` is
    scanned twice, but its rows are never shuffled: the fitted coefficients are inlined in the query plan.
    """
    valid_sales = sales.filter(f"total_surface > {LEGAL_MINIMUM_SURFACE}")
    estimate_sql = f"greatest(floor({_fit_room_estimate_sql(valid_sales)} + 0.5D), 1)"
    estimated = valid_sales.selectExpr(
        "*", f"{_IS_PLAUSIBLE} AS plausible", f"{estimate_sql} AS pieces_estimees"
    )
    return estimated.selectExpr(
        "*", "if(plausible, total_pieces, pieces_estimees) AS pieces_corrigees"
    )
