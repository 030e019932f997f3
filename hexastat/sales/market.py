"""Sales volume and price statistics by area and period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.projection import to_lambert_93
from hexastat.geography.areas import compute_commune_borders
from hexastat.operators.graphs import propagate_values
from hexastat.operators.quantiles import exact_quantiles

GRID_SIDES_M = (200, 1000, 5000)

# Sketch sizes: at most 0.1% rank error for quantiles, and 0.8% standard error for distinct counts.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def _filter_priced_sales(sales: DataFrame) -> DataFrame:
    return sales.filter("prix_m2 IS NOT NULL")


def compute_price_quartiles(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean and exact quartiles of non-null prices per square metre for each group."""
    quartiles = {"prix_m2_q1": 0.25, "prix_m2_median": 0.5, "prix_m2_q3": 0.75}
    extra_aggregates = {"nb_ventes": "count(*)", "prix_m2_moyen": "avg(prix_m2)"}
    return exact_quantiles(
        _filter_priced_sales(sales).select(*keys, "prix_m2"),
        keys,
        "prix_m2",
        quartiles,
        extra_aggregates,
    )


def compute_median_prices(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sale count (`nb_ventes`) and exact median of non-null prices (`prix_m2_median`) for each group."""
    prices = sales.select(*keys, "prix_m2")
    return exact_quantiles(
        prices, keys, "prix_m2", {"prix_m2_median": 0.5}, {"nb_ventes": "count(*)"}
    )


def build_price_grid(
    sales: DataFrame, cell_sizes: Sequence[int] = GRID_SIDES_M
) -> DataFrame:
    """Compute sale count and median price per square Lambert-93 cell, keyed by cell size and south-west corner."""
    cell_prices = (
        _filter_priced_sales(sales)
        .withColumns(to_lambert_93("longitude", "latitude"))
        .filter("x IS NOT NULL")
        .selectExpr(
            "x",
            "y",
            "prix_m2",
            f"explode(array({', '.join(map(str, cell_sizes))})) AS cote_m",
        )
        .selectExpr(
            "cote_m",
            "floor(x / cote_m) * cote_m AS x_min",
            "floor(y / cote_m) * cote_m AS y_min",
            "prix_m2",
        )
    )
    return compute_median_prices(cell_prices, ["cote_m", "x_min", "y_min"])


def compute_monthly_trend(dated_sales: DataFrame, area_column: str) -> DataFrame:
    """Compute monthly volume, the rolling 12-month price and its year-over-year change for each area.

    The result covers every month from an area's first sale to its last.
    """
    monthly_totals = (
        dated_sales.dropna(subset=[area_column, "prix_m2", "date_vente"])
        .groupBy(area_column, *aliased_exprs(sold_in="trunc(date_vente, 'month')"))
        .agg(
            *aliased_exprs(
                sales="count(*)",
                value="sum(valeur_fonciere)",
                surface="sum(total_surface)",
            )
        )
    )
    # Gap-fill months without sales so that a 12-row window spans exactly one year.
    fill_end_expr = f"coalesce(add_months(lead(sold_in) OVER (PARTITION BY {area_column} ORDER BY sold_in), -1), sold_in)"
    window_spec = f"PARTITION BY {area_column} ORDER BY mois"
    rolling_window = f"OVER ({window_spec} ROWS 11 PRECEDING)"
    return (
        monthly_totals.selectExpr("*", f"{fill_end_expr} AS last_month")
        .selectExpr(
            "*", "explode(sequence(sold_in, last_month, INTERVAL 1 MONTH)) AS mois"
        )
        .selectExpr(
            area_column,
            "mois",
            *(
                f"if(mois = sold_in, {name}, 0) AS {name}"
                for name in ("sales", "value", "surface")
            ),
        )
        .selectExpr(
            area_column,
            "mois",
            "sales AS nb_ventes",
            f"sum(sales) {rolling_window} AS nb_ventes_12_mois",
            f"try_divide(sum(value) {rolling_window}, sum(surface) {rolling_window}) AS prix_m2_12_mois",
        )
        .selectExpr(
            "*",
            f"try_divide(prix_m2_12_mois, lag(prix_m2_12_mois, 12) OVER ({window_spec})) - 1 AS evolution_annuelle",
        )
    )


def estimate_price_deciles(sales: DataFrame, communes_df: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per vintage at department, region and national level."""
    hierarchy = communes_df.select("code_commune", "code_departement", "code_region")
    area_levels_expr = "stack(3, 'departement', code_departement, 'region', code_region, 'national', 'FR') AS (niveau, code)"
    deciles_expr = (
        f"percentile_approx(prix_m2, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    )
    return (
        _filter_priced_sales(sales)
        .join(hierarchy, "code_commune", "left")
        .selectExpr(area_levels_expr, "millesime", "prix_m2")
        .filter("code IS NOT NULL")
        .groupBy("niveau", "code", "millesime")
        .agg(*aliased_exprs(nb_ventes="count(*)", deciles=deciles_expr))
        .selectExpr(
            "* EXCEPT (deciles)",
            "deciles[0] AS prix_m2_p10",
            "deciles[1] AS prix_m2_p50",
            "deciles[2] AS prix_m2_p90",
        )
    )


def estimate_distinct_parcels(dvf: DataFrame) -> DataFrame:
    """Estimate distinct parcel counts for each department, per vintage and cumulatively.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    # Hash the ID first because the sketch ignores empty strings.
    sketch_expr = f"theta_sketch_agg(xxhash64(id_parcelle), {DISTINCT_SKETCH_BITS})"
    cumulative_sketch_expr = f"theta_union_agg(sketch, {DISTINCT_SKETCH_BITS}) OVER (PARTITION BY code_departement ORDER BY millesime)"
    return (
        dvf.filter("id_parcelle IS NOT NULL")
        .groupBy("code_departement", "millesime")
        .agg(*aliased_exprs(nb_lignes="count(*)", sketch=sketch_expr))
        .selectExpr(
            "* EXCEPT (sketch)",
            "theta_sketch_estimate(sketch) AS nb_parcelles",
            f"theta_sketch_estimate({cumulative_sketch_expr}) AS nb_parcelles_cumul",
        )
    )


def impute_commune_prices(sales: DataFrame, contours: DataFrame) -> DataFrame:
    """Return each commune's median price, iteratively imputing missing values with the mean of adjacent communes."""
    district_to_commune = contours.filter(
        "couche = 'arrondissement_municipal'"
    ).selectExpr("code AS code_commune", "insee_com")
    priced_sales = _filter_priced_sales(sales).join(
        district_to_commune, "code_commune", "left"
    )
    medians = compute_median_prices(
        priced_sales.selectExpr("coalesce(insee_com, code_commune) AS code", "prix_m2"),
        ["code"],
    )
    seed_prices = (
        contours.filter("couche = 'commune'")
        .join(medians, "code", "left")
        .select("code", "prix_m2_median")
    )
    edges = compute_commune_borders(contours).select("code_a", "code_b")
    return propagate_values(seed_prices, edges).toDF("code_commune", "prix_m2", "etape")
