"""A hedonic model of home prices with local effects.

The log price per square metre is linear in the home's features, the sale year and the commune's size and income.
Residuals are averaged per department and then per commune, with each mean shrunk toward zero to limit the
influence of small samples. The fitted model is stored as a table and applied with joins.
"""

from pyspark.sql import DataFrame

from hexastat.functions.expressions import double_literal, aliased_exprs
from hexastat.operators.joins import union_by_name
from hexastat.operators.quantiles import exact_quantiles
from hexastat.operators.regression import (
    log_ratio,
    compute_moments,
    prediction_sql,
    fit_ridge,
)
from hexastat.sales.neighbourhood import LEGAL_MINIMUM_SURFACE

FEATURES = {
    "appartement": "int(type_local = 'Appartement')",
    "surface": log_ratio("total_surface", 80),
    "annee": "year(millesime) - 2020",
    "population": log_ratio("population", 5_000),
    "niveau_de_vie": log_ratio("mediane_niveau_vie_euro", 22_000),
}

# Prices beyond this factor from the median are outliers (nominal prices, typos) that do not reflect the market.
IMPLAUSIBLE_RATIO = 10

# Shrinkage strength: an area with this many sales has its effect shrunk by half.
PRIOR_SALES = 2

_GLOBAL = "global"
_TERMS = ("prix_m2_median", "constante", *FEATURES)


def prepare_sales(
    sales: DataFrame, communes: DataFrame, income: DataFrame
) -> DataFrame:
    """Keep sales with a positive price and a floor area above the legal minimum, and join commune attributes."""
    return (
        sales.filter(f"valeur_fonciere > 0 AND total_surface > {LEGAL_MINIMUM_SURFACE}")
        .select(
            "millesime",
            "id_mutation",
            "valeur_fonciere",
            "prix_m2",
            "total_surface",
            "type_local",
            "code_commune",
        )
        .join(
            communes.select("code_commune", "code_departement", "population"),
            "code_commune",
            "left",
        )
        .join(
            income.select("code_commune", "mediane_niveau_vie_euro"),
            "code_commune",
            "left",
        )
    )


def fit(
    training_sales: DataFrame, implausible_ratio: float = IMPLAUSIBLE_RATIO
) -> DataFrame:
    """Fit the model and return its global terms and area effects as rows of `niveau`, `code` and `valeur`.

    Sales priced at least `implausible_ratio` times above or below the median are excluded from training.
    """
    spark = training_sales.sparkSession
    prices = training_sales.selectExpr("0 AS everywhere", "prix_m2")
    global_stats = exact_quantiles(
        prices, ["everywhere"], "prix_m2", {"median": 0.5}
    ).first()
    if global_stats is None:
        return spark.createDataFrame([], "niveau string, code string, valeur double")
    target = f"ln(prix_m2 / {double_literal(global_stats.median)})"
    inliers = training_sales.filter(
        f"abs({target}) < ln({double_literal(implausible_ratio)})"
    )
    features = list(FEATURES.values())
    coefficients = fit_ridge(compute_moments(inliers, features, target)[0])

    residual_aggs = aliased_exprs(
        sales="count(*)",
        residual=f"sum({target} - {prediction_sql(coefficients, features)})",
    )
    department_window = "OVER (PARTITION BY code_departement)"
    area_stats = inliers.groupBy("code_departement", "code_commune").agg(*residual_aggs)
    area_stats = area_stats.selectExpr(
        "*",
        f"sum(residual) {department_window} / (sum(sales) {department_window} + {PRIOR_SALES}) AS shared",
    )
    commune_effect_sql = f"(residual - sales * if(code_departement IS NULL, 0, shared)) / (sales + {PRIOR_SALES})"
    terms = ", ".join(
        f"'{term}', {double_literal(value)}"
        for term, value in zip(_TERMS, [global_stats.median, *coefficients])
    )
    return union_by_name(
        [
            spark.sql(
                f"SELECT '{_GLOBAL}' AS niveau, explode(map({terms})) AS (code, valeur)"
            ),
            area_stats.selectExpr(
                "'departement' AS niveau",
                "code_departement AS code",
                "shared AS valeur",
            ).distinct(),
            area_stats.selectExpr(
                "'commune' AS niveau",
                "code_commune AS code",
                f"{commune_effect_sql} AS valeur",
            ),
        ]
    ).filter("code IS NOT NULL")


def score(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add the prediction `valeur_estimee` and the baseline `valeur_reference` (floor area times training median)."""
    terms = dict(
        model.filter(f"niveau = '{_GLOBAL}'").select("code", "valeur").take(len(_TERMS))
    )
    if not terms:
        return sales.selectExpr(
            "*", "double(NULL) AS valeur_reference", "double(NULL) AS valeur_estimee"
        )
    median, *coefficients = (terms[term] for term in _TERMS)
    scored = sales
    for level in ("departement", "commune"):
        effects = model.filter(f"niveau = '{level}'").selectExpr(
            f"code AS code_{level}", f"valeur AS {level}_effect"
        )
        scored = scored.join(effects, f"code_{level}", "left")
    log_premium_sql = prediction_sql(coefficients, list(FEATURES.values()))
    log_premium_sql += (
        " + coalesce(departement_effect, 0) + coalesce(commune_effect, 0)"
    )
    baseline_sql = f"total_surface * {double_literal(median)}"
    multiplier_sql = f"least(greatest(exp({log_premium_sql}), 1 / {IMPLAUSIBLE_RATIO}), {IMPLAUSIBLE_RATIO})"
    return scored.selectExpr(
        *sales.columns,
        f"{baseline_sql} AS valeur_reference",
        f"{baseline_sql} * {multiplier_sql} AS valeur_estimee",
    )
