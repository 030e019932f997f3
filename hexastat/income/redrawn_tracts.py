"""Remap indicators from the tract boundaries they were published for to the current boundaries.

A crosswalk gives the number of dwellings shared by each pair of old and current tracts. Missing mappings are
inferred from tract codes, which are prefixed with the commune code.
"""

from pyspark.sql import DataFrame

from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.parsing import number
from hexastat.income.indicators import TRACT_INDICATORS, cleaned
from hexastat.operators.joins import union_by_name
from hexastat.storage.scratch import materialize

_CHANGE_TYPE_SQL = """
    CASE WHEN sources > 1 THEN if(widest_spread > 1, 'redrawn', 'merged')
         WHEN widest_spread > 1 THEN 'split'
         WHEN ancien_iris = code_iris THEN 'unchanged'
         WHEN left(ancien_iris, 5) = left(code_iris, 5) THEN 'renumbered'
         ELSE 'moved'
    END"""


def build_tract_mapping(
    old_tracts_df: DataFrame,
    current_tracts_df: DataFrame,
    iris_passage: DataFrame,
    successors_df: DataFrame,
) -> DataFrame:
    """Map current tracts (`code_iris`) to old tracts (`ancien_iris`), with the number of shared `dwellings`.

    Both tract inputs must have a single column of codes. For crosswalk matches, `methode` is the change type:
    `unchanged`, `renumbered` or `moved` to another commune (one-to-one), `split` (one-to-many), `merged`
    (many-to-one) or `redrawn` (many-to-many). Tracts missing from the crosswalk fall back to a `same_code` match,
    then to `commune_mean`, which uses all old tracts in the commune and in any communes merged into it.
    """
    old_df = old_tracts_df.toDF("ancien_iris")
    current_df = current_tracts_df.toDF("code_iris")
    crosswalk_df = iris_passage.select(
        "code_iris_2022", "code_iris_2024", number("nb_logements")
    )
    crosswalk_df = crosswalk_df.toDF("ancien_iris", "code_iris", "dwellings").distinct()
    cardinality_exprs = aliased_exprs(
        sources="count(*) OVER (PARTITION BY code_iris)",
        widest_spread="max(spread) OVER (PARTITION BY code_iris)",
    )
    matched_df = (
        crosswalk_df.selectExpr(
            "*", "count(*) OVER (PARTITION BY ancien_iris) AS spread"
        )
        .select("*", *cardinality_exprs)
        .selectExpr(
            "code_iris", "ancien_iris", "dwellings", f"{_CHANGE_TYPE_SQL} AS methode"
        )
    )
    matched_df = materialize(
        matched_df.join(old_df, "ancien_iris", "left_semi").join(
            current_df, "code_iris", "left_semi"
        )
    )

    same_code_df = current_df.join(matched_df, "code_iris", "left_anti").join(
        old_df.toDF("code_iris"), "code_iris", "left_semi"
    )
    unmatched_df = current_df.join(crosswalk_df, "code_iris", "left_anti").join(
        same_code_df, "code_iris", "left_anti"
    )
    by_commune_df = old_df.selectExpr("*", "left(ancien_iris, 5) AS ancien_code").join(
        successors_df, "ancien_code", "left"
    )
    by_commune_df = by_commune_df.selectExpr(
        "ancien_iris", "coalesce(code_actuel, ancien_code) AS commune"
    )
    fallback_df = unmatched_df.selectExpr(
        "code_iris", "left(code_iris, 5) AS commune"
    ).join(by_commune_df, "commune")
    return union_by_name(
        [
            matched_df,
            same_code_df.selectExpr(
                "code_iris", "code_iris AS ancien_iris", "'same_code' AS methode"
            ),
            fallback_df.selectExpr(
                "code_iris", "ancien_iris", "'commune_mean' AS methode"
            ),
        ]
    )


def remap_to_current_tracts(
    filosofi: DataFrame,
    current_tracts_df: DataFrame,
    iris_passage: DataFrame,
    successors_df: DataFrame,
    dwelling_counts_df: DataFrame,
) -> DataFrame:
    """Return one row per mapped current tract with its indicators, source tracts, `methode` and dwelling count.

    Values from multiple source tracts are averaged, weighted by shared dwellings. This is an approximation for
    medians and deciles; `methode` identifies the affected rows. Null weights are imputed with the mean of the
    tract's known weights, and an unweighted mean is used if no weight is positive. Old tracts with no current
    match are retained with a null current code and `methode` set to `unmatched`.
    """
    old_income_df = cleaned(filosofi, "iris", "ancien_iris")
    mapping_df = build_tract_mapping(
        old_income_df.select("ancien_iris"),
        current_tracts_df,
        iris_passage,
        successors_df,
    )
    weight_sql = "greatest(coalesce(dwellings, avg(dwellings) OVER (PARTITION BY code_iris)), 0) AS weight"

    def build_mean_sql(column: str) -> str:
        weighted_mean_sql = f"try_divide(sum({column} * weight), sum(if({column} IS NULL, NULL, weight)))"
        return f"cast(coalesce({weighted_mean_sql}, avg({column})) AS decimal(20, 6))"

    mean_exprs = {
        column: build_mean_sql(column) for column in TRACT_INDICATORS.values()
    }
    return (
        old_income_df.join(
            mapping_df.selectExpr("*", weight_sql), "ancien_iris", "left"
        )
        .groupBy(
            "code_iris",
            "methode",
            *aliased_exprs(unmatched="if(code_iris IS NULL, ancien_iris, NULL)"),
        )
        .agg(
            *aliased_exprs(
                anciens_iris="sort_array(collect_list(ancien_iris))", **mean_exprs
            )
        )
        .join(dwelling_counts_df.toDF("code_iris", "nb_logements"), "code_iris", "left")
        .fillna({"methode": "unmatched", "nb_logements": 0})
        .selectExpr(
            "code_iris AS code_iris_2024",
            "anciens_iris",
            "methode",
            "nb_logements",
            *mean_exprs,
        )
    )
