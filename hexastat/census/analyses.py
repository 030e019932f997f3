"""Census aggregations in long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexastat.census.codebook import Variable
from hexastat.census.dwellings import (
    COMMUNE,
    WEIGHT,
    prepare_dwellings,
    validate_answer_columns,
)
from hexastat.census.tables import TOTAL, count_dwellings_by_occupancy
from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.parsing import number
from hexastat.operators.crosstab import weighted_counts
from hexastat.operators.ranking import get_dominant_category


def _sum_weights_by_label(
    dwellings: DataFrame, variables: Sequence[Variable], area_col: str
) -> DataFrame:
    validate_answer_columns(dwellings, (variable.column for variable in variables))
    counts = weighted_counts(
        dwellings,
        [area_col],
        {v.column: v.label_by_answer for v in variables},
        [WEIGHT],
    )
    return counts.selectExpr(
        area_col, "upper(variable) AS cod_var", "label AS libelle", f"{WEIGHT} AS poids"
    )


def compute_exact_label_counts(
    logement: DataFrame, variables: Sequence[Variable], area_col: str = COMMUNE
) -> DataFrame:
    """Compute weighted dwelling counts per area, variable and label, including null labels.

    The wide tables round each weight before summing, which biases small areas. This rounds only the sum.
    """
    dwellings = prepare_dwellings(logement).withColumn(
        WEIGHT, number("ipondl", "decimal(38, 20)")
    )
    counts = _sum_weights_by_label(dwellings, variables, area_col)
    return counts.selectExpr(
        area_col,
        "cod_var",
        "libelle",
        "bigint(round(poids)) AS population_par_champs_valeur",
    )


def get_dominant_labels(
    logement: DataFrame, variables: Sequence[Variable], area_col: str = COMMUNE
) -> DataFrame:
    """Return the most common label per area and variable, with its weight and share of labelled dwellings."""
    weights = _sum_weights_by_label(
        prepare_dwellings(logement), variables, area_col
    ).filter("libelle IS NOT NULL")
    dominant = get_dominant_category(weights, [area_col, "cod_var"], "libelle", "poids")
    return dominant.selectExpr(
        area_col,
        "cod_var",
        "libelle",
        "poids",
        "try_divide(poids, total_weight) AS proportion",
    )


def build_two_way_crosstab(
    logement: DataFrame, row_var: Variable, col_var: Variable, communes: DataFrame
) -> DataFrame:
    """Cross-tabulate dwellings by two variables per department, with each cell's share of its row total."""
    label_cols = ("libelle_ligne", "libelle_colonne")
    row_total_sql = "sum(poids) OVER (PARTITION BY code_departement, libelle_ligne)"
    return (
        prepare_dwellings(logement)
        .withColumns(
            {"libelle_ligne": row_var.label(), "libelle_colonne": col_var.label()}
        )
        .groupBy(COMMUNE, *label_cols)
        .agg(*aliased_exprs(nb_observations="count(*)", poids=f"sum({WEIGHT})"))
        .join(
            communes.selectExpr(f"code_commune AS {COMMUNE}", "code_departement"),
            COMMUNE,
        )
        .dropna(subset=["code_departement", *label_cols])
        .groupBy("code_departement", *label_cols)
        .agg(*aliased_exprs(nb_observations="sum(nb_observations)", poids="sum(poids)"))
        .selectExpr("*", f"try_divide(poids, {row_total_sql}) AS proportion_ligne")
    )


def count_dwellings_by_current_commune(
    logement: DataFrame, communes: DataFrame, successors: DataFrame
) -> DataFrame:
    """Count dwellings per current commune, remapping merged communes. Unmatched codes are grouped under null."""
    identity_mapping = communes.selectExpr(f"code_commune AS {COMMUNE}", "code_commune")
    code_mapping = identity_mapping.union(
        successors.select("ancien_code", "code_actuel")
    )
    remapped_count_sql = f"sum(if(code_commune != {COMMUNE}, {TOTAL}, 0))"
    return (
        count_dwellings_by_occupancy(logement, COMMUNE)
        .join(code_mapping, COMMUNE, "left")
        .groupBy("code_commune")
        .agg(
            *aliased_exprs(
                nb_logements=f"sum({TOTAL})", nb_logements_transposes=remapped_count_sql
            )
        )
        .join(
            communes.select("code_commune", "code_departement"), "code_commune", "left"
        )
        .select(
            "code_commune",
            "code_departement",
            "nb_logements",
            "nb_logements_transposes",
        )
    )
