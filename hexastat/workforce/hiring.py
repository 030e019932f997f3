"""Hiring needs (BMO) by employment area and job. The source suppresses small counts and marks them with `*`."""

from pyspark.sql import DataFrame

from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.parsing import number
from hexastat.operators.ranking import top_k_per_group
from hexastat.operators.reshape import pivot_sums

# Published column name prefixes for planned, seasonal and hard-to-fill hires.
COLUMN_PREFIXES = {
    "besoins": "besoins - ",
    "besoins_saisonniers": "besoins saisonniers - ",
    "besoins_difficiles": "besoins difficiles - ",
}


def _parse_hiring_needs(bmo: DataFrame) -> DataFrame:
    count_cols = {
        "besoins": number("met"),
        "besoins_saisonniers": number("smet"),
        "besoins_difficiles": number("xmet"),
    }
    return bmo.withColumns(count_cols).withColumnsRenamed(
        {"dept": "code_departement", "code_metier_bmo": "code_metier"}
    )


def needs_table(bmo: DataFrame, departments: DataFrame) -> DataFrame:
    """Pivot hiring needs to one row per département and three columns per job family, and join geography."""
    pivoted_df = pivot_sums(
        _parse_hiring_needs(bmo), ["code_departement"], "lbl_fam_met", COLUMN_PREFIXES
    )
    return pivoted_df.join(departments, "code_departement", "left")


def rank_hard_to_fill_jobs(bmo: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` jobs by hard-to-fill hires per département, with the number of suppressed counts."""
    jobs_df = (
        _parse_hiring_needs(bmo)
        .filter("code_departement IS NOT NULL")
        .groupBy("code_departement", "code_metier")
        .agg(
            *aliased_exprs(
                nom_metier="min(nom_metier_bmo)",
                besoins="coalesce(sum(besoins), 0)",
                besoins_difficiles="coalesce(sum(besoins_difficiles), 0)",
                nb_secrets="count_if(xmet = '*')",
            )
        )
    )
    return top_k_per_group(
        jobs_df, ["code_departement"], "besoins_difficiles DESC, code_metier", k, "rang"
    ).selectExpr(
        "code_departement",
        "rang",
        *jobs_df.columns[1:],
        "try_divide(besoins_difficiles, besoins) AS taux_difficulte"
    )
