"""Health professional statistics. The source file mixes detail rows with subtotals by age, sex and région."""

from pyspark.sql import DataFrame

from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.parsing import number
from hexastat.geography.communes import get_current_entities
from hexastat.operators.reshape import pivot_sums

# Values that identify subtotal rows in the source file.
ALL_AGES = "tout_age"
ALL_SEXES = "tout sexe"
ALL_DEPARTMENTS = "Tout département"


def headcount_table(
    professionels_sante: DataFrame, departments: DataFrame
) -> DataFrame:
    """Pivot headcounts to one row per département and year and one column per profession, and join geography.

    Sums all input rows, including subtotals. See `compute_density` for how to avoid double counting.
    """
    counts_df = professionels_sante.withColumn("effectif", number("effectif"))
    pivoted_df = pivot_sums(
        counts_df,
        ["departement", "annee"],
        "profession_sante",
        {"effectif": ""},
        reserved=departments.columns,
    )
    return pivoted_df.join(
        departments,
        pivoted_df["departement"] == departments["code_departement"],
        "left",
    )


def compute_density(professionels_sante: DataFrame, cog: DataFrame) -> DataFrame:
    """Compute professionals per 100,000 inhabitants by département, year and profession; rank 1 is the lowest."""
    department_codes_df = cog.filter("type_entite = 'departement'").selectExpr(
        "code AS departement"
    )
    communes_df = get_current_entities(cog).filter("type_entite = 'commune-actuelle'")
    population_df = (
        communes_df.groupBy("code_departement")
        .sum("population")
        .toDF("departement", "population")
    )
    rank_expr = (
        "rank() OVER (PARTITION BY annee, profession_sante ORDER BY densite NULLS LAST)"
    )
    return (
        professionels_sante.filter(
            f"classe_age = '{ALL_AGES}' AND libelle_sexe = '{ALL_SEXES}'"
        )
        .distinct()
        .withColumn("effectif", number("effectif"))
        .groupBy("departement", "annee", "profession_sante")
        .agg(*aliased_exprs(effectif="sum(effectif)"))
        .join(department_codes_df, "departement", "left_semi")
        .join(population_df, "departement", "left")
        .selectExpr("*", "try_divide(100000 * effectif, population) AS densite")
        .selectExpr("*", f"if(densite IS NULL, NULL, {rank_expr}) AS rang")
    )
