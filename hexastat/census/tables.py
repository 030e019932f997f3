"""Wide census tables: one row per area, with five dwelling counts and one column per label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexastat.census.codebook import Variable, validate_unique
from hexastat.census.dwellings import (
    COMMUNE,
    TRACT,
    WEIGHT,
    prepare_dwellings,
    validate_answer_columns,
)
from hexastat.functions.expressions import aliased_exprs, quoted
from hexastat.operators.crosstab import weighted_crosstab
from hexastat.operators.reshape import roll_up

# Output column name for each occupancy code: main, occasional, second and vacant homes.
COUNT_BY_OCCUPANCY = {
    "1": "nombre_de_menage_base_ou_logements_occupee",
    "2": "nombre_de_logements_occasionnels",
    "3": "nombre_de_logements_residences_secondaires",
    "4": "nombre_de_logements_vacants",
}
TOTAL = "nombre_de_logements_total_tous_status_occupation"
STOCK_COUNTS = (*COUNT_BY_OCCUPANCY.values(), TOTAL)


def count_dwellings_by_occupancy(logement: DataFrame, *area_cols: str) -> DataFrame:
    """Compute the five `STOCK_COUNTS` per commune, tract or both, without a codebook. Supports streaming input."""
    aggs = {
        name: f"sum(if(catl = '{code}', {WEIGHT}, 0))"
        for code, name in COUNT_BY_OCCUPANCY.items()
    }
    return (
        prepare_dwellings(logement)
        .groupBy(*area_cols)
        .agg(*aliased_exprs(**aggs, **{TOTAL: f"sum({WEIGHT})"}))
    )


def count_dwellings_by_label(
    logement: DataFrame, variables: Sequence[Variable], area_cols: Sequence[str]
) -> DataFrame:
    """Compute `STOCK_COUNTS` and one count per label for each area, in a single scan for all variables.

    If no dwelling in an area has a label for a variable, all of that variable's columns are null rather than 0,
    because the question was not asked there.
    """
    validate_answer_columns(logement, (variable.column for variable in variables))
    output_cols = [
        *area_cols,
        *STOCK_COUNTS,
        *(label.lower() for variable in variables for label in variable.labels),
    ]
    validate_unique("Labels that collide", output_cols)
    label_maps = {"_occupancy": COUNT_BY_OCCUPANCY, "_any": {"": TOTAL}}
    label_maps |= {variable.column: variable.label_by_answer for variable in variables}
    dwellings = prepare_dwellings(logement).selectExpr(
        "*", "catl AS _occupancy", "'' AS _any"
    )
    return weighted_crosstab(dwellings, area_cols, label_maps, WEIGHT).fillna(
        0, STOCK_COUNTS
    )


def sum_counts_by_area(
    counts: DataFrame, area_col: str, labels: Sequence[str]
) -> DataFrame:
    """Sum `STOCK_COUNTS` and the given label counts by `area_col`. Dwellings with a null area get their own row."""
    return counts.groupBy(area_col).agg(
        *aliased_exprs(
            **{name: f"sum({quoted(name)})" for name in (*STOCK_COUNTS, *labels)}
        )
    )


def _with_geography(
    counts: DataFrame, area_col: str, geography: DataFrame, geography_key: str
) -> DataFrame:
    validate_unique(
        "Labels that collide with geography columns",
        map(str.lower, counts.columns + geography.columns),
    )
    return counts.join(geography, counts[area_col] == geography[geography_key], "left")


def build_commune_table(commune_counts: DataFrame, communes: DataFrame) -> DataFrame:
    """Left join commune counts to their geography columns, which are null for obsolete codes."""
    return _with_geography(commune_counts, COMMUNE, communes, "code_commune")


def build_tract_table(tract_counts: DataFrame, tracts: DataFrame) -> DataFrame:
    """Left join tract counts to their geography columns, which are null for masked or unknown tracts."""
    return _with_geography(tract_counts, TRACT, tracts, "code_iris_2024")


def build_department_table(
    commune_table: DataFrame, labels: Sequence[str], departments: DataFrame
) -> DataFrame:
    """Sum `build_commune_table` output by department and join its geography. Excludes communes with no department."""
    department_counts = roll_up(
        commune_table, ["code_departement"], [*STOCK_COUNTS, *labels]
    )
    return department_counts.join(departments, "code_departement", "left")


def build_area_table(
    commune_counts: DataFrame, labels: Sequence[str], memberships: DataFrame
) -> DataFrame:
    """Sum commune counts by the `niveau` and `code` of `memberships`. A commune counts fully in each of its areas."""
    joined = commune_counts.join(
        memberships.withColumnRenamed("code_commune", COMMUNE), COMMUNE
    )
    return roll_up(joined, ["niveau", "code"], [*STOCK_COUNTS, *labels])
