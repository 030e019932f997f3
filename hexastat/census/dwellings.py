"""Dwelling-level transformations: area codes, weights and answer labels."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.census.codebook import THEMES, Codebook, Variable
from hexastat.functions.expressions import quoted
from hexastat.functions.parsing import rounded_number

COMMUNE = "code_commune_insee"
TRACT = "code_iris"
WEIGHT = "poids_du_logement"

# Census sentinel values for communes with no districts or no tracts.
NO_DISTRICT = "ZZZZZ"
NO_TRACT = "ZZZZZZZZZ"


def with_area_and_weight(logement: DataFrame) -> DataFrame:
    """Add each dwelling's commune or district code, tract code and rounded weight (null if unparseable).

    A commune without tracts is treated as a single tract whose code ends in `0000`.
    """
    return logement.withColumns(
        {
            COMMUNE: F.expr(f"coalesce(nullif(arm, '{NO_DISTRICT}'), commune)"),
            TRACT: F.expr(
                f"if(iris = '{NO_TRACT}', concat_ws('', commune, '0000'), iris)"
            ),
            WEIGHT: rounded_number("ipondl"),
        }
    )


def prepare_dwellings(logement: DataFrame) -> DataFrame:
    """Apply `with_area_and_weight` and fill null weights with 0 for aggregation."""
    return with_area_and_weight(logement).fillna(0, WEIGHT)


def validate_answer_columns(logement: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` if any of the given codebook columns are missing from the census."""
    missing = sorted(set(columns) - set(logement.columns))
    if missing:
        raise ValueError(f"The census lacks variables of the codebook: {missing}")


def label_dwellings(logement: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Return one row per dwelling with answer codes replaced by their labels.

    The occupancy code `catl` is always preserved. If it is also in `variables`, its label goes in `catl_libelle`.
    """
    validate_answer_columns(logement, (variable.column for variable in variables))
    label_cols = {
        _get_label_column_name(variable): variable.label() for variable in variables
    }
    return (
        with_area_and_weight(logement)
        .withColumns(label_cols)
        .selectExpr(COMMUNE, "catl", TRACT, *map(quoted, label_cols), WEIGHT)
    )


def _get_label_column_name(variable: Variable) -> str:
    return "catl_libelle" if variable.column == "catl" else variable.column


def create_theme_views(logement: DataFrame, codebook: Codebook) -> dict[str, DataFrame]:
    """Register each theme's labelled dwellings as the temp view `<theme>_renomee` and return them keyed by theme."""
    views = {
        theme: label_dwellings(logement, codebook.variables(theme)) for theme in THEMES
    }
    for theme, view in views.items():
        view.createOrReplaceTempView(f"{theme}_renomee")
    return views


def unpivot_answers(logement: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Unpivot to one row per dwelling and variable, with its name in `champs` and its label or null in `valeur`."""
    rename_map = {
        _get_label_column_name(variable): variable.name.upper()
        for variable in variables
    }
    labelled = (
        label_dwellings(logement, variables).drop("catl").withColumnsRenamed(rename_map)
    )
    return labelled.unpivot([COMMUNE, TRACT, WEIGHT], None, "champs", "valeur")
