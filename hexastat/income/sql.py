"""DuckDB reference queries that compute the expected output of the income jobs from the raw tables."""

from collections.abc import Mapping

from hexastat.functions.sql import french_number
from hexastat.geography.sql import COMMUNES, HIERARCHY_COLUMNS
from hexastat.geography.tracts import TRACT_TYPES
from hexastat.income.indicators import COMMUNE_INDICATORS, TRACT_INDICATORS


def _parse_indicators_sql(indicators: Mapping[str, str]) -> str:
    return ", ".join(
        f"{french_number(column)} AS {alias}" for column, alias in indicators.items()
    )


COMMUNE_INCOME = f"""
    SELECT codgeo AS code_commune_2024, {_parse_indicators_sql(COMMUNE_INDICATORS)}, {HIERARCHY_COLUMNS}, population
    FROM filosofi JOIN ({COMMUNES}) ON code_commune = codgeo WHERE niveau = 'commune'"""

TRACT_INCOME = f"""
    SELECT codgeo AS code_iris_2022_filosofi, {_parse_indicators_sql(TRACT_INDICATORS)}, nom AS nom_iris,
           (MAP {TRACT_TYPES})[typ_iris] AS type_iris, insee_com AS code_commune_2024, {HIERARCHY_COLUMNS}
    FROM filosofi JOIN contours ON code = codgeo LEFT JOIN ({COMMUNES}) ON code_commune = insee_com
    WHERE niveau = 'iris' AND couche = 'iris'"""

INDICATORS_IN_LONG_FORM = f"""
    SELECT codgeo, niveau, indicateur, {french_number("written")} AS valeur,
           CASE WHEN valeur IS NOT NULL THEN 'ok'
                WHEN written IS NULL THEN 'missing'
                WHEN written IN ('s', 'ns', 'so', 'nd') THEN written
                ELSE 'unreadable'
           END AS statut
    FROM filosofi UNPIVOT INCLUDE NULLS (written FOR indicateur IN (COLUMNS(* EXCLUDE (codgeo, niveau))))
    WHERE niveau = if(starts_with(indicateur, 'dec_'), 'iris', 'commune')"""
