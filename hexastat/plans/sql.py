"""DuckDB reference queries that compute the build jobs' results from the raw tables."""

from hexastat.census.codebook import THEMES
from hexastat.census.sql import COMMUNE_CELLS, DEPARTMENT_CELLS, DWELLINGS, TRACT_CELLS
from hexastat.geography.sql import (
    CENTRAL_COMMUNES,
    COMMUNES,
    DEPARTMENTS,
    PLANNING_AREAS,
    POSTAL_CODES,
)
from hexastat.income.sql import COMMUNE_INCOME
from hexastat.sales.sql import HOME_SALES, home_sales_sql


def _dwellings_per_area_sql(condition: str) -> dict[str, str]:
    dwellings = f"(FROM ({DWELLINGS}) WHERE {condition})"
    return {
        "communes": f"SELECT sum(weight) AS amount FROM {dwellings} GROUP BY code_commune_insee",
        "iris": f"SELECT sum(weight) AS amount FROM {dwellings} GROUP BY code_iris",
        "departements": f"""
            SELECT sum(weight) AS amount FROM {dwellings} JOIN ({COMMUNES}) ON code_commune = code_commune_insee
            WHERE code_departement IS NOT NULL GROUP BY code_departement""",
    }


_TABLE_QUERIES = {
    "infos_communes": COMMUNES,
    "infos_departements": DEPARTMENTS,
    "infos_iris": "FROM contours WHERE couche = 'iris'",
    "infos_postes": POSTAL_CODES,
    "commune_centroid_poste": CENTRAL_COMMUNES,
    "infos_scot": PLANNING_AREAS,
    "ventes_immobilieres": HOME_SALES,
    "ventes_immobilieres_enrichies": HOME_SALES,
    "revenu_commune": COMMUNE_INCOME,
    "professionels_sante_departement": "SELECT DISTINCT departement, annee FROM professionels_sante",
    "besoin_main_oeuvre_departement": "SELECT DISTINCT dept FROM bmo",
    "sites_seveso": "FROM seveso",
    "tourism_places": "FROM datatourisme_place",
    **{
        f"{theme}_{level}": query
        for theme in THEMES
        for level, query in _dwellings_per_area_sql("true").items()
    },
}

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS nom_table, count(*) AS nb_lignes FROM ({query})"
    for name, query in _TABLE_QUERIES.items()
)

CENSUS_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT theme || '_{level}' AS nom_table, colonne, count(*) AS nb_lignes, count(*) - count(cell) AS nb_nuls,
           sum(cell)::BIGINT AS total, max(cell) AS maximum
    FROM ({query}) GROUP BY ALL"""
    for level, query in {
        "communes": COMMUNE_CELLS,
        "iris": TRACT_CELLS,
        "departements": DEPARTMENT_CELLS,
    }.items()
)


def _target_totals_sql(target: str, sales_filter: str, dwellings_filter: str) -> str:
    area_queries = _dwellings_per_area_sql(dwellings_filter)
    amount_queries = {
        "ventes_immobilieres": f"SELECT total_surface AS amount FROM ({home_sales_sql(sales_filter)})",
        "habitat_communes": area_queries["communes"],
        "demographie_iris": area_queries["iris"],
        "activite_departements": area_queries["departements"],
    }
    return " UNION ALL ".join(f"""
        SELECT '{target}' AS cible, '{name}' AS nom_table, count(*) AS nb_lignes,
               coalesce(sum(amount), 0)::DOUBLE AS total
        FROM ({query})""" for name, query in amount_queries.items())


TARGET_TOTALS = " UNION ALL ".join(
    [
        _target_totals_sql("dev", "code_departement = '34'", "code_region = '76'"),
        _target_totals_sql("production", "true", "true"),
    ]
)
