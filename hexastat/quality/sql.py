"""DuckDB reference queries that compute the data quality check results from the raw tables."""

from hexastat.census.sql import ANSWERS, DWELLINGS, pad_code
from hexastat.functions.sql import number, with_lambert_93
from hexastat.geography.sql import (
    COMMUNES,
    DEPARTMENTS,
    PLANNING_AREAS,
    POSTAL_CODES,
    point_in_polygon_sql,
)
from hexastat.income.sql import COMMUNE_INCOME
from hexastat.places.sql import SITES
from hexastat.sales.sql import HOME_SALES, home_sales_sql

DUPLICATE_CODES = """
    SELECT type_entite, code, count(*) AS nb_lignes FROM cog
    WHERE type_entite IN ('region', 'departement', 'arrondissement', 'commune-actuelle')
    GROUP BY ALL HAVING nb_lignes > 1"""

TRANSFER_PRICE_CONFLICTS = """
    SELECT millesime, id_mutation, count(DISTINCT valeur_fonciere) AS distinct_fonciere_count
    FROM dvf GROUP BY ALL HAVING distinct_fonciere_count > 1"""

COMMUNE_CENTRE_CONFLICTS = """
    SELECT code_commune_insee, count(DISTINCT geopoint) AS geopoint_count
    FROM cog_poste GROUP BY ALL HAVING geopoint_count > 1"""

COMMUNE_COUNT_MISMATCH = f"""
    SELECT count(*) AS commune_count, 35074::BIGINT AS attendu FROM ({COMMUNES}) HAVING count(*) <> 35074"""

HEALTH_TOTAL_MISMATCHES = f"""
    SELECT annee, profession_sante, libelle_region,
           sum({number("effectif")}) FILTER (libelle_departement <> 'Tout département') AS effectif_total_calcule,
           sum({number("effectif")}) FILTER (libelle_departement = 'Tout département') AS tout_departement_effectif
    FROM professionels_sante WHERE libelle_region IS NOT NULL
    GROUP BY ALL HAVING effectif_total_calcule <> tout_departement_effectif"""

SALES_CHANGED_SINCE_2024 = f"""
    SELECT millesime, id_mutation,
           CASE WHEN b.type_local IS NULL THEN 'missing' WHEN a.type_local IS NULL THEN 'new' ELSE 'changed'
           END AS ecart,
           a.prix_m2 AS prix_m2_attendu, b.prix_m2 AS prix_m2_obtenu
    FROM ({home_sales_sql("date_livraison < DATE '2024-01-01'")}) a
    FULL JOIN ({HOME_SALES}) b USING (millesime, id_mutation)
    WHERE ecart <> 'changed' OR coalesce(abs(a.prix_m2 - b.prix_m2) > 1e-6, a.prix_m2 IS DISTINCT FROM b.prix_m2)"""

ORPHAN_COMMUNE_CODES = f"""
    WITH codes(nom_table, code_commune) AS (
        SELECT 'dvf', code_commune FROM dvf
        UNION ALL SELECT 'logement', code_commune_insee FROM ({DWELLINGS})
        UNION ALL SELECT 'filosofi', codgeo FROM filosofi WHERE niveau = 'commune'
        UNION ALL SELECT 'communes_to_scot', lpad(insee_commune, 5, '0') FROM communes_to_scot
        UNION ALL SELECT 'cog_poste', lpad(code_commune_insee, 5, '0') FROM cog_poste),
    former AS (SELECT DISTINCT code FROM cog WHERE type_entite IN ('commune-deleguee', 'commune-associee'))
    SELECT nom_table, code_commune, count(*) AS nb_lignes, code IS NOT NULL AS ancienne_commune
    FROM codes ANTI JOIN ({COMMUNES}) USING (code_commune) LEFT JOIN former ON code = code_commune GROUP BY ALL"""

UNKNOWN_ANSWERS = f"""
    SELECT cod_var, answer AS valeur, count(*) AS nb_lignes, sum(weight)::BIGINT AS poids
    FROM ({ANSWERS}) SEMI JOIN logement_valeurs USING (cod_var)
    ANTI JOIN (SELECT cod_var, {pad_code("cod_mod")} AS code FROM logement_valeurs) USING (cod_var, code)
    GROUP BY ALL"""

SALES_OUTSIDE_COMMUNE = f"""
    WITH sales AS ({with_lambert_93(HOME_SALES)})
    SELECT millesime, id_mutation, code_commune, min(code) FILTER (couche = 'commune') AS code_commune_trouvee
    FROM sales LEFT JOIN ({point_in_polygon_sql("sales")}) USING (x, y)
    WHERE longitude + latitude IS NOT NULL AND code_commune IN (SELECT code FROM contours WHERE couche <> 'iris')
    GROUP BY ALL HAVING count(*) FILTER (code = code_commune) = 0"""

_COUNTED_DEPARTMENTS = f"""
    SELECT DISTINCT code_departement FROM ({DWELLINGS}) JOIN ({COMMUNES}) ON code_commune = code_commune_insee
    WHERE code_departement IS NOT NULL"""

# Each entry is (table, non-null column, whether the column must also be unique, query that produces the table).
TESTED_COLUMNS = (
    ("ventes_immobilieres", "id_mutation", True, HOME_SALES),
    ("infos_communes", "code_commune", True, COMMUNES),
    ("infos_postes", "code_postal", True, POSTAL_CODES),
    ("infos_departements", "code_departement", True, DEPARTMENTS),
    ("infos_scot", "scot_code", True, PLANNING_AREAS),
    ("revenu_commune", "code_commune_2024", True, COMMUNE_INCOME),
    (
        "habitat_communes",
        "code_commune_insee",
        True,
        f"SELECT DISTINCT code_commune_insee FROM ({DWELLINGS})",
    ),
    (
        "demographie_iris",
        "code_iris",
        True,
        f"SELECT DISTINCT code_iris FROM ({DWELLINGS})",
    ),
    ("activite_departements", "code_departement", True, _COUNTED_DEPARTMENTS),
    ("sites_seveso", "id_site", True, SITES),
    ("sites_seveso", "longitude", False, SITES),
    ("sites_seveso", "latitude", False, SITES),
)

COLUMN_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS modele, '{column}' AS colonne, if({column} IS NULL, 'not_null', 'unique') AS regle,
           {column}::VARCHAR AS valeur, count(*) AS nb_lignes
    FROM ({query}) GROUP BY {column} HAVING {column} IS NULL OR (count(*) > 1 AND {unique})"""
    for table, column, unique, query in TESTED_COLUMNS
)

_VIOLATION_QUERIES = {
    "check_one_price_per_sale": TRANSFER_PRICE_CONFLICTS,
    "check_one_point_per_commune": COMMUNE_CENTRE_CONFLICTS,
    "check_commune_count": COMMUNE_COUNT_MISMATCH,
    "check_health_totals": HEALTH_TOTAL_MISMATCHES,
    **{
        f"unique:cog.{entity_type}": f"FROM ({DUPLICATE_CODES}) WHERE type_entite = '{entity_type}'"
        for entity_type in (
            "region",
            "departement",
            "arrondissement",
            "commune-actuelle",
        )
    },
    **{
        f"not_null:{table}.{column}": f"FROM ({query}) WHERE {column} IS NULL"
        for table, column, _, query in TESTED_COLUMNS
    },
    **{
        f"unique:{table}.{column}": f"SELECT 1 FROM ({query}) GROUP BY {column} HAVING count({column}) > 1"
        for table, column, unique, query in TESTED_COLUMNS
        if unique
    },
}

TEST_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS nom_test, count(*) AS nb_violations, count(*) = 0 AS reussi FROM ({query})"
    for name, query in _VIOLATION_QUERIES.items()
)
