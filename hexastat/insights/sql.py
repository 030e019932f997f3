"""DuckDB reference queries that compute the expected output of the combined analyses from the raw tables."""

from hexastat.census.sql import COMMUNE_CELLS, DWELLINGS
from hexastat.functions.sql import with_lambert_93
from hexastat.geography.sql import COMMUNES, point_in_polygon_sql
from hexastat.income.sql import COMMUNE_INCOME, TRACT_INCOME
from hexastat.sales.sql import HOME_SALES

SALES_IN_TRACTS = f"""
    WITH sales AS ({with_lambert_93(HOME_SALES)}),
    tracts AS (SELECT x, y, min(code) AS code_iris FROM ({point_in_polygon_sql("sales")}) WHERE couche = 'iris' GROUP BY ALL)
    SELECT millesime, id_mutation, prix_m2, code_iris, mediane_euro
    FROM sales LEFT JOIN tracts USING (x, y) LEFT JOIN ({TRACT_INCOME}) ON code_iris_2022_filosofi = code_iris"""

AFFORDABILITY = f"""
    WITH medians AS (
        SELECT code_commune, count(*) AS nb_ventes, median(valeur_fonciere) AS prix_median
        FROM ({HOME_SALES}) WHERE year(millesime) = 2021 AND valeur_fonciere IS NOT NULL GROUP BY ALL)
    SELECT code_commune, code_departement, nb_ventes, prix_median,
           prix_median / mediane_niveau_vie_euro::DOUBLE AS annees_de_revenu,
           (row_number() OVER (PARTITION BY code_departement
                               ORDER BY annees_de_revenu DESC, code_commune))::INTEGER AS rang
    FROM medians JOIN ({COMMUNE_INCOME}) ON code_commune_2024 = code_commune WHERE mediane_niveau_vie_euro > 0"""

PLAN_MARKETS = f"""
    WITH listed AS (
        SELECT id_scot AS scot_code, lpad(insee_commune, 5, '0') AS code_commune
        FROM communes_to_scot WHERE id_scot IS NOT NULL),
    members AS (
        FROM listed
        UNION
        SELECT scot_code, code FROM listed
        JOIN cog ON chef_lieu = code_commune AND type_entite = 'arrondissement-municipal'),
    stock AS (
        SELECT scot_code, coalesce(sum(weight), 0)::BIGINT AS nb_logements
        FROM members LEFT JOIN ({DWELLINGS}) ON code_commune_insee = code_commune GROUP BY ALL)
    SELECT scot_code, millesime, count(*) AS nb_ventes, sum(valeur_fonciere) AS valeur_totale,
           median(prix_m2) AS prix_m2_median, nb_logements,
           1000 * nb_ventes / nullif(nb_logements, 0) AS ventes_pour_1000_logements
    FROM ({HOME_SALES}) JOIN members USING (code_commune) JOIN stock USING (scot_code)
    GROUP BY scot_code, millesime, nb_logements"""

COMMUNE_PROFILES = f"""
    WITH housing AS (
        SELECT code AS code_commune,
               max(cell) FILTER (colonne = 'nombre_de_logements_total_tous_status_occupation') AS total,
               max(cell) FILTER (colonne = 'nombre_de_logements_vacants') / nullif(total, 0) AS taux_vacance,
               max(cell) FILTER (colonne = 'nombre_de_logements_residences_secondaires')
               / nullif(total, 0) AS taux_secondaires,
               max(cell) FILTER (colonne = 'social_oui') / nullif(total, 0) AS taux_social
        FROM ({COMMUNE_CELLS}) GROUP BY code),
    market AS (
        SELECT code_commune, count(*) AS sales, median(prix_m2) AS prix_m2_median FROM ({HOME_SALES}) GROUP BY ALL)
    SELECT code_commune, c.nom_commune, c.code_departement, c.population, coalesce(total, 0) AS nb_logements,
           taux_vacance, taux_secondaires, taux_social, mediane_niveau_vie_euro, taux_pauvrete_ensemble_pourcentage,
           coalesce(sales, 0) AS nb_ventes, prix_m2_median
    FROM ({COMMUNES}) c LEFT JOIN housing USING (code_commune) LEFT JOIN market USING (code_commune)
    LEFT JOIN ({COMMUNE_INCOME}) ON code_commune_2024 = code_commune"""
