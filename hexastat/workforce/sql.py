"""DuckDB reference queries that compute the expected output of the health and hiring jobs from the raw tables."""

from hexastat.functions.sql import number
from hexastat.geography.sql import COMMUNES, DEPARTMENTS

_DEPARTMENT_COLUMNS = "nom_departement, code_region, nom_region, population_departement"

HEADCOUNT_CELLS = f"""
    WITH cells AS (
        SELECT departement, annee, profession AS profession_sante,
               coalesce(sum({number("effectif")}) FILTER (profession_sante = profession), 0) AS effectif
        FROM professionels_sante, (SELECT DISTINCT profession_sante AS profession FROM professionels_sante)
        GROUP BY departement, annee, profession)
    SELECT cells.*, {_DEPARTMENT_COLUMNS} FROM cells LEFT JOIN ({DEPARTMENTS}) ON code_departement = departement"""

HIRING_CELLS = f"""
    WITH cells AS (
        SELECT dept AS code_departement, famille,
               coalesce(sum({number("met")}) FILTER (lbl_fam_met = famille), 0) AS besoins,
               coalesce(sum({number("smet")}) FILTER (lbl_fam_met = famille), 0) AS besoins_saisonniers,
               coalesce(sum({number("xmet")}) FILTER (lbl_fam_met = famille), 0) AS besoins_difficiles
        FROM bmo, (SELECT DISTINCT lbl_fam_met AS famille FROM bmo WHERE lbl_fam_met IS NOT NULL) GROUP BY ALL)
    SELECT cells.*, {_DEPARTMENT_COLUMNS} FROM cells LEFT JOIN ({DEPARTMENTS}) USING (code_departement)"""

HEALTH_DENSITY = f"""
    WITH counts AS (
        SELECT departement, annee, profession_sante, sum({number("effectif")}) AS effectif
        FROM (SELECT DISTINCT * FROM professionels_sante)
        WHERE classe_age = 'tout_age' AND libelle_sexe = 'tout sexe'
          AND departement IN (SELECT code FROM cog WHERE type_entite = 'departement')
        GROUP BY ALL),
    inhabitants AS (
        SELECT code_departement AS departement, sum(population)::BIGINT AS population FROM ({COMMUNES})
        WHERE code_commune IN (SELECT code FROM cog WHERE type_entite = 'commune-actuelle') GROUP BY ALL),
    densities AS (
        SELECT *, 100000 * effectif / nullif(population, 0) AS densite
        FROM counts LEFT JOIN inhabitants USING (departement))
    SELECT *, if(densite IS NULL, NULL, 1 + (
                  SELECT count(*) FROM densities o
                  WHERE o.annee = d.annee AND o.profession_sante = d.profession_sante AND o.densite < d.densite
              ))::INTEGER AS rang
    FROM densities d"""

HARD_TO_FILL_JOBS = f"""
    WITH jobs AS (
        SELECT dept AS code_departement, code_metier_bmo AS code_metier, min(nom_metier_bmo) AS nom_metier,
               coalesce(sum({number("met")}), 0) AS besoins, coalesce(sum({number("xmet")}), 0) AS besoins_difficiles,
               count(*) FILTER (xmet = '*') AS nb_secrets
        FROM bmo WHERE dept IS NOT NULL GROUP BY ALL)
    SELECT code_departement,
           (row_number() OVER (PARTITION BY code_departement
                               ORDER BY besoins_difficiles DESC, code_metier))::INTEGER AS rang,
           * EXCLUDE (code_departement), besoins_difficiles / nullif(besoins, 0) AS taux_difficulte
    FROM jobs QUALIFY rang <= 10"""
