"""DuckDB reference queries that compute the expected output of the census jobs from the raw tables.

Wide tables are expressed in long format, one row per cell, because their schema depends on the codebook.
"""

from hexastat.functions.sql import number, rounded_number
from hexastat.geography.sql import COMMUNES, SUCCESSORS

_MOBILITY_VARIABLES = (
    "derou",
    "iletudm",
    "iltm",
    "immim",
    "inaim",
    "iranm",
    "transm",
    "voit",
)


def pad_code(code: str) -> str:
    """Return SQL that zero-pads an answer code to at least three characters."""
    return f"lpad({code}, greatest(length({code}), 3)::INTEGER, '0')"


PUBLISHED_CODES = f"""
    SELECT DISTINCT theme, cod_var, {pad_code("cod_mod")} AS code, libelle_a_afficher_apres_aggregation AS libelle
    FROM logement_valeurs WHERE theme <> 'IGNORE'"""

DWELLINGS = f"""
    SELECT *, if(arm <> 'ZZZZZ', arm, commune) AS code_commune_insee,
           if(iris = 'ZZZZZZZZZ', commune || '0000', iris) AS code_iris,
           {rounded_number("ipondl")} AS poids_du_logement, coalesce(poids_du_logement, 0) AS weight
    FROM logement"""

ANSWERS = f"""
    SELECT * REPLACE (upper(cod_var) AS cod_var), {pad_code("answer")} AS code
    FROM ({DWELLINGS}) UNPIVOT INCLUDE NULLS (
        answer FOR cod_var IN (
            COLUMNS(* EXCLUDE (code_commune_insee, code_iris, ipondl, poids_du_logement, weight))))"""

LABELLED_ANSWERS = f"""
    SELECT * FROM ({ANSWERS})
    JOIN (SELECT DISTINCT theme, cod_var FROM ({PUBLISHED_CODES})) USING (cod_var)
    LEFT JOIN ({PUBLISHED_CODES}) USING (theme, cod_var, code)"""


def _label_lookup_sql(column: str) -> str:
    predicate = f"cod_var = '{column.upper()}' AND code = {pad_code(column)}"
    return f"(SELECT libelle FROM ({PUBLISHED_CODES}) WHERE {predicate})"


LABELLED_MOBILITY = f"""
    SELECT code_commune_insee, catl, code_iris, {", ".join(f"{_label_lookup_sql(name)} AS {name}" for name in _MOBILITY_VARIABLES)},
           poids_du_logement
    FROM ({DWELLINGS})"""

MOBILITY_ANSWERS = f"""
    SELECT code_commune_insee, code_iris, poids_du_logement, cod_var AS champs, libelle AS valeur
    FROM ({LABELLED_ANSWERS}) WHERE theme = 'mobilite'"""

EXACT_LABEL_COUNTS = f"""
    SELECT code_commune_insee, cod_var, libelle,
           round(sum({number("ipondl", "DECIMAL(38, 20)")}))::BIGINT AS population_par_champs_valeur
    FROM ({LABELLED_ANSWERS}) GROUP BY ALL"""

DOMINANT_LABELS = f"""
    WITH sums AS (
        SELECT code_commune_insee, cod_var, libelle, sum(weight)::BIGINT AS poids
        FROM ({LABELLED_ANSWERS}) WHERE libelle IS NOT NULL GROUP BY ALL)
    SELECT *, poids / nullif(sum(poids) OVER (PARTITION BY code_commune_insee, cod_var), 0) AS proportion
    FROM sums QUALIFY row_number() OVER (PARTITION BY code_commune_insee, cod_var ORDER BY poids DESC, libelle) = 1"""

TENURE_BY_HOUSEHOLD_SIZE = f"""
    WITH labelled AS (
        SELECT code_departement, {_label_lookup_sql("stocd")} AS libelle_ligne, {_label_lookup_sql("inper")} AS libelle_colonne, weight
        FROM ({DWELLINGS}) JOIN ({COMMUNES}) ON code_commune = code_commune_insee),
    cells AS (
        SELECT code_departement, libelle_ligne, libelle_colonne, count(*) AS nb_observations,
               sum(weight)::BIGINT AS poids
        FROM labelled WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
    SELECT *, poids / nullif(sum(poids) OVER (PARTITION BY code_departement, libelle_ligne), 0) AS proportion_ligne
    FROM cells"""

DWELLINGS_BY_CURRENT_COMMUNE = f"""
    WITH moved AS (
        SELECT coalesce(code_commune, code_actuel) AS code_commune, weight, code_actuel
        FROM ({DWELLINGS})
        LEFT JOIN ({COMMUNES}) ON code_commune = code_commune_insee
        LEFT JOIN ({SUCCESSORS}) ON ancien_code = code_commune_insee)
    SELECT code_commune, code_departement, sum(weight)::BIGINT AS nb_logements,
           sum(if(code_actuel IS NULL, 0, weight))::BIGINT AS nb_logements_transposes
    FROM moved LEFT JOIN ({COMMUNES}) USING (code_commune) GROUP BY ALL"""


def _cell_counts_sql(area_col: str) -> str:
    return f"""
        WITH label_sums AS (
            SELECT {area_col} AS code, cod_var, libelle AS used, sum(weight) AS weight
            FROM ({LABELLED_ANSWERS}) GROUP BY ALL),
        stock(colonne, counted) AS (VALUES
            ('nombre_de_menage_base_ou_logements_occupee', '1'),
            ('nombre_de_logements_occasionnels', '2'),
            ('nombre_de_logements_residences_secondaires', '3'),
            ('nombre_de_logements_vacants', '4'),
            ('nombre_de_logements_total_tous_status_occupation', NULL))
        SELECT theme, code, libelle AS colonne, sum(weight * (used = libelle)::INTEGER)::BIGINT AS cell
        FROM label_sums JOIN (SELECT DISTINCT theme, cod_var, libelle FROM ({PUBLISHED_CODES})) USING (cod_var)
        GROUP BY ALL
        UNION ALL
        SELECT theme, {area_col}, colonne, sum(if(counted IS NULL OR catl = counted, weight, 0))::BIGINT
        FROM ({DWELLINGS}), stock, (SELECT DISTINCT theme FROM ({PUBLISHED_CODES})) GROUP BY ALL"""


COMMUNE_CELLS = _cell_counts_sql("code_commune_insee")

TRACT_CELLS = _cell_counts_sql("code_iris")

DEPARTMENT_CELLS = f"""
    SELECT theme, code_departement AS code, colonne, sum(cell)::BIGINT AS cell
    FROM ({COMMUNE_CELLS}) JOIN ({COMMUNES}) ON code_commune = code
    WHERE code_departement IS NOT NULL GROUP BY ALL"""

LARGER_AREA_CELLS = f"""
    WITH communes AS ({COMMUNES}),
    listed_as AS (
        SELECT code_commune, code_commune AS listed FROM communes
        UNION
        SELECT code, chef_lieu FROM cog WHERE type_entite = 'arrondissement-municipal'),
    links AS (SELECT * FROM listed_as JOIN communes_to_scot ON listed = lpad(insee_commune, 5, '0')),
    areas(code_commune, niveau, area) AS (
        SELECT code_commune, 'arrondissement', code_arrondissement FROM communes
        UNION SELECT code_commune, 'region', code_region FROM communes
        UNION SELECT code_commune, 'epci', siren_epci FROM links
        UNION SELECT code_commune, 'scot', id_scot FROM links)
    SELECT theme, niveau, area AS code, colonne, sum(cell)::BIGINT AS cell
    FROM ({COMMUNE_CELLS}) JOIN areas ON code_commune = code WHERE area IS NOT NULL GROUP BY ALL"""
