"""DuckDB reference queries that compute the expected output of the geography jobs from the raw tables."""

from hexastat.functions.sql import connected_components_sql, number, rounded_number

HIERARCHY_COLUMNS = "nom_commune, code_arrondissement, code_departement, code_region, nom_arrondissement, nom_departement, nom_region"

COMMUNES = f"""
    WITH entities AS (SELECT DISTINCT * FROM cog)
    SELECT c.code AS code_commune, c.nom AS nom_commune, c.code_arrondissement, c.code_departement, c.code_region,
           c.codes_postaux, {rounded_number("c.population")} AS population, c.code_zone,
           a.nom AS nom_arrondissement, d.nom AS nom_departement, r.nom AS nom_region
    FROM entities c
    LEFT JOIN entities a ON a.type_entite = 'arrondissement' AND a.code = c.code_arrondissement
    LEFT JOIN entities d ON d.type_entite = 'departement' AND d.code = c.code_departement
    LEFT JOIN entities r ON r.type_entite = 'region' AND r.code = c.code_region
    WHERE c.type_entite = 'commune-actuelle'
       OR (c.type_entite = 'arrondissement-municipal'
           AND c.code NOT IN (SELECT code FROM cog WHERE type_entite = 'commune-actuelle'))"""

CENTRED_COMMUNES = f"""
    WITH points AS (
        SELECT lpad(code_commune_insee, 5, '0') AS code_commune,
               {number("split_part(geopoint, ',', 1)")} AS commune_latitude,
               {number("split_part(geopoint, ',', 2)")} AS commune_longitude
        FROM cog_poste),
    centres AS (
        SELECT * FROM points WHERE commune_latitude IS NOT NULL AND commune_longitude IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY commune_latitude, commune_longitude) = 1)
    SELECT * FROM ({COMMUNES}) LEFT JOIN centres USING (code_commune)"""

OUTLINE_EDGES = """
    WITH polygons AS (
        SELECT code, couche, unnest(geom) AS rings, generate_subscripts(geom, 1) AS polygon FROM contours),
    rings AS (
        SELECT code, couche, polygon, unnest(rings) AS points, generate_subscripts(rings, 1) AS ring FROM polygons),
    ends AS (SELECT code, couche, polygon, ring, unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM rings)
    SELECT code, couche, polygon, ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM ends"""

COMMUNES_WITH_AREA = f"""
    WITH ring_areas AS (
        SELECT code, ring, abs(sum((x1 - x2) * (y1 + y2 - 13200000))) / 2 AS area
        FROM ({OUTLINE_EDGES}) WHERE couche <> 'iris' GROUP BY code, polygon, ring),
    areas AS (SELECT code AS code_commune, sum(if(ring = 1, area, -area)) AS aire_m2 FROM ring_areas GROUP BY code)
    SELECT * FROM ({CENTRED_COMMUNES}) LEFT JOIN areas USING (code_commune)"""

DEPARTMENTS = f"""
    WITH sums AS (
        SELECT code_departement, nom_departement, min(code_region) AS code_region,
               sum(population)::BIGINT AS population_departement
        FROM ({COMMUNES}) GROUP BY ALL)
    SELECT code_departement, nom_departement, code_region, nom_region, population_departement
    FROM sums LEFT JOIN (SELECT DISTINCT code_region, nom_region FROM ({COMMUNES})) USING (code_region)"""

_DEPARTMENT_NAMES = """
    SELECT DISTINCT d.code AS code_departement, d.nom AS nom_departement, d.code_region, r.nom AS nom_region
    FROM cog d LEFT JOIN cog r ON r.type_entite = 'region' AND r.code = d.code_region
    WHERE d.type_entite = 'departement'"""

POSTAL_CODES = f"""
    WITH codes AS (SELECT DISTINCT lpad(code_postal, 5, '0') AS code_postal FROM cog_poste),
    placed AS (
        SELECT code_postal,
               CASE WHEN code_postal[:3] IN ('200', '201') THEN '2A'
                    WHEN code_postal[:2] = '20' THEN '2B'
                    WHEN code_postal = '97133' THEN '977'
                    WHEN code_postal = '97150' THEN '978'
                    WHEN code_postal = '98799' THEN '989'
                    ELSE regexp_extract(code_postal, '^(9[78].|..)')
               END AS code_departement
        FROM codes)
    SELECT * FROM placed LEFT JOIN ({_DEPARTMENT_NAMES}) USING (code_departement)"""

POSTAL_BRIDGE = "SELECT DISTINCT lpad(code_postal, 5, '0') AS code_postal, code_commune_insee FROM cog_poste"

CENTRAL_COMMUNES = f"""
    WITH members AS (
        SELECT *, avg(commune_latitude) OVER code AS latitude, avg(commune_longitude) OVER code AS longitude
        FROM cog_poste LEFT JOIN ({CENTRED_COMMUNES}) ON code_commune = code_commune_insee
        WHERE code_postal IS NOT NULL WINDOW code AS (PARTITION BY code_postal)),
    closest AS (
        SELECT *, coalesce(sqrt((commune_latitude - latitude) ** 2 + (commune_longitude - longitude) ** 2), 1e99) AS gap
        FROM members QUALIFY gap - min(gap) OVER (PARTITION BY code_postal) <= 1e-9),
    winners AS (
        SELECT DISTINCT ON (code_postal)
               code_postal, code_commune AS code_commune_centrale, nom_commune AS nom_commune_centrale,
               code_departement,
               latitude AS latitude_centrale_code_postal, longitude AS longitude_centrale_code_postal
        FROM closest ORDER BY code_postal, population DESC NULLS FIRST, code_commune_insee NULLS LAST)
    SELECT * FROM winners LEFT JOIN ({_DEPARTMENT_NAMES}) USING (code_departement)"""


def _most_populous_sql(column: str) -> str:
    return f"""
        SELECT DISTINCT ON (scot_code) scot_code, {column} FROM members GROUP BY scot_code, {column}
        ORDER BY scot_code, sum(population) DESC NULLS LAST, {column} NULLS LAST"""


PLANNING_AREAS = f"""
    WITH members AS (
        SELECT id_scot AS scot_code, siren_epci AS siren, scot AS scot_name, c.*
        FROM communes_to_scot LEFT JOIN ({COMMUNES}) c ON c.code_commune = lpad(insee_commune, 5, '0')
        WHERE insee_commune IS NOT NULL),
    areas AS (
        SELECT scot_code, siren, scot_name, min(code_region) AS code_region, min(nom_region) AS nom_region,
               list_distinct(list(code_departement)) AS codes, list_distinct(list(nom_departement)) AS names,
               sum(population)::BIGINT AS population, count(*) AS number_of_communes
        FROM members GROUP BY scot_code, siren, scot_name)
    SELECT scot_code, siren, scot_name, code_region, nom_region,
           if(len(codes) = 1, codes[1], code_departement) AS code_departement,
           if(len(names) = 1, names[1], nom_departement) AS main_departement,
           len(codes) > 1 AS multi_dpt, population, number_of_communes
    FROM areas
    LEFT JOIN ({_most_populous_sql("code_departement")}) USING (scot_code)
    LEFT JOIN ({_most_populous_sql("nom_departement")}) USING (scot_code)"""

COMMUNES_PER_POSTAL_CODE = """
    SELECT code_postal, list(code_commune_insee ORDER BY code_commune_insee NULLS LAST) AS communes
    FROM (SELECT DISTINCT code_postal, code_commune_insee FROM cog_poste)
    GROUP BY code_postal HAVING count(code_commune_insee) > 1"""

POSTAL_CODES_PER_COMMUNE = """
    SELECT code_commune_insee, list(code_postal ORDER BY code_postal NULLS LAST) AS postal_codes
    FROM (SELECT DISTINCT code_postal, code_commune_insee FROM cog_poste)
    GROUP BY code_commune_insee HAVING count(code_postal) > 1"""

POSTAL_CODES_CROSSING_BORDERS = """
    SELECT lpad(code_postal, 5, '0') AS code_postal,
           count(DISTINCT code_departement) AS num_dep, count(DISTINCT code_region) AS num_reg
    FROM cog_poste JOIN cog ON code = code_commune_insee AND type_entite = 'commune-actuelle'
    GROUP BY 1 HAVING greatest(num_dep, num_reg) > 1"""

POSTAL_ZONES = f"""
    SELECT member AS code_commune, least_member AS id_zone, members AS nb_communes, connectors AS nb_codes_postaux
    FROM ({connected_components_sql("SELECT lpad(code_commune_insee, 5, '0'), lpad(code_postal, 5, '0') FROM cog_poste")})"""

SUCCESSORS = f"""
    WITH RECURSIVE
    today AS (SELECT code_commune FROM ({COMMUNES})),
    mergers AS (
        SELECT DISTINCT ON (code) code, chef_lieu FROM cog
        WHERE type_entite IN ('commune-deleguee', 'commune-associee') AND code NOT IN (FROM today)
        ORDER BY code, type_entite DESC),
    chains(ancien_code, code_actuel, seen) AS (
        SELECT code, chef_lieu, [code] FROM mergers
        UNION ALL
        SELECT ancien_code, chef_lieu, list_append(seen, code) FROM chains JOIN mergers ON code = code_actuel
        WHERE NOT list_contains(seen, code))
    SELECT code AS ancien_code, code_actuel, len(seen)::INTEGER AS nb_etapes
    FROM mergers LEFT JOIN (FROM chains WHERE code_actuel IN (FROM today)) ON code = ancien_code"""

COMMUNE_BORDERS = f"""
    WITH sides AS (
        SELECT code, least((x1, y1), (x2, y2)) AS p, greatest((x1, y1), (x2, y2)) AS q,
               sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) AS metres
        FROM ({OUTLINE_EDGES}) WHERE couche = 'commune')
    SELECT a.code AS code_a, b.code AS code_b, sum(a.metres) AS longueur_m
    FROM sides a JOIN sides b USING (p, q) WHERE a.code < b.code AND a.metres > 0 GROUP BY ALL"""


def point_in_polygon_sql(points_table: str) -> str:
    """Build SQL matching each distinct `x`, `y` to the `code` and `couche` of every geometry that contains it."""
    return f"""
        WITH outline_edges AS ({OUTLINE_EDGES}),
        extents AS (
            SELECT code, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
            FROM outline_edges GROUP BY code),
        possible AS MATERIALIZED (
            SELECT x, y, code FROM (SELECT DISTINCT x, y FROM {points_table})
            JOIN extents ON x BETWEEN west AND east AND y BETWEEN south AND north)
        SELECT x, y, code, couche FROM possible JOIN outline_edges USING (code)
        WHERE (x1 > x) <> (x2 > x) AND y < y1 + (x - x1) * (y2 - y1) / (x2 - x1)
        GROUP BY ALL HAVING count(*) % 2 = 1"""
