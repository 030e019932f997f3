"""DuckDB reference queries that compute the expected output of the site and place jobs from the raw tables."""

from hexastat.census.sql import DWELLINGS
from hexastat.functions.sql import (
    haversine_distance,
    iso_date,
    connected_components_sql,
    number,
    with_lambert_93,
)
from hexastat.geography.sql import (
    CENTRAL_COMMUNES,
    COMMUNES,
    OUTLINE_EDGES,
    POSTAL_CODES,
    point_in_polygon_sql,
)
from hexastat.sales.sql import HOME_SALES

_IS_LOCATED = "abs(longitude) <= 180 AND abs(latitude) <= 90"

SITES = f"""
    WITH typed AS (SELECT * REPLACE ({number("longitude")} AS longitude, {number("latitude")} AS latitude) FROM seveso)
    SELECT longitude, latitude, longitude + latitude IS NOT NULL AS a_un_point, site_identifier AS id_site,
           site_name AS nom_site, localid AS id_national_incremental, streetname AS nom_de_rue,
           postalcode AS code_postal, city AS ville, site_status AS statut_exploitation, activity AS type_activite,
           TRY_CAST(regexp_extract(id_lex_aiot_seveso, '^ *(-?[0-9]{{1,12}}) *$', 1) AS INTEGER) AS id_seuil,
           site_type AS nom_seuil
    FROM typed"""

_LOCATED_SITES = f"SELECT * FROM ({SITES}) WHERE id_site IS NOT NULL AND {_IS_LOCATED}"


def _typed_places_sql(source_table: str) -> str:
    return f"""
        SELECT uri_id_du_poi, nom_du_poi AS nom,
               list_sort(list_distinct([
                   regexp_extract(uri, '(?s)^(?:.+[/#])?(.*)$', 1) FOR uri IN string_split(categories_de_poi, '|')
               ])) AS categories,
               {number("longitude")} AS longitude, {number("latitude")} AS latitude, adresse_postale,
               string_split(code_postal_et_commune, '#')[1] AS code_postal,
               string_split(code_postal_et_commune, '#')[2] AS commune, createur_de_la_donnee, sit_diffuseur,
               {iso_date("date_de_mise_a_jour")} AS date_de_mise_a_jour,
               contacts_du_poi, classements_du_poi, description
        FROM {source_table}"""


_VERSIONS = _typed_places_sql("datatourisme_place")

PLACE_VERSIONS = f"SELECT * EXCLUDE (uri_id_du_poi) FROM ({_VERSIONS})"

CURRENT_PLACES = f"""
    WITH latest AS (
        SELECT * FROM datatourisme_place WHERE uri_id_du_poi IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY uri_id_du_poi
            ORDER BY {iso_date("date_de_mise_a_jour")} DESC NULLS LAST, nom_du_poi DESC NULLS LAST,
                     categories_de_poi DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                     code_postal_et_commune DESC NULLS LAST))
    SELECT uri_id_du_poi, nom, categories, longitude, latitude, code_postal, commune, date_de_mise_a_jour
    FROM ({_typed_places_sql("latest")})"""

TAG_COUNTS = f"""
    WITH tags AS (
        SELECT uri_id_du_poi, lpad(code_postal, 5, '0') AS code_postal, unnest(categories) AS categorie
        FROM ({_VERSIONS}))
    SELECT code_departement, categorie, count(DISTINCT uri_id_du_poi) AS nb_lieux
    FROM tags LEFT JOIN ({POSTAL_CODES}) USING (code_postal)
    WHERE uri_id_du_poi IS NOT NULL AND categorie <> '' GROUP BY ALL"""

PLACES_BY_COMMUNE = f"""
    SELECT code_commune, nom_commune, population, count(*) AS nb_lieux,
           1000 * nb_lieux / nullif(population, 0) AS lieux_pour_1000_habitants
    FROM ({CURRENT_PLACES}) p
    LEFT JOIN ({CENTRAL_COMMUNES}) c ON c.code_postal = lpad(p.code_postal, 5, '0')
    LEFT JOIN ({COMMUNES}) ON code_commune = code_commune_centrale
    GROUP BY code_commune, nom_commune, population"""

_NEARBY_PLACE_PAIRS = f"""
    WITH places AS (SELECT * FROM ({CURRENT_PLACES}) WHERE {_IS_LOCATED})
    SELECT a.uri_id_du_poi, b.uri_id_du_poi FROM places a JOIN places b ON {haversine_distance("a", "b")} <= 200"""

DESTINATIONS = f"""
    SELECT member AS uri_id_du_poi, least_member AS id_groupe, members AS nb_lieux
    FROM ({connected_components_sql(_NEARBY_PLACE_PAIRS)})"""

NEAREST_SITES = f"""
    SELECT millesime, id_mutation, id_site, id_seuil, if(id_site IS NULL, NULL, {haversine_distance("a", "b")}) AS distance_m
    FROM (SELECT * FROM ({HOME_SALES}) WHERE {_IS_LOCATED}) a LEFT JOIN ({_LOCATED_SITES}) b ON true
    QUALIFY row_number() OVER (
        PARTITION BY millesime, id_mutation ORDER BY distance_m, id_site, id_seuil NULLS LAST) = 1"""

PLACES_NEAR_SITES = f"""
    WITH places AS (SELECT * FROM ({_VERSIONS}) WHERE uri_id_du_poi IS NOT NULL AND {_IS_LOCATED}),
    pairs AS (
        SELECT id_site, uri_id_du_poi, {haversine_distance("a", "b")} AS metres FROM ({_LOCATED_SITES}) a, places b
        WHERE metres <= 500)
    SELECT id_site, count(DISTINCT uri_id_du_poi) AS nb_lieux, min(metres) AS distance_min_m
    FROM ({_LOCATED_SITES}) LEFT JOIN pairs USING (id_site) GROUP BY id_site"""

EXPOSED_TRACTS = f"""
    WITH sites AS ({with_lambert_93(_LOCATED_SITES)}),
    feet AS (
        SELECT *, least(1, greatest(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
                                       / ((x2 - x1) ** 2 + (y2 - y1) ** 2))) AS t
        FROM sites JOIN ({OUTLINE_EDGES}) ON x BETWEEN least(x1, x2) - 1001 AND greatest(x1, x2) + 1001),
    distances AS (
        SELECT code, couche, id_site, id_seuil,
               sqrt((x1 + t * (x2 - x1) - x) ** 2 + (y1 + t * (y2 - y1) - y) ** 2) AS metres
        FROM feet
        UNION ALL
        SELECT code, couche, id_site, id_seuil, 0 FROM sites JOIN ({point_in_polygon_sql("sites")}) USING (x, y)),
    stock AS (SELECT code_iris AS code, sum(weight)::BIGINT AS dwellings FROM ({DWELLINGS}) GROUP BY ALL)
    SELECT code AS code_iris, count(DISTINCT id_site) AS nb_sites,
           count(DISTINCT id_site) FILTER (id_seuil = 1) AS nb_sites_seuil_haut, min(metres) AS distance_min_m,
           coalesce(max(dwellings), 0) AS nb_logements
    FROM distances LEFT JOIN stock USING (code) WHERE couche = 'iris' AND metres <= 1000 GROUP BY code"""
