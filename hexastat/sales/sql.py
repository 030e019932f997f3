"""DuckDB SQL equivalents of the sales jobs, defined over the raw tables."""

from hexastat.functions.sql import (
    iso_date,
    connected_components_sql,
    number,
    with_lambert_93,
)
from hexastat.geography.sql import CENTRED_COMMUNES, COMMUNES, HIERARCHY_COLUMNS

_NUMERIC_COLUMNS = (
    "valeur_fonciere",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
)


def home_sales_sql(condition: str) -> str:
    """Build a query returning one row per home sale from the DVF rows that match `condition`."""
    return f"""
        WITH lines AS (
            SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in _NUMERIC_COLUMNS)},
                              {iso_date("date_mutation")} AS date_mutation,
                              lpad(code_postal, 5, '0') AS code_postal, make_date(millesime, 1, 1) AS millesime)
            FROM dvf WHERE id_mutation IS NOT NULL AND ({condition}))
        SELECT millesime, id_mutation, valeur_fonciere, longitude, latitude, type_local, code_postal, code_commune,
               sum(nombre_pieces_principales) OVER transfer AS total_pieces,
               sum(surface_reelle_bati) OVER transfer AS total_surface,
               valeur_fonciere / nullif(total_surface, 0) AS prix_m2,
               count(*) OVER transfer AS nb_lignes,
               min(date_mutation) OVER transfer AS date_vente,
               max(date_livraison) OVER transfer AS derniere_livraison
        FROM lines
        WINDOW transfer AS (PARTITION BY millesime, id_mutation)
        QUALIFY type_local IN ('Maison', 'Appartement')
            AND count(nullif(nature_mutation, 'Vente')) OVER transfer = 0
            AND 1 = row_number() OVER (
                PARTITION BY millesime, id_mutation
                ORDER BY list_position(['Maison', 'Appartement'], type_local) NULLS LAST,
                         surface_reelle_bati DESC NULLS FIRST, valeur_fonciere NULLS LAST, longitude NULLS LAST,
                         latitude NULLS LAST, code_postal NULLS LAST, code_commune NULLS LAST)"""


HOME_SALES = home_sales_sql("true")

SALES_WITH_COMMUNE = (
    f"SELECT * FROM ({HOME_SALES}) LEFT JOIN ({COMMUNES}) USING (code_commune)"
)

PUBLISHED_SALES = f"""
    SELECT id_mutation, valeur_fonciere, longitude, latitude, total_pieces, total_surface, type_local, code_postal,
           code_commune, prix_m2, {HIERARCHY_COLUMNS}, millesime
    FROM ({SALES_WITH_COMMUNE})"""


def _nearest_neighbours_sql(join_condition: str, k: int) -> str:
    return f"""
        SELECT a.millesime, a.id_mutation, b.id_mutation AS other, b.prix_m2,
               (a.longitude - b.longitude) * (a.longitude - b.longitude)
               + (a.latitude - b.latitude) * (a.latitude - b.latitude) AS squared,
               row_number() OVER (PARTITION BY a.millesime, a.id_mutation ORDER BY squared, other) AS place
        FROM sales a JOIN sales b ON {join_condition} AND a.id_mutation <> b.id_mutation
        WHERE squared IS NOT NULL QUALIFY place <= {k}"""


NEIGHBOUR_PRICES = f"""
    WITH sales AS ({HOME_SALES}), nearest AS ({_nearest_neighbours_sql("a.millesime = b.millesime", 5)})
    SELECT millesime, id_mutation, type_local, code_commune, longitude, latitude, sales.prix_m2,
           count(other)::INTEGER AS nb_voisins, avg(nearest.prix_m2) AS prix_m2_knn_5
    FROM sales LEFT JOIN nearest USING (millesime, id_mutation) GROUP BY ALL"""

_BOTH_CANDIDATES = "a.total_surface > 9 AND b.total_surface > 9 AND a.prix_m2 IS NOT NULL AND b.prix_m2 IS NOT NULL"

OUTLIER_STATUSES = f"""
    WITH sales AS ({HOME_SALES}),
    around AS (
        SELECT millesime, id_mutation, avg(prix_m2) AS prix_m2_knn_10
        FROM ({_nearest_neighbours_sql(f"a.millesime = b.millesime AND {_BOTH_CANDIDATES}", 10)}) GROUP BY ALL)
    SELECT millesime, id_mutation, prix_m2, prix_m2_knn_10,
           CASE WHEN total_surface IS NULL OR total_surface <= 9 THEN 'too_small'
                WHEN prix_m2 IS NULL THEN 'no_price'
                WHEN prix_m2 > 1.5 * prix_m2_knn_10 THEN 'overpriced'
                ELSE 'kept'
           END AS verdict
    FROM sales LEFT JOIN around USING (millesime, id_mutation)"""

_PRIOR_YEAR_CONDITION = "year(a.millesime) = year(b.millesime) + 1 AND a.type_local = b.type_local AND b.prix_m2 IS NOT NULL"

COMPARABLES = f"""
    WITH sales AS ({HOME_SALES})
    SELECT millesime, id_mutation, place::INTEGER AS rang, other AS id_comparable, prix_m2 AS prix_m2_comparable,
           sqrt(squared) AS distance_degres
    FROM ({_nearest_neighbours_sql(_PRIOR_YEAR_CONDITION, 5)})"""

SALES_AROUND_SEATS = f"""
    WITH seats AS (SELECT DISTINCT code, chef_lieu FROM cog WHERE type_entite = 'departement')
    SELECT code AS code_departement, count(id_mutation) AS nb_ventes, avg(prix_m2) AS prix_m2_moyen
    FROM seats JOIN ({CENTRED_COMMUNES}) c ON c.code_commune = chef_lieu AND commune_latitude IS NOT NULL
    LEFT JOIN ({HOME_SALES}) ON longitude BETWEEN commune_longitude - 0.05 AND commune_longitude + 0.05
                            AND latitude BETWEEN commune_latitude - 0.05 AND commune_latitude + 0.05
    GROUP BY code"""

PRICE_QUARTILES = f"""
    SELECT code_commune, millesime, type_local, count(*) AS nb_ventes, avg(prix_m2) AS prix_m2_moyen,
           quantile_cont(prix_m2, 0.25) AS prix_m2_q1, median(prix_m2) AS prix_m2_median,
           quantile_cont(prix_m2, 0.75) AS prix_m2_q3
    FROM ({HOME_SALES}) WHERE prix_m2 IS NOT NULL GROUP BY ALL"""

PRICE_GRID = f"""
    SELECT cote_m, (floor(x / cote_m) * cote_m)::BIGINT AS x_min, (floor(y / cote_m) * cote_m)::BIGINT AS y_min,
           count(*) AS nb_ventes, median(prix_m2) AS prix_m2_median
    FROM ({with_lambert_93(HOME_SALES)}), (VALUES (200), (1000), (5000)) sides(cote_m)
    WHERE prix_m2 IS NOT NULL AND x IS NOT NULL GROUP BY ALL"""

MONTHLY_TREND = f"""
    WITH sales AS (
        SELECT *, date_trunc('month', date_vente)::DATE AS sold_in FROM ({SALES_WITH_COMMUNE})
        WHERE code_departement IS NOT NULL AND prix_m2 IS NOT NULL AND date_vente IS NOT NULL),
    months AS (
        SELECT code_departement, unnest(generate_series(min(sold_in), max(sold_in), INTERVAL 1 MONTH))::DATE AS mois
        FROM sales GROUP BY code_departement),
    aged AS (SELECT *, date_diff('month', sold_in, mois) AS age FROM months JOIN sales USING (code_departement))
    SELECT code_departement, mois, count(*) FILTER (age = 0) AS nb_ventes,
           count(*) FILTER (age BETWEEN 0 AND 11) AS nb_ventes_12_mois,
           sum(valeur_fonciere) FILTER (age BETWEEN 0 AND 11)
           / nullif(sum(total_surface) FILTER (age BETWEEN 0 AND 11), 0) AS prix_m2_12_mois,
           prix_m2_12_mois / nullif(sum(valeur_fonciere) FILTER (age BETWEEN 12 AND 23), 0)
           * nullif(sum(total_surface) FILTER (age BETWEEN 12 AND 23), 0) - 1 AS evolution_annuelle
    FROM aged GROUP BY code_departement, mois"""

RESALES = f"""
    WITH parcels AS (
        SELECT make_date(millesime, 1, 1) AS millesime, id_mutation, min(id_parcelle) AS id_parcelle
        FROM dvf WHERE type_local = 'Maison' GROUP BY ALL HAVING count(DISTINCT id_parcelle) = 1),
    houses AS (
        SELECT * FROM ({HOME_SALES}) JOIN parcels USING (millesime, id_mutation)
        WHERE valeur_fonciere > 0 AND date_vente IS NOT NULL
        QUALIFY millesime = min(millesime) OVER (PARTITION BY id_mutation))
    SELECT id_mutation, id_parcelle, code_commune, date_vente, valeur_fonciere,
           lag(id_mutation) OVER history AS id_precedent, lag(date_vente) OVER history AS date_precedente,
           lag(valeur_fonciere) OVER history AS valeur_precedente,
           (date_vente - date_precedente)::INTEGER AS nb_jours, valeur_fonciere / valeur_precedente - 1 AS evolution
    FROM houses WINDOW history AS (PARTITION BY id_parcelle ORDER BY date_vente, id_mutation)
    QUALIFY id_precedent IS NOT NULL"""

LINKED_TRANSFERS = f"""
    SELECT member AS id_mutation, least_member AS id_groupe, members AS nb_mutations, connectors AS nb_parcelles
    FROM ({connected_components_sql("SELECT id_mutation, id_parcelle FROM dvf")})"""

LINE_STATUS_COUNTS = f"""
    SELECT millesime,
           CASE WHEN id_mutation IS NULL THEN 'no_id'
                WHEN date_mutation IS NOT NULL AND {iso_date("date_mutation")} IS NULL THEN 'bad_date'
                WHEN {" OR ".join(f"{name} IS NOT NULL AND {number(name)} IS NULL" for name in _NUMERIC_COLUMNS)}
                THEN 'bad_number'
                ELSE 'valid'
           END AS statut,
           count(*) AS nb_lignes
    FROM dvf GROUP BY ALL"""


def _fallback_points_sql(join_keys: str) -> str:
    return f"""
        SELECT millesime, id_mutation, usual.point
        FROM lines JOIN (
            SELECT {join_keys}, point FROM lines WHERE point IS NOT NULL GROUP BY {join_keys}, point
            QUALIFY row_number() OVER (PARTITION BY {join_keys} ORDER BY count(*) DESC, point) = 1
        ) usual USING ({join_keys})
        WHERE type_local IN ('Maison', 'Appartement')
        QUALIFY row_number() OVER (PARTITION BY millesime, id_mutation ORDER BY {join_keys}) = 1"""


_VALID_POINT = "if(abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0), [x, y], NULL)"

GEOCODED_SALES = f"""
    WITH lines AS (
        SELECT * REPLACE (make_date(millesime, 1, 1) AS millesime),
               {number("longitude")} AS x, {number("latitude")} AS y, {_VALID_POINT} AS point
        FROM dvf),
    own AS (SELECT *, longitude AS x, latitude AS y, {_VALID_POINT} AS point FROM ({HOME_SALES}))
    SELECT millesime, id_mutation,
           coalesce(own.point[1], parcel.point[1], street.point[1], commune_longitude) AS longitude,
           coalesce(own.point[2], parcel.point[2], street.point[2], commune_latitude) AS latitude,
           CASE WHEN own.point IS NOT NULL THEN 'own' WHEN parcel.point IS NOT NULL THEN 'parcel'
                WHEN street.point IS NOT NULL THEN 'street' WHEN commune_latitude IS NOT NULL THEN 'commune'
                ELSE 'none'
           END AS origine
    FROM own
    LEFT JOIN ({_fallback_points_sql("id_parcelle")}) parcel USING (millesime, id_mutation)
    LEFT JOIN ({_fallback_points_sql("code_commune, adresse_code_voie")}) street USING (millesime, id_mutation)
    LEFT JOIN ({CENTRED_COMMUNES}) USING (code_commune)"""
