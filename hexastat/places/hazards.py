"""Proximity analysis for hazardous industrial sites."""

from pyspark.sql import DataFrame

from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.geometry import point
from hexastat.functions.parsing import integer, number
from hexastat.functions.projection import to_lambert_93, require_lambert_93
from hexastat.functions.sphere import (
    HAS_VALID_COORDINATES,
    CARTESIAN_AXES,
    chord_to_arc,
    arc_to_chord,
    to_cartesian,
)
from hexastat.geography.communes import layer
from hexastat.operators.containment import find_shapes_within_distance
from hexastat.operators.neighbours import with_nearest
from hexastat.operators.proximity import count_within_radius
from hexastat.operators.tiles import GLOBE

UPPER_TIER = 1


def sites(seveso: DataFrame) -> DataFrame:
    """Cast and rename the raw Seveso columns and add a point geometry, keeping all rows."""
    typed_columns = {
        "longitude": number("longitude"),
        "latitude": number("latitude"),
        "id_seuil": integer("id_lex_aiot_seveso"),
    }
    return (
        seveso.withColumns(typed_columns)
        .withColumn("point", point("longitude", "latitude"))
        .selectExpr(
            "longitude",
            "latitude",
            "point",
            "site_identifier AS id_site",
            "site_name AS nom_site",
            "localid AS id_national_incremental",
            "streetname AS nom_de_rue",
            "postalcode AS code_postal",
            "city AS ville",
            "site_status AS statut_exploitation",
            "activity AS type_activite",
            "id_seuil",
            "site_type AS nom_seuil",
        )
    )


def _with_cartesian_position(df: DataFrame, id_col: str) -> DataFrame:
    return df.filter(f"{id_col} IS NOT NULL AND {HAS_VALID_COORDINATES}").withColumns(
        to_cartesian()
    )


def with_nearest_site(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add the `id_site`, `id_seuil` and `distance_m` of each row's nearest site, with no distance limit.

    Rows without valid coordinates are dropped.
    """
    candidates = _with_cartesian_position(sites_df, "id_site").selectExpr(
        "*", "id_seuil IS NULL AS lacks_tier"
    )
    queries = df.filter(HAS_VALID_COORDINATES).withColumns(to_cartesian())
    matches = with_nearest(
        queries, candidates, GLOBE, ["id_site", "lacks_tier", "id_seuil"], k=1
    )
    matches = matches.selectExpr(*df.columns, "get(nearest, 0) AS site")
    matches = matches.withColumn(
        "distance_m", chord_to_arc("sqrt(site.squared_distance)")
    )
    return matches.select(*df.columns, "site.id_site", "site.id_seuil", "distance_m")


def count_places_near_sites(
    sites_df: DataFrame, places: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Count the distinct tourist places within `radius_m` of each geolocated site and find their minimum distance."""
    centres = _with_cartesian_position(sites_df, "id_site").selectExpr(
        "id_site AS id", *CARTESIAN_AXES
    )
    targets = _with_cartesian_position(places, "uri_id_du_poi").selectExpr(
        "uri_id_du_poi AS id", *CARTESIAN_AXES
    )
    counts = count_within_radius(centres, targets, GLOBE, arc_to_chord(radius_m))
    return counts.select("id", "count", chord_to_arc("distance")).toDF(
        "id_site", "nb_lieux", "distance_min_m"
    )


def find_exposed_tracts(
    sites_df: DataFrame, contours: DataFrame, distance_m: float = 1000
) -> DataFrame:
    """Find the census tracts that contain a site or are within `distance_m` of one.

    Each row has the tract's site count, upper-tier site count and minimum distance to a site.
    """
    projected = sites_df.filter("id_site IS NOT NULL").withColumns(
        to_lambert_93("longitude", "latitude")
    )
    tracts = (
        layer(contours, "iris")
        .select("code", require_lambert_93("contour"))
        .toDF("code_iris", "contour")
    )
    return (
        find_shapes_within_distance(
            projected.select("id_site", "id_seuil", "x", "y"),
            tracts,
            "code_iris",
            "contour",
            distance_m,
        )
        .groupBy("code_iris", "id_site")
        .agg(
            *aliased_exprs(
                is_upper_tier=f"bool_or(id_seuil = {UPPER_TIER})",
                distance="min(distance)",
            )
        )
        .groupBy("code_iris")
        .agg(
            *aliased_exprs(
                nb_sites="count(*)",
                nb_sites_seuil_haut="count_if(is_upper_tier)",
                distance_min_m="min(distance)",
            )
        )
    )
