"""Transformations for tourist places. The source file has one row per published version of a place."""

from pyspark.sql import DataFrame

from hexastat.functions.codes import padded
from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.geometry import point
from hexastat.functions.parsing import iso_date, number, piece, uri_tags
from hexastat.functions.sphere import HAS_VALID_COORDINATES, arc_to_chord, to_cartesian
from hexastat.operators.proximity import cluster_by_distance
from hexastat.operators.skew import with_group_totals
from hexastat.operators.tiles import GLOBE

PLACE_KEY = "uri_id_du_poi"

# Raw columns that describe a version. They break ties between same-day versions, in this order, highest value first.
_VERSION_COLUMNS = (
    "nom_du_poi",
    "categories_de_poi",
    "longitude",
    "latitude",
    "code_postal_et_commune",
)


def parse_place_versions(raw_places: DataFrame) -> DataFrame:
    """Parse the name, tags, numeric coordinates, postal code, commune and update date of each raw row."""
    return raw_places.withColumnRenamed("nom_du_poi", "nom").withColumns(
        {
            "categories": uri_tags("categories_de_poi"),
            "longitude": number("longitude"),
            "latitude": number("latitude"),
            "code_postal": piece("code_postal_et_commune", "#", 1),
            "commune": piece("code_postal_et_commune", "#", 2),
            "date_de_mise_a_jour": iso_date("date_de_mise_a_jour"),
        }
    )


def places_table(raw_places: DataFrame) -> DataFrame:
    """Build the published table of all place versions, each with a point geometry."""
    return (
        parse_place_versions(raw_places)
        .withColumn("geopoint", point("longitude", "latitude"))
        .select(
            "nom",
            "categories",
            "longitude",
            "latitude",
            "geopoint",
            "adresse_postale",
            "code_postal",
            "commune",
            "createur_de_la_donnee",
            "sit_diffuseur",
            "date_de_mise_a_jour",
            "contacts_du_poi",
            "classements_du_poi",
            "description",
        )
    )


def get_latest_places(raw_places: DataFrame) -> DataFrame:
    """Return the latest version of each place, treating unparseable dates as oldest. Supports streaming input."""
    latest = (
        raw_places.filter(f"{PLACE_KEY} IS NOT NULL")
        .withColumn("updated", iso_date("date_de_mise_a_jour"))
        .groupBy(PLACE_KEY)
        .agg(
            *aliased_exprs(
                version=f"max(struct(updated, {', '.join(_VERSION_COLUMNS)}, date_de_mise_a_jour))"
            )
        )
        .select(PLACE_KEY, "version.*")
    )
    return parse_place_versions(latest).select(
        PLACE_KEY,
        "nom",
        "categories",
        "longitude",
        "latitude",
        "code_postal",
        "commune",
        "date_de_mise_a_jour",
    )


def count_places_by_tag(
    raw_places: DataFrame, postal_departments: DataFrame
) -> DataFrame:
    """Count distinct places by department and tag, across all versions of each place."""
    return (
        parse_place_versions(raw_places.filter(f"{PLACE_KEY} IS NOT NULL"))
        .withColumn("code_postal", padded("code_postal"))
        .join(postal_departments, "code_postal", "left")
        .selectExpr(
            PLACE_KEY, "code_departement", "explode_outer(categories) AS categorie"
        )
        .filter("categorie != ''")
        .groupBy("code_departement", "categorie")
        .agg(*aliased_exprs(nb_lieux=f"count(DISTINCT {PLACE_KEY})"))
    )


def count_places_by_commune(
    places: DataFrame, central_communes: DataFrame, communes: DataFrame
) -> DataFrame:
    """Count places per commune and per 1,000 inhabitants, assigning each to its postal code's central commune."""
    return (
        places.withColumn("code_postal", padded("code_postal"))
        .groupBy("code_postal")
        .count()
        .join(
            central_communes.selectExpr(
                "code_postal", "code_commune_centrale AS code_commune"
            ),
            "code_postal",
            "left",
        )
        .groupBy("code_commune")
        .agg(*aliased_exprs(nb_lieux="sum(count)"))
        .join(communes, "code_commune", "left")
        .selectExpr(
            "code_commune",
            "nom_commune",
            "population",
            "nb_lieux",
            "try_divide(1000 * nb_lieux, population) AS lieux_pour_1000_habitants",
        )
    )


def cluster_destinations(places: DataFrame, radius_m: float = 200) -> DataFrame:
    """Return the cluster ID and cluster size for each place with valid coordinates.

    Clusters are the connected components formed by linking places within `radius_m` of each other.
    """
    clusters = cluster_by_distance(
        places.filter(HAS_VALID_COORDINATES).withColumns(to_cartesian()),
        PLACE_KEY,
        GLOBE,
        arc_to_chord(radius_m),
    )
    aggregations = {"id_groupe": ("min", PLACE_KEY), "nb_lieux": ("sum", "1")}
    return with_group_totals(clusters, "cluster", [PLACE_KEY], aggregations).select(
        PLACE_KEY, *aggregations
    )
