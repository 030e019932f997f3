"""Geography jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Published tables contain point and outline structs; the returned DataFrames replace them with numeric columns.
"""

from pyspark.sql import DataFrame, SparkSession

from hexastat.functions import geometry
from hexastat.geography import areas, postal
from hexastat.geography.communes import (
    HIERARCHY,
    communes,
    get_current_entities,
    layer,
    mapped_communes,
    resolve_successors,
    with_centres,
    with_outlines,
)
from hexastat.geography.tracts import mapped_tracts
from hexastat.operators.reshape import find_multi_valued_keys
from hexastat.sources.raw import open_raw_tables
from hexastat.storage.geojson import read_features, write_features
from hexastat.storage.scratch import materialize
from hexastat.storage.warehouse import Warehouse, publish


def _replace_outline_with_measures(df: DataFrame, outline_col: str) -> DataFrame:
    return df.withColumns(geometry.outline_measures(outline_col)).drop(outline_col)


def infos_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current communes and municipal districts with their parent areas, population, centre and outline."""
    raw = open_raw_tables(spark, data_dir)
    communes_df = publish(
        mapped_communes(raw["cog"], raw["cog_poste"], raw["contours"]), "infos_communes"
    )
    communes_df = communes_df.withColumn("aire_m2", geometry.area("commune_contour"))
    return communes_df.drop("commune_centre_geopoint", "commune_contour", "code_ville")


def infos_departements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish départements with their population and an outline dissolved from their communes."""
    raw = open_raw_tables(spark, data_dir)
    departments_df = areas.mapped_departments(
        with_outlines(communes(raw["cog"]), raw["contours"])
    )
    return _replace_outline_with_measures(
        publish(departments_df, "infos_departements"), "contour_departement"
    )


def infos_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish census tracts (IRIS) with their type, interior point and administrative hierarchy."""
    raw = open_raw_tables(spark, data_dir)
    return publish(
        mapped_tracts(raw["contours"], communes(raw["cog"])), "infos_iris"
    ).selectExpr(
        "code_iris_2024",
        "suffix_iris_2024",
        "nom_iris",
        "code_commune_2024",
        "type_iris",
        "iris_centre_geopoint.x AS centre_x",
        "iris_centre_geopoint.y AS centre_y",
        "iris_longitude",
        "iris_latitude",
        *HIERARCHY,
    )


def infos_postes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish postal codes with the département and région inferred from their digits."""
    raw = open_raw_tables(spark, data_dir)
    return publish(postal.postal_codes(raw["cog_poste"], raw["cog"]), "infos_postes")


def infos_scot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish planning areas with their région, main département, population and dissolved outline."""
    raw = open_raw_tables(spark, data_dir)
    commune_outlines = with_outlines(materialize(communes(raw["cog"])), raw["contours"])
    planning_areas_df = areas.mapped_planning_areas(
        raw["communes_to_scot"], commune_outlines
    )
    return _replace_outline_with_measures(
        publish(planning_areas_df, "infos_scot"), "contour"
    )


def postes_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the temp view `postes_communes`, the many-to-many bridge table between postal codes and communes."""
    bridge = postal.build_postal_bridge(open_raw_tables(spark, data_dir)["cog_poste"])
    bridge.createOrReplaceTempView("postes_communes")
    return bridge


def commune_centroid_poste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the commune nearest to the centroid of each postal code."""
    raw = open_raw_tables(spark, data_dir)
    commune_centres = with_centres(get_current_entities(raw["cog"]), raw["cog_poste"])
    return publish(
        postal.central_communes(raw["cog_poste"], commune_centres, raw["cog"]),
        "commune_centroid_poste",
    )


def communes_per_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postal codes that cover several communes."""
    return find_multi_valued_keys(
        open_raw_tables(spark, data_dir)["cog_poste"],
        "code_postal",
        "code_commune_insee",
        "communes",
    )


def postal_codes_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the communes that have several postal codes."""
    return find_multi_valued_keys(
        open_raw_tables(spark, data_dir)["cog_poste"],
        "code_commune_insee",
        "code_postal",
        "postal_codes",
    )


def postal_codes_crossing_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postal codes whose communes span several départements or régions."""
    raw = open_raw_tables(spark, data_dir)
    return postal.find_cross_border_codes(raw["cog_poste"], raw["cog"])


def postal_commune_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest zones in which data keyed by postal code and by commune can be compared."""
    return postal.build_zones(open_raw_tables(spark, data_dir)["cog_poste"])


def commune_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former commune code to its current commune, following mergers transitively."""
    return resolve_successors(open_raw_tables(spark, data_dir)["cog"])


def commune_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of adjacent communes with the length of their shared border."""
    return areas.compute_commune_borders(open_raw_tables(spark, data_dir)["contours"])


def dissolve_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `contours_fusionnes`: map layers of arrondissements, régions and postal codes."""
    raw = open_raw_tables(spark, data_dir)
    layers = areas.build_map_layers(
        with_outlines(get_current_entities(raw["cog"]), raw["contours"]),
        raw["cog_poste"],
    )
    return _replace_outline_with_measures(
        publish(layers, "contours_fusionnes"), "contour"
    )


def export_outlines_lon_lat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all outlines as longitude/latitude GeoJSON, partitioned by layer, and return per-feature statistics."""
    output_dir = output_dir or Warehouse.of_session(spark).export_folder("contours")
    outlines = layer(open_raw_tables(spark, data_dir)["contours"]).select(
        "code", "couche", "nom", "contour"
    )
    write_features(outlines, "contour", output_dir, folder_by="couche")
    features = read_features(spark, output_dir, "code string, couche string", "contour")
    geom_fns = {
        "vertices": geometry.vertices,
        "nb_polygones": geometry.polygon_count,
        "nb_trous": geometry.hole_count,
    }
    return features.withColumns(
        {name: fn("contour") for name, fn in geom_fns.items()}
    ).selectExpr(
        "code",
        "couche",
        "size(vertices) AS nb_sommets",
        "nb_polygones",
        "nb_trous",
        "array_min(vertices.x) AS longitude_min",
        "array_max(vertices.x) AS longitude_max",
        "array_min(vertices.y) AS latitude_min",
        "array_max(vertices.y) AS latitude_max",
    )
