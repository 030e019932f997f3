"""Jobs for hazardous sites and tourist places. Each takes a Spark session and the raw data directory."""

from pyspark.sql import DataFrame, SparkSession

from hexastat.census.dwellings import TRACT
from hexastat.census.tables import TOTAL, count_dwellings_by_occupancy
from hexastat.geography.communes import get_current_entities, with_centres
from hexastat.geography.postal import central_communes, infer_postal_departments
from hexastat.places import hazards, tourism
from hexastat.sales.consolidation import SALE_KEY, build_home_sales
from hexastat.sources.raw import open_raw_tables
from hexastat.storage.scratch import materialize
from hexastat.storage.warehouse import publish


def sites_seveso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hazardous industrial sites with typed, renamed columns and a point geometry."""
    table = publish(
        hazards.sites(open_raw_tables(spark, data_dir)["seveso"]), "sites_seveso"
    )
    return table.withColumn("point", table["point"].isNotNull()).withColumnRenamed(
        "point", "a_un_point"
    )


def sales_nearest_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest hazardous site and its distance in metres for each geolocated home sale."""
    raw = open_raw_tables(spark, data_dir)
    sales = materialize(
        build_home_sales(raw["dvf"]).select(*SALE_KEY, "longitude", "latitude")
    )
    return hazards.with_nearest_site(sales, hazards.sites(raw["seveso"])).drop(
        "longitude", "latitude"
    )


def tract_hazard_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the census tracts within a kilometre of a hazardous site, with their dwelling counts."""
    raw = open_raw_tables(spark, data_dir)
    dwellings = count_dwellings_by_occupancy(raw["logement"], TRACT).selectExpr(
        TRACT, f"{TOTAL} AS nb_logements"
    )
    exposed_tracts = hazards.find_exposed_tracts(
        hazards.sites(raw["seveso"]), raw["contours"]
    )
    return exposed_tracts.join(dwellings, TRACT, "left").fillna(0, "nb_logements")


def places_near_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tourist places within 500 metres of each hazardous site."""
    raw = open_raw_tables(spark, data_dir)
    return hazards.count_places_near_sites(
        hazards.sites(raw["seveso"]),
        tourism.parse_place_versions(raw["datatourisme_place"]),
    )


def tourism_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tourist places with their category tags, point, postal code, commune and update date."""
    table = tourism.places_table(open_raw_tables(spark, data_dir)["datatourisme_place"])
    return publish(table, "tourism_places").drop("geopoint")


def tourism_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tourist places per department and category tag."""
    raw = open_raw_tables(spark, data_dir)
    return tourism.count_places_by_tag(
        raw["datatourisme_place"], infer_postal_departments(raw["cog_poste"])
    )


def places_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tourist places, which have only a postal code, to one commune each and compute per-capita counts."""
    raw = open_raw_tables(spark, data_dir)
    current_entities = get_current_entities(raw["cog"])
    commune_lookup = central_communes(
        raw["cog_poste"], with_centres(current_entities, raw["cog_poste"]), raw["cog"]
    )
    return tourism.count_places_by_commune(
        tourism.get_latest_places(raw["datatourisme_place"]),
        commune_lookup,
        current_entities,
    )


def tourism_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tourist places into destinations by transitively linking places within 200 metres of each other."""
    return tourism.cluster_destinations(
        tourism.get_latest_places(
            open_raw_tables(spark, data_dir)["datatourisme_place"]
        )
    )
