"""Sales jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from hexastat.functions.expressions import aliased_exprs
from hexastat.geography.communes import communes, get_current_entities, with_centres
from hexastat.operators.grid import CELL_COLUMN, cluster_by_z_order
from hexastat.sales import (
    geocoding,
    market,
    neighbourhood,
    quarantine,
    resales,
    spatial,
)
from hexastat.sales.consolidation import SALE_KEY, build_home_sales, sales_table
from hexastat.sources.raw import open_raw_tables
from hexastat.storage.scratch import materialize
from hexastat.storage.warehouse import INTERMEDIATE, Warehouse, publish


def _load_home_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_home_sales(open_raw_tables(spark, data_dir)["dvf"])


def ventes_immobilieres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per home sale with its main home, price per square metre and location, partitioned by vintage."""
    raw = open_raw_tables(spark, data_dir)
    sales = sales_table(raw["dvf"], communes(raw["cog"]))
    return publish(
        sales, "ventes_immobilieres", INTERMEDIATE, partition_by="millesime"
    ).drop("geopoint")


def ventes_immobilieres_enrichies(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Publish each sale with the mean price per square metre of its `k` nearest neighbours in the same vintage."""
    raw = open_raw_tables(spark, data_dir)
    sales = materialize(sales_table(raw["dvf"], communes(raw["cog"])))
    enriched = neighbourhood.with_neighbour_price(sales, k)
    return publish(
        enriched, "ventes_immobilieres_enrichies", partition_by="millesime"
    ).select(
        *SALE_KEY,
        "type_local",
        "code_commune",
        "longitude",
        "latitude",
        "prix_m2",
        "nb_voisins",
        f"prix_m2_knn_{k}",
    )


def sales_outlier_filter(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Publish `ventes_immobilieres_filtrees` without undersized, unpriced or overpriced sales; return all verdicts."""
    classified = materialize(
        neighbourhood.with_verdict(materialize(_load_home_sales(spark, data_dir)), k)
    )
    publish(
        classified.filter("verdict = 'kept'").drop("verdict"),
        "ventes_immobilieres_filtrees",
    )
    return classified.select(*SALE_KEY, "prix_m2", f"prix_m2_knn_{k}", "verdict")


def sales_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sale's five nearest comparables from the previous year, for use in valuations."""
    sales = _load_home_sales(spark, data_dir).select(
        *SALE_KEY, "type_local", "longitude", "latitude", "prix_m2"
    )
    return neighbourhood.comparables(materialize(sales))


def approx_neighbour_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a local price for each sale from its twenty approximate nearest neighbours."""
    sales = _load_home_sales(spark, data_dir).select(
        *SALE_KEY, "longitude", "latitude", "prix_m2"
    )
    return neighbourhood.nearby_prices(materialize(sales))


def sales_spatial_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales Z-ordered by location, then query a bounding box around each department's seat."""
    raw = open_raw_tables(spark, data_dir)
    sales = cluster_by_z_order(
        sales_table(raw["dvf"], communes(raw["cog"])),
        "longitude",
        "latitude",
        "id_mutation",
    )
    stored_sales = publish(
        sales,
        "ventes_immobilieres_par_position",
        INTERMEDIATE,
        partition_by=CELL_COLUMN,
    )
    bounding_boxes = spatial.build_boxes_around_seats(
        raw["cog"], with_centres(get_current_entities(raw["cog"]), raw["cog_poste"])
    )
    return spatial.aggregate_sales_by_box(
        stored_sales, materialize(bounding_boxes), "code_departement"
    )


def sales_geocode_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's coordinates and their source, imputing missing ones from the parcel, street or commune."""
    raw = open_raw_tables(spark, data_dir)
    return geocoding.geocode_sales(
        raw["dvf"], with_centres(get_current_entities(raw["cog"]), raw["cog_poste"])
    )


def commune_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles per commune, vintage and property type."""
    return market.compute_price_quartiles(
        _load_home_sales(spark, data_dir), ["code_commune", "millesime", "type_local"]
    )


def sales_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume and median price on square grids at three resolutions."""
    return market.build_price_grid(_load_home_sales(spark, data_dir))


def departement_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales volume and the rolling 12-month price per square metre for each department."""
    raw = open_raw_tables(spark, data_dir)
    hierarchy = get_current_entities(raw["cog"]).select(
        "code_commune", "code_departement"
    )
    return market.compute_monthly_trend(
        build_home_sales(raw["dvf"], "date_vente").join(hierarchy, "code_commune"),
        "code_departement",
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price deciles and medians per vintage at department, region and national level."""
    raw = open_raw_tables(spark, data_dir)
    return market.estimate_price_deciles(
        build_home_sales(raw["dvf"]), get_current_entities(raw["cog"])
    )


def approx_parcels_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parcels transferred in each department, per vintage and cumulatively."""
    return market.estimate_distinct_parcels(open_raw_tables(spark, data_dir)["dvf"])


def commune_price_fill(
    spark: SparkSession, data_dir: str, vintage: int = 2024
) -> DataFrame:
    """Impute missing commune prices for a vintage by propagating prices from adjacent communes."""
    raw = open_raw_tables(spark, data_dir)
    return market.impute_commune_prices(
        build_home_sales(raw["dvf"].filter(f"millesime = {vintage}")), raw["contours"]
    )


def house_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each house sale with the previous sale of its parcel, and compute the holding period and price change."""
    return resales.find_resales(open_raw_tables(spark, data_dir)["dvf"])


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a constant-quality yearly house price index per region from resales of the same parcel."""
    raw = open_raw_tables(spark, data_dir)
    return resales.fit_price_index(
        resales.find_resales(raw["dvf"]), get_current_entities(raw["cog"])
    )


def parcel_linked_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transfers that share parcels, to trace a property across splits and resales."""
    return resales.group_linked_transfers(open_raw_tables(spark, data_dir)["dvf"])


def dvf_typed_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed lines to `dvf_types` and invalid ones to `dvf_quarantaine`; return counts by vintage and status."""
    valid_lines, quarantined_lines = quarantine.split_valid_and_quarantined(
        open_raw_tables(spark, data_dir)["dvf"]
    )
    stored_tables = Warehouse.of_session(spark).write_all(
        {"dvf_types": valid_lines, "dvf_quarantaine": quarantined_lines}, INTERMEDIATE
    )
    stored_valid, stored_quarantined = stored_tables.values()
    statuses = stored_quarantined.select("millesime", "statut").union(
        stored_valid.selectExpr("millesime", f"'{quarantine.VALID}'")
    )
    return statuses.groupBy("millesime", "statut").agg(
        *aliased_exprs(nb_lignes="count(*)")
    )
