"""Tables maintained by streaming queries. Each function starts a stream and returns the running query."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hexastat.census.dwellings import COMMUNE
from hexastat.census.tables import count_dwellings_by_occupancy
from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.parsing import iso_date
from hexastat.places.tourism import PLACE_KEY, get_latest_places
from hexastat.plans.targets import PRODUCTION, resolve_source_name, get_target_warehouse
from hexastat.sales.consolidation import (
    SALE_KEY,
    classify_transfers,
    summarize_transfers,
)
from hexastat.sales.incremental import merge_pending_deliveries, republish
from hexastat.sources.conform import get_loaded_tables, get_append_target
from hexastat.storage.table import Table
from hexastat.storage.warehouse import INTERMEDIATE, Warehouse
from hexastat.streaming.runtime import append_stream, upsert_stream

LATENESS_THRESHOLD_DAYS = 365


def keep_raw_lines(
    lines: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append incoming DVF lines unchanged to a raw table partitioned by vintage (`millesime`)."""
    return append_stream(lines, table, "millesime", interval)


def stream_published_sales(
    lines: DataFrame,
    root: Warehouse,
    communes_df: DataFrame,
    target: str = PRODUCTION,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream incoming lines into an existing build, updating the raw DVF table, sales and neighbour prices.

    Each micro-batch recomputes only the affected transfers and republishes only their vintages.
    All state is held in the tables, so replaying the batch recovers from a failure between layers.
    """
    source_name = resolve_source_name(target, "dvf")
    warehouse = get_target_warehouse(target, root)
    sales_table = warehouse.table("ventes_immobilieres", INTERMEDIATE)

    def update_sales() -> None:
        merge_pending_deliveries(
            sales_table, get_loaded_tables(root)[source_name], communes_df, at_once=True
        )
        republish(sales_table, warehouse.table("ventes_immobilieres_enrichies"))

    return append_stream(
        lines,
        get_append_target(root, source_name),
        "millesime",
        interval,
        then=update_sales,
    )


def keep_sales(
    lines: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per home sale from lines arriving in any order, deleting sales that no longer qualify.

    State holds one fixed-size summary per transfer rather than its individual lines.
    """
    transfers_df = classify_transfers(summarize_transfers(lines, "nb_lignes"))
    return upsert_stream(
        transfers_df, table, SALE_KEY, deleted="excluded", interval=interval
    )


def keep_monthly_transfers(
    lines: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of lines, distinct transfers and late lines by month, département and transfer type."""
    keys = ["mois", "code_departement", "nature_mutation"]
    parsed_df = lines.withColumn("date_mutation", iso_date("date_mutation")).dropna(
        subset=["id_mutation", "date_mutation"]
    )
    parsed_df = parsed_df.selectExpr("*", "trunc(date_mutation, 'month') AS mois")
    # Streaming does not support distinct aggregations, so deduplicate to one marker row per transfer and group.
    markers_df = (
        parsed_df.select(*keys, "id_mutation")
        .distinct()
        .selectExpr(*keys, "true AS is_marker", "false AS is_late")
    )
    line_flags_df = parsed_df.selectExpr(
        *keys,
        "false",
        f"datediff(date_livraison, date_mutation) > {LATENESS_THRESHOLD_DAYS}",
    )
    agg_exprs = aliased_exprs(
        nb_lignes="count_if(NOT is_marker)",
        nb_mutations="count_if(is_marker)",
        nb_lignes_tardives="count_if(is_late)",
    )
    return upsert_stream(
        markers_df.union(line_flags_df).groupBy(*keys).agg(*agg_exprs),
        table,
        keys,
        interval=interval,
    )


def stream_dwelling_counts(
    dwellings_df: DataFrame,
    communes: DataFrame,
    table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain weighted dwelling counts per commune from a census stream, joining names from the static `communes`."""
    commune_names_df = communes.selectExpr(
        f"code_commune AS {COMMUNE}", "nom_commune", "code_departement"
    )
    counts_df = count_dwellings_by_occupancy(dwellings_df, COMMUNE).join(
        commune_names_df, COMMUNE, "left"
    )
    return upsert_stream(
        counts_df, table, [COMMUNE], interval=interval, small_state=True
    )


def keep_current_places(
    versions_df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest version of each tourist place. Late-arriving older versions never overwrite it."""
    return upsert_stream(
        get_latest_places(versions_df), table, [PLACE_KEY], interval=interval
    )
