"""Discover a warehouse's tables and views from its location so they can be queried by name.

Views are not materialized. The warehouse stores only their definitions, and each view is rebuilt against the
current raw tables when a session opens the warehouse.
"""

import json
import logging
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hexastat.census.codebook import THEMES, Codebook
from hexastat.census.dwellings import label_dwellings
from hexastat.concurrency import map_concurrently
from hexastat.functions.expressions import quoted
from hexastat.geography.postal import build_postal_bridge
from hexastat.plans.targets import (
    PRODUCTION,
    get_project_tables,
    get_target_sources,
    get_target_warehouse,
)
from hexastat.sources.conform import read_conformed_table
from hexastat.sources.raw import RawTables
from hexastat.storage.files import Location
from hexastat.storage.warehouse import INTERMEDIATE, PUBLISHED, RAW, Warehouse

# Maps each view name to its raw source table.
VIEWS = {
    "postes_communes": "cog_poste",
    **{f"{theme}_renomee": "logement" for theme in THEMES},
}

_log = logging.getLogger(__name__)


def define_views(
    root: Warehouse,
    names: Iterable[str] = VIEWS,
    target: str = PRODUCTION,
    data_dir: str | None = None,
) -> None:
    """Persist a target's view definitions, sourced from `data_dir` if given, otherwise the warehouse's raw tables."""
    warehouse = get_target_warehouse(target, root)
    version, existing_views = _read_view_definitions(warehouse)
    merged_views = existing_views | dict.fromkeys(
        names, data_dir and Location(root.spark, data_dir).qualified()
    )
    if unknown := merged_views.keys() - VIEWS.keys():
        raise ValueError(f"No such views: {sorted(unknown)}")
    if merged_views != existing_views:
        Location(root.spark, f"{warehouse.root}/_views/{version + 1:010}.json").create(
            json.dumps(merged_views)
        )


def build_view(
    name: str, raw: RawTables, get_codebook: Callable[[], Codebook]
) -> DataFrame:
    """Build the DataFrame for one of the `VIEWS`."""
    if name == "postes_communes":
        return build_postal_bridge(raw["cog_poste"])
    return label_dwellings(
        raw["logement"], get_codebook().variables(name.removesuffix("_renomee"))
    )


def get_stored_tables(root: Warehouse, target: str = PRODUCTION) -> RawTables:
    """Return a lazy lookup of published, intermediate and loaded tables. Missing tables raise only on access."""

    def open_table(name: str) -> DataFrame:
        for schema in (PUBLISHED, INTERMEDIATE):
            if (
                table := get_target_warehouse(target, root).table(name, schema)
            ).exists():
                return table.read()
        return read_conformed_table(root, name)

    return RawTables(open_table)


def register_warehouse_tables(
    spark: SparkSession, location: str, target: str = PRODUCTION
) -> dict[str, str]:
    """Register a target's tables and views as temp views, and return a mapping of name to `table` or `view`.

    On a name collision, published tables take precedence, followed by intermediate tables. Views with missing
    sources are skipped so that the rest can still be queried.
    """
    root = Warehouse(spark, location)
    target_warehouse = get_target_warehouse(target, root)
    layers = RAW, INTERMEDIATE, PUBLISHED
    tables = {
        name: warehouse.table(name, schema)
        for warehouse in (root, target_warehouse)
        for schema in (*sorted(set(warehouse.schemas()) - set(layers)), *layers)
        for name in warehouse.table_names(schema)
    }
    map_concurrently(
        spark,
        lambda name: tables[name].read().createOrReplaceTempView(quoted(name)),
        tables,
    )

    @cache
    def get_view_sources(
        data_dir: str | None,
    ) -> tuple[RawTables, Callable[[], Codebook]]:
        raw = get_target_sources(target, get_project_tables(root, data_dir))
        return raw, cache(lambda: Codebook.read(raw["logement_valeurs"]))

    relation_types = dict.fromkeys(tables, "table")
    for name, data_dir in _read_view_definitions(target_warehouse)[1].items():
        try:
            build_view(name, *get_view_sources(data_dir)).createOrReplaceTempView(name)
            relation_types[name] = "view"
        except (FileNotFoundError, AnalysisException) as error:
            _log.warning("The view %s cannot be read: %s", name, error)
    return relation_types


def query_warehouse(
    spark: SparkSession, location: str, query: str, target: str = PRODUCTION
) -> DataFrame:
    """Register the warehouse's tables and views, then run a Spark SQL query against them."""
    register_warehouse_tables(spark, location, target)
    return spark.sql(query)


def _read_view_definitions(warehouse: Warehouse) -> tuple[int, dict[str, str | None]]:
    """Return the number of definition versions and the latest mapping of view name to raw data directory, if any."""
    views_dir = f"{warehouse.root}/_views"
    filenames = [
        name
        for name in Location(warehouse.spark, views_dir).names()
        if name.endswith(".json")
    ]
    if not filenames:
        return 0, {}
    return len(filenames), json.loads(
        Location(warehouse.spark, f"{views_dir}/{filenames[-1]}").read_bytes()
    )
