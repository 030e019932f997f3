"""Build jobs. Each takes a SparkSession and the raw data directory, and returns a summary of the tables written."""

from pyspark.sql import DataFrame, SparkSession

from hexastat.census.codebook import THEMES, Codebook
from hexastat.census.tables import STOCK_COUNTS, TOTAL
from hexastat.concurrency import map_concurrently
from hexastat.functions.expressions import aliased_exprs, quoted
from hexastat.operators.joins import union_by_name
from hexastat.plans.build import build
from hexastat.plans.models import CENSUS_LEVELS
from hexastat.plans.targets import DEV, TARGETS, with_extracts
from hexastat.quality.profiles import count_profiles, row_counts
from hexastat.sources.raw import open_raw_tables
from hexastat.storage.warehouse import Warehouse

# One representative table of each kind that differs between targets, mapped to the column summed for comparison.
_TARGET_TOTALS = {
    "ventes_immobilieres": "total_surface",
    "habitat_communes": TOTAL,
    "demographie_iris": TOTAL,
    "activite_departements": TOTAL,
}


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all production tables, and return row counts for the 25 user-facing ones."""
    tables = build(open_raw_tables(spark, data_dir), Warehouse.of_session(spark))
    return row_counts(
        {name: table for name, table in tables.items() if name != "logement_comptes"}
    )


def census_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve census tables (four themes at three levels) and profile their count columns."""
    raw = open_raw_tables(spark, data_dir)
    theme_by_table = {
        f"{theme}_{level}": theme for theme in THEMES for level in CENSUS_LEVELS
    }
    tables = build(raw, Warehouse.of_session(spark), only=theme_by_table)
    codebook = Codebook.read(raw["logement_valeurs"])
    counts = {
        name: tables[name].selectExpr(
            *STOCK_COUNTS, *map(quoted, codebook.labels(theme))
        )
        for name, theme in theme_by_table.items()
    }
    return count_profiles(counts)


def build_sample_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales and census tables from both the regional extracts and the full data, and compare their sizes."""
    raw = open_raw_tables(spark, data_dir)
    warehouse = Warehouse.of_session(spark)

    def build_and_summarize(target: str) -> DataFrame:
        tables = build(
            with_extracts(raw, warehouse) if target == DEV else raw,
            warehouse,
            target,
            _TARGET_TOTALS,
        )
        return union_by_name(
            tables[name].agg(
                *aliased_exprs(
                    cible=f"'{target}'",
                    nom_table=f"'{name}'",
                    nb_lignes="count(*)",
                    total=f"coalesce(sum({column}), 0D)",
                )
            )
            for name, column in _TARGET_TOTALS.items()
        )

    return union_by_name(map_concurrently(spark, build_and_summarize, TARGETS))
