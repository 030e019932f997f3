"""Income jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from hexastat.census.dwellings import TRACT
from hexastat.census.tables import TOTAL, count_dwellings_by_occupancy
from hexastat.geography.communes import (
    HIERARCHY,
    communes,
    mapped_communes,
    resolve_successors,
)
from hexastat.geography.tracts import mapped_tracts
from hexastat.income.indicators import (
    COMMUNE_INDICATORS,
    TRACT_INDICATORS,
    commune_income,
    long_form,
    tract_income,
)
from hexastat.income.redrawn_tracts import remap_to_current_tracts
from hexastat.sources.raw import open_raw_tables
from hexastat.storage.warehouse import publish


def revenu_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish income indicators per commune, with descriptive column names and geographic attributes."""
    raw = open_raw_tables(spark, data_dir)
    income_df = commune_income(
        raw["filosofi"], mapped_communes(raw["cog"], raw["cog_poste"], raw["contours"])
    )
    return publish(income_df, "revenu_commune").select(
        "code_commune_2024", *COMMUNE_INDICATORS.values(), *HIERARCHY, "population"
    )


def revenu_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income indicators per census tract, with descriptive column names and geographic attributes."""
    raw = open_raw_tables(spark, data_dir)
    return tract_income(
        raw["filosofi"], mapped_tracts(raw["contours"], communes(raw["cog"]))
    ).select(
        "code_iris_2022_filosofi",
        *TRACT_INDICATORS.values(),
        "nom_iris",
        "type_iris",
        "code_commune_2024",
        *HIERARCHY
    )


def revenu_iris_on_current_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap income indicators to the current tract boundaries so that redrawn tracts still have values."""
    raw = open_raw_tables(spark, data_dir)
    tracts_df = raw["contours"].filter("couche = 'iris'").select("code")
    dwellings_df = count_dwellings_by_occupancy(raw["logement"], TRACT).select(
        TRACT, TOTAL
    )
    return remap_to_current_tracts(
        raw["filosofi"],
        tracts_df,
        raw["iris_passage"],
        resolve_successors(raw["cog"]),
        dwellings_df,
    )


def income_indicators_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot commune and tract income data into one long table, preserving the reason for each missing value."""
    return long_form(open_raw_tables(spark, data_dir)["filosofi"])
