"""Spark jobs for health and hiring data. Each takes a session and the raw data directory and returns a DataFrame.

The published tables have data-dependent columns, so their results are unpivoted to long format.
"""

from pyspark.sql import DataFrame, SparkSession

from hexastat.geography.areas import mapped_departments
from hexastat.geography.communes import communes, with_outlines
from hexastat.operators.reshape import unpivot_measures
from hexastat.sources.raw import RawTables, open_raw_tables
from hexastat.storage.warehouse import publish
from hexastat.workforce import health, hiring

_DEPARTMENT_COLUMNS = (
    "nom_departement",
    "code_region",
    "nom_region",
    "population_departement",
)


def _load_departments(raw: RawTables) -> DataFrame:
    return mapped_departments(with_outlines(communes(raw["cog"]), raw["contours"]))


def professionels_sante_departement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish health headcounts per département and year, with one column per profession."""
    raw = open_raw_tables(spark, data_dir)
    wide_df = publish(
        health.headcount_table(raw["professionels_sante"], _load_departments(raw)),
        "professionels_sante_departement",
    )
    long_df = unpivot_measures(wide_df, "profession_sante", ["effectif"])
    return long_df.select(
        "departement", "annee", "profession_sante", "effectif", *_DEPARTMENT_COLUMNS
    )


def besoin_main_oeuvre_departement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish planned, seasonal and hard-to-fill hires per département, with three columns per job family."""
    raw = open_raw_tables(spark, data_dir)
    wide_df = publish(
        hiring.needs_table(raw["bmo"], _load_departments(raw)),
        "besoin_main_oeuvre_departement",
    )
    measures = list(hiring.COLUMN_PREFIXES)
    return unpivot_measures(wide_df, "famille", measures).select(
        "code_departement", "famille", *measures, *_DEPARTMENT_COLUMNS
    )


def health_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health professionals per 100,000 inhabitants, without double counting subtotals or city districts."""
    raw = open_raw_tables(spark, data_dir)
    return health.compute_density(raw["professionels_sante"], raw["cog"])


def hiring_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jobs by hard-to-fill hires for each département."""
    return hiring.rank_hard_to_fill_jobs(open_raw_tables(spark, data_dir)["bmo"])
