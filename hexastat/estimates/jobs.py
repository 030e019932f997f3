"""Modelling jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from hexastat.census.codebook import Codebook
from hexastat.census.dwellings import COMMUNE
from hexastat.census.tables import count_dwellings_by_label
from hexastat.estimates import home_values, poverty, rooms, typology
from hexastat.geography.communes import get_current_entities
from hexastat.income.indicators import commune_income
from hexastat.sales.consolidation import SALE_KEY, build_home_sales
from hexastat.sources.raw import RawTables, open_raw_tables
from hexastat.storage.scratch import materialize
from hexastat.storage.warehouse import publish

MODEL_SCHEMA = "modeles"


def sale_price_model(
    spark: SparkSession, data_dir: str, last_training_year: int = 2022
) -> DataFrame:
    """Train on sales through `last_training_year`, publish `modeles/prix_logements`, and score later sales."""
    raw = open_raw_tables(spark, data_dir)
    current_communes = get_current_entities(raw["cog"])
    sales = materialize(
        home_values.prepare_sales(
            build_home_sales(raw["dvf"]),
            current_communes,
            commune_income(raw["filosofi"], current_communes),
        )
    )
    training_filter = f"year(millesime) <= {last_training_year}"
    model = publish(
        home_values.fit(sales.filter(training_filter)), "prix_logements", MODEL_SCHEMA
    )
    scored = home_values.score(sales.filter(f"NOT {training_filter}"), model)
    return scored.select(
        *SALE_KEY, "valeur_fonciere", "valeur_reference", "valeur_estimee"
    )


def sales_rooms_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct implausible room counts using a regression on floor area fitted to plausible sales."""
    sales = build_home_sales(open_raw_tables(spark, data_dir)["dvf"]).select(
        *SALE_KEY, "type_local", "total_surface", "total_pieces"
    )
    return rooms.with_corrected_rooms(materialize(sales))


def _load_housing_shares(raw: RawTables) -> DataFrame:
    variables = Codebook.read(raw["logement_valeurs"]).variables_with(
        typology.SHARE_LABELS.values()
    )
    return typology.compute_housing_shares(
        count_dwellings_by_label(raw["logement"], variables, [COMMUNE])
    )


def commune_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into six housing profiles based on their census shares."""
    return typology.assign_clusters(
        _load_housing_shares(open_raw_tables(spark, data_dir))
    )


def poverty_rate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a poverty rate for every commune, training on those with a published rate."""
    raw = open_raw_tables(spark, data_dir)
    return poverty.estimate_poverty_rates(
        commune_income(raw["filosofi"], get_current_entities(raw["cog"])),
        _load_housing_shares(raw),
    )
