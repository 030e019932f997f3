"""Data quality jobs. Each takes a SparkSession and the raw data directory, and returns the check results."""

from pyspark.sql import DataFrame, SparkSession

from hexastat.geography.communes import get_current_entities
from hexastat.quality import sources, suite
from hexastat.quality.checks import find_rule_violations, diff_by_key
from hexastat.sales.consolidation import SALE_KEY, build_home_sales
from hexastat.sales.spatial import find_sales_outside_commune
from hexastat.sources.raw import open_raw_tables
from hexastat.storage.scratch import materialize
from hexastat.storage.warehouse import Warehouse


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full suite on the sources and the tables derived from them, and store the report."""
    raw = open_raw_tables(spark, data_dir)
    return suite.run_checks(
        suite.build_all_checks(raw, suite.get_tables_under_test(raw)),
        Warehouse.of_session(spark),
    ).rows


def check_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the violations of the unique and not-null rules declared for the published tables."""
    return find_rule_violations(
        suite.get_tables_under_test(open_raw_tables(spark, data_dir)),
        suite.COLUMN_RULES,
    )


def check_unique_source_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes in the official lists of regions, departments, arrondissements and communes."""
    return sources.find_duplicate_codes(open_raw_tables(spark, data_dir)["cog"])


def check_one_price_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find property transfers whose rows have conflicting prices."""
    return sources.find_transfer_price_conflicts(
        open_raw_tables(spark, data_dir)["dvf"]
    )


def check_one_point_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communes with more than one centre point in the postal file."""
    return sources.find_commune_centre_conflicts(
        open_raw_tables(spark, data_dir)["cog_poste"]
    )


def check_commune_count(
    spark: SparkSession, data_dir: str, expected: int = suite.OFFICIAL_COMMUNE_COUNT
) -> DataFrame:
    """Compare the number of published communes with the official figure."""
    return suite.find_commune_count_mismatch(
        get_current_entities(open_raw_tables(spark, data_dir)["cog"]), expected
    )


def check_health_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the regional totals in the health file with the sum of its department rows."""
    return sources.find_health_total_mismatches(
        open_raw_tables(spark, data_dir)["professionels_sante"]
    )


def check_orphan_commune_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commune codes in each source that are missing from the current geography, with their row counts."""
    return sources.find_orphan_commune_codes(open_raw_tables(spark, data_dir))


def check_census_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find census answers missing from the codebook, and the weight excluded from the crosstabs as a result."""
    raw = open_raw_tables(spark, data_dir)
    return sources.find_unknown_answers(raw["logement"], raw["logement_valeurs"])


def check_sale_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales located outside their recorded commune, and report the commune that contains each one."""
    raw = open_raw_tables(spark, data_dir)
    return find_sales_outside_commune(build_home_sales(raw["dvf"]), raw["contours"])


def check_sales_against_baseline(
    spark: SparkSession, data_dir: str, since: str = "2024-01-01"
) -> DataFrame:
    """List sales removed, added or repriced by data delivered on or after `since`."""
    dvf = open_raw_tables(spark, data_dir)["dvf"]
    is_baseline = f"date_livraison < DATE '{since}'"
    # Only transfers with a row outside the baseline can differ.
    affected_keys = materialize(
        dvf.filter(f"({is_baseline}) IS NOT TRUE").select(*SALE_KEY).distinct()
    )
    affected = dvf.join(affected_keys, list(SALE_KEY), "left_semi")
    return diff_by_key(
        build_home_sales(affected.filter(is_baseline)),
        build_home_sales(affected),
        SALE_KEY,
        "prix_m2",
    )
