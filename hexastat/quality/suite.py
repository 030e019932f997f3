"""Data quality checks for a build: source data assumptions and key constraints on the published tables."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hexastat.census.codebook import THEMES
from hexastat.census.dwellings import COMMUNE, TRACT
from hexastat.census.tables import (
    build_commune_table,
    build_department_table,
    count_dwellings_by_occupancy,
    sum_counts_by_area,
)
from hexastat.concurrency import map_concurrently
from hexastat.functions.expressions import aliased_exprs
from hexastat.geography.areas import departments, build_planning_areas
from hexastat.geography.communes import communes
from hexastat.geography.postal import infer_postal_departments
from hexastat.income.indicators import commune_income
from hexastat.places.hazards import sites
from hexastat.quality import sources
from hexastat.quality.checks import (
    NOT_NULL,
    UNIQUE,
    ColumnRule,
    find_rule_violations,
    find_count_mismatch,
)
from hexastat.sales.consolidation import build_home_sales
from hexastat.sources.raw import RawTables
from hexastat.storage.scratch import materialize
from hexastat.storage.table import Table
from hexastat.storage.warehouse import Warehouse

# Communes and municipal districts in the official geography of 2024.
OFFICIAL_COMMUNE_COUNT = 35_074

# Primary key column of each table under test.
KEY_COLUMNS = {
    "ventes_immobilieres": "id_mutation",
    "infos_communes": "code_commune",
    "infos_postes": "code_postal",
    "infos_departements": "code_departement",
    "infos_scot": "scot_code",
    "revenu_commune": "code_commune_2024",
    "habitat_communes": "code_commune_insee",
    "demographie_iris": "code_iris",
    "activite_departements": "code_departement",
    "sites_seveso": "id_site",
}

# Primary key columns of the tables that are only tested after being written.
STORED_KEY_COLUMNS = {
    "ventes_immobilieres_enrichies": "id_mutation",
    "filosofi_commune_2021": "codgeo",
    "filosofi_iris_2021": "codgeo",
    **{
        f"{theme}_{level}": key
        for theme in THEMES
        for level, key in {
            "communes": COMMUNE,
            "iris": TRACT,
            "departements": "code_departement",
        }.items()
        if f"{theme}_{level}" not in KEY_COLUMNS
    },
}

COLUMN_RULES = (
    *(
        ColumnRule(table, column, rule)
        for table, column in KEY_COLUMNS.items()
        for rule in (UNIQUE, NOT_NULL)
    ),
    ColumnRule("sites_seveso", "longitude", NOT_NULL),
    ColumnRule("sites_seveso", "latitude", NOT_NULL),
)

ALL_COLUMN_RULES = (
    *COLUMN_RULES,
    *(
        ColumnRule(table, column, rule)
        for table, column in STORED_KEY_COLUMNS.items()
        for rule in (UNIQUE, NOT_NULL)
    ),
    ColumnRule("sites_seveso", "point", NOT_NULL),
)

REPORT_SCHEMA = "qualite"

_log = logging.getLogger(__name__)


class Check(NamedTuple):
    """A query that returns the violations of one or more named tests.

    `test_of_row` and `violations_of_row` are SQL expressions for each row's test name and violation count.
    If the query fails, the sub-checks in `parts` run instead, so only the affected tests have no result.
    """

    tests: Sequence[str]
    violations: Callable[[], DataFrame]
    test_of_row: str
    violations_of_row: str = "1"
    parts: Sequence["Check"] = ()


class Report(NamedTuple):
    """The persisted test results and whether all tests passed."""

    rows: DataFrame
    passed: bool


def get_tables_under_test(raw: RawTables) -> RawTables:
    """Return the tables to validate before a build, with all rows but no boundary geometries or label columns.

    Tables are built lazily, so a missing source only fails the tests that depend on it.
    """
    builders = {
        "ventes_immobilieres": lambda: build_home_sales(raw["dvf"]),
        "infos_communes": lambda: materialize(communes(raw["cog"])),
        "infos_postes": lambda: infer_postal_departments(raw["cog_poste"]),
        "infos_departements": lambda: departments(tables["infos_communes"]),
        "infos_scot": lambda: build_planning_areas(
            raw["communes_to_scot"], tables["infos_communes"]
        ),
        "revenu_commune": lambda: commune_income(
            raw["filosofi"], tables["infos_communes"]
        ),
        "logement_comptes": lambda: materialize(
            count_dwellings_by_occupancy(raw["logement"], COMMUNE, TRACT)
        ),
        "habitat_communes": lambda: sum_counts_by_area(
            tables["logement_comptes"], COMMUNE, []
        ),
        "demographie_iris": lambda: sum_counts_by_area(
            tables["logement_comptes"], TRACT, []
        ),
        "activite_departements": lambda: build_department_table(
            build_commune_table(tables["habitat_communes"], tables["infos_communes"]),
            [],
            tables["infos_departements"],
        ),
        "sites_seveso": lambda: sites(raw["seveso"]),
    }
    tables = RawTables(lambda name: builders[name]())
    return tables


def find_commune_count_mismatch(
    communes_df: DataFrame, expected: int = OFFICIAL_COMMUNE_COUNT
) -> DataFrame:
    """Return one row if the number of published communes differs from the official count."""
    return find_count_mismatch(communes_df, "code_commune", expected, "commune_count")


def build_column_check(tables: RawTables, rules: Sequence[ColumnRule]) -> Check:
    """Build a single check for all rules, with fallback sub-checks per table and then per column."""
    has_multiple_tables = len({rule.table for rule in rules}) > 1
    rule_groups = defaultdict(list)
    for rule in rules:
        rule_groups[rule.table if has_multiple_tables else rule.column].append(rule)
    return Check(
        tests=[f"{rule}:{table}.{column}" for table, column, rule in rules],
        violations=lambda: find_rule_violations(tables, rules),
        test_of_row="concat(regle, ':', modele, '.', colonne)",
        violations_of_row=f"if(regle = '{NOT_NULL}', nb_lignes, 1)",
        parts=(
            [build_column_check(tables, group) for group in rule_groups.values()]
            if len(rule_groups) > 1
            else ()
        ),
    )


def build_all_checks(
    raw: RawTables, tables: RawTables, commune_count: int = OFFICIAL_COMMUNE_COUNT
) -> list[Check]:
    """Build all checks for the raw tables and the published `tables`."""
    queries_by_test = {
        "check_one_price_per_sale": lambda: sources.find_transfer_price_conflicts(
            raw["dvf"]
        ),
        "check_one_point_per_commune": lambda: sources.find_commune_centre_conflicts(
            raw["cog_poste"]
        ),
        "check_commune_count": lambda: find_commune_count_mismatch(
            tables["infos_communes"], commune_count
        ),
        "check_health_totals": lambda: sources.find_health_total_mismatches(
            raw["professionels_sante"]
        ),
    }
    unique_codes_check = Check(
        tests=[
            f"unique:cog.{entity_type}" for entity_type in sources.UNIQUE_CODE_TYPES
        ],
        violations=lambda: sources.find_duplicate_codes(raw["cog"]),
        test_of_row="concat('unique:cog.', type_entite)",
    )
    standalone_checks = (
        Check([name], query, f"'{name}'") for name, query in queries_by_test.items()
    )
    return [
        build_column_check(tables, COLUMN_RULES),
        unique_codes_check,
        *standalone_checks,
    ]


def run_checks(checks: Sequence[Check], warehouse: Warehouse) -> Report:
    """Run all checks and write the report to `qualite/rapport_tests`.

    A test that cannot run is reported as failed with a null count. The remaining tests still run.
    """
    counts = _count_violations(warehouse.spark, checks)
    passed = [count == 0 for count in counts.values()]
    columns = {
        "nom_test": list(counts),
        "nb_violations": pa.array(counts.values(), pa.int64()),
        "reussi": passed,
    }
    return Report(
        _write_report(columns, warehouse.table("rapport_tests", REPORT_SCHEMA)),
        all(passed),
    )


def run_column_rules(
    tables: RawTables,
    warehouse: Warehouse,
    rules: Sequence[ColumnRule] = ALL_COLUMN_RULES,
) -> Report:
    """Validate the stored tables against `rules` and write the report to `qualite/rapport_colonnes`.

    The `statut` of a rule is `pass`, `fail`, or `error` if its table or column is missing or cannot be read.
    """
    check = build_column_check(tables, rules)
    counts_by_test = _count_violations(warehouse.spark, [check])
    counts = [counts_by_test[test] for test in check.tests]
    statuses = [
        "error" if count is None else "fail" if count else "pass" for count in counts
    ]
    columns = dict(zip(("modele", "colonne", "regle"), zip(*rules)))
    columns |= {"nb_violations": pa.array(counts, pa.int64()), "statut": statuses}
    return Report(
        _write_report(columns, warehouse.table("rapport_colonnes", REPORT_SCHEMA)),
        set(statuses) == {"pass"},
    )


def _count_violations(
    spark: SparkSession, checks: Sequence[Check]
) -> dict[str, int | None]:
    def run_check(check: Check) -> dict[str, int | None]:
        try:
            grouped = check.violations().groupBy(*aliased_exprs(test=check.test_of_row))
            counts = dict(
                grouped.agg(
                    *aliased_exprs(violations=f"sum({check.violations_of_row})")
                ).take(len(check.tests))
            )
        except (PySparkException, Py4JJavaError, FileNotFoundError, KeyError) as error:
            if check.parts:
                return _count_violations(spark, check.parts)
            _log.error(
                "Could not run %s: %s",
                ", ".join(check.tests),
                str(error).partition("\n")[0],
            )
            return dict.fromkeys(check.tests)
        return {test: counts.get(test, 0) for test in check.tests}

    return {
        test: total
        for result in map_concurrently(spark, run_check, checks)
        for test, total in result.items()
    }


def _write_report(columns: dict[str, Sequence], table: Table) -> DataFrame:
    return table.write(
        table.spark.createDataFrame(pa.table(columns)).coalesce(1)
    ).read()
