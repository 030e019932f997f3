"""Tests for builds and data quality checks, including resuming after a failure and failing fast."""

import pytest

from hexastat.plans.build import build
from hexastat.plans.catalog import (
    define_views,
    register_warehouse_tables,
    query_warehouse,
    get_stored_tables,
)
from hexastat.plans.models import RAW_COLUMNS, get_all_models
from hexastat.plans.targets import PRODUCTION, get_target_warehouse
from hexastat.quality import suite
from hexastat.quality.checks import NOT_NULL, UNIQUE, ColumnRule, diff_by_key
from hexastat.quality.sql import TEST_REPORT
from hexastat.quality.suite import Check, run_checks, run_column_rules
from hexastat.sources.raw import RawTables
from hexastat.storage.warehouse import RAW
from tests.support import create_df, collect_sorted_rows, create_string_df

SMALL_MODELS = ("infos_postes", "sites_seveso")


def with_transformed_table(raw, table_name, transform):
    return RawTables(
        lambda name: transform(raw[name]) if name == table_name else raw[name]
    )


def test_models_are_topologically_sorted():
    available_tables = set(RAW_COLUMNS)
    for model in get_all_models(lambda: None):
        assert available_tables.issuperset(model.inputs)
        available_tables.add(model.name)


def test_build_resumes_after_failure_and_rebuilds_after_success(raw, warehouse):
    def get_table_versions():
        versions = (
            get_target_warehouse(PRODUCTION, warehouse).table(name).version()
            for name in SMALL_MODELS
        )
        return [version and version.number for version in versions]

    failing_raw = with_transformed_table(
        raw, "seveso", lambda df: df.filter("assert_true(city = '', 'stopped') IS NULL")
    )
    with pytest.raises(Exception, match="stopped"):
        build(failing_raw, warehouse, only=SMALL_MODELS)
    assert get_table_versions() == [1, None]
    build(raw, warehouse, only=SMALL_MODELS)
    assert get_table_versions() == [1, 1]
    build(raw, warehouse, only=SMALL_MODELS)
    assert get_table_versions() == [2, 2]


def test_missing_column_fails_before_anything_is_built(raw, warehouse):
    with pytest.raises(ValueError, match="seveso.city"):
        build(
            with_transformed_table(raw, "seveso", lambda df: df.drop("city")),
            warehouse,
            only=SMALL_MODELS,
        )
    assert get_target_warehouse(PRODUCTION, warehouse).table_names() == []


def test_check_error_does_not_affect_other_checks(spark, warehouse):
    passing_check = Check(["passes"], lambda: spark.range(0), "'passes'")
    failing_checks = [
        Check(["fails"], lambda: spark.range(3), "'fails'"),
        Check(["breaks"], lambda: spark.range(1).select("x"), "'breaks'"),
    ]
    assert run_checks([passing_check], warehouse).passed
    report = run_checks([passing_check, *failing_checks], warehouse)
    assert not report.passed and collect_sorted_rows(report.rows) == [
        ("breaks", None, False),
        ("fails", 3, False),
        ("passes", 0, True),
    ]


def test_missing_source_fails_only_dependent_checks(raw, duck, warehouse):
    incomplete_raw = with_transformed_table(
        raw, "seveso", lambda _: warehouse.table("seveso", RAW).read()
    )
    report = run_checks(
        suite.build_all_checks(
            incomplete_raw, suite.get_tables_under_test(incomplete_raw)
        ),
        warehouse,
    )
    expected = {
        row["nom_test"]: row["nb_violations"] for row in duck(TEST_REPORT).to_pylist()
    }
    expected |= {name: None for name in expected if "sites_seveso" in name}
    assert (
        dict(collect_sorted_rows(report.rows, "nom_test", "nb_violations")) == expected
    )


def test_column_rules_report_violations_and_missing_inputs(spark, warehouse):
    prod_warehouse = get_target_warehouse(PRODUCTION, warehouse)
    prod_warehouse.table("keyed").write(
        create_string_df(
            spark, "key", [("a",), ("a",), ("a",), ("A",), (None,), (None,)]
        )
    )
    warehouse.table("filosofi_iris_2021", RAW).write(
        create_string_df(spark, "IRIS", [("010010101",)])
    )
    expected = [
        ("absent", "key", UNIQUE, None, "error"),
        ("filosofi_iris_2021", "codgeo", UNIQUE, 0, "pass"),
        ("keyed", "absent", NOT_NULL, None, "error"),
        ("keyed", "key", NOT_NULL, 2, "fail"),
        ("keyed", "key", UNIQUE, 1, "fail"),
    ]
    rules = [ColumnRule(*row[:3]) for row in expected]
    report = run_column_rules(get_stored_tables(warehouse), prod_warehouse, rules)
    assert collect_sorted_rows(report.rows) == expected and not report.passed
    assert run_column_rules(
        get_stored_tables(warehouse), prod_warehouse, rules[1:2]
    ).passed
    assert (
        len(set(suite.ALL_COLUMN_RULES)) == 47
        and prod_warehouse.table("keyed").version().number == 1
    )


def test_views_reflect_source_updates_in_new_sessions(spark, warehouse):
    def write_source(*rows):
        warehouse.table("cog_poste", RAW).write(
            create_string_df(spark, "code_postal code_commune_insee", rows)
        )

    write_source(("1400", "01004"))
    define_views(warehouse)
    write_source(("2100", "02691"), ("02100", "02691"))
    bridge_df = query_warehouse(
        spark.newSession(), warehouse.root, "SELECT * FROM postes_communes"
    )
    assert collect_sorted_rows(bridge_df) == [("02100", "02691")]
    assert register_warehouse_tables(spark.newSession(), warehouse.root) == {
        "cog_poste": "table",
        "postes_communes": "view",
    }


def test_build_from_directory_defines_views_over_source_files(spark, raw, warehouse):
    build(raw, warehouse, only=["infos_postes"])
    assert register_warehouse_tables(spark.newSession(), warehouse.root) == {
        "infos_postes": "table",
        "postes_communes": "view",
    }


def test_diff_by_key_handles_missing_rows_and_nulls(spark):
    expected = create_df(
        spark,
        "key int, v double",
        [(1, 1.0), (2, None), (3, None), (4, 1.0), (5, None), (7, 1.0)],
    )
    actual = create_df(
        spark,
        "key int, v double",
        [(1, 1.0000001), (2, None), (3, 1.0), (4, 1.1), (6, None), (7, None)],
    )
    diffs = dict(
        collect_sorted_rows(diff_by_key(expected, actual, ["key"], "v"), "key", "ecart")
    )
    assert diffs == {3: "changed", 4: "changed", 5: "missing", 6: "new", 7: "changed"}
