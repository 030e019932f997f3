"""Tests that check indicators against hand-calculated values on small synthetic datasets."""

from datetime import date
from hexastat.quality.sources import find_health_total_mismatches
from hexastat.sales.market import compute_monthly_trend
from hexastat.workforce.health import compute_density
from hexastat.workforce.hiring import rank_hard_to_fill_jobs
from tests.registers import create_cog_df, make_cog_row
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    create_string_df,
)

VINTAGE = date(2021, 1, 1)


def test_price_trend_fills_missing_months_and_compares_rolling_years(spark):
    schema = "area string, date_vente date, valeur_fonciere double, total_surface double, prix_m2 double"
    sales = [
        ("01", date(2020, 1, 31), 100, 10, 10),
        ("01", date(2020, 2, 1), 500, 20, 25),
        ("01", date(2021, 1, 15), 100, 20, 5),
        ("01", date(2022, 1, 1), 100, 0, None),
        (None, date(2020, 1, 1), 100, 10, 10),
    ]
    assert_rows_equal(
        collect_sorted_rows(
            compute_monthly_trend(create_df(spark, schema, sales), "area")
        ),
        [
            ("01", date(2020, 1, 1), 1, 1, 10.0, None),
            *(
                ("01", date(2020, month, 1), int(month == 2), 2, 20.0, None)
                for month in range(2, 13)
            ),
            ("01", date(2021, 1, 1), 1, 2, 15.0, 0.5),
        ],
    )


def test_health_density_does_not_double_count_workers_or_population(spark):
    cog_rows = [make_cog_row(code, "departement") for code in ("01", "02", "03", "04")]
    cog_rows += [
        make_cog_row(f"{code}001", code_departement=code, population="50000")
        for code in ("01", "02", "03")
    ]
    cog_rows += [
        make_cog_row(
            "01101",
            "arrondissement-municipal",
            code_departement="01",
            population="50000",
        )
    ]
    headcounts = [
        ("01", "5"),
        ("01", "5"),
        ("02", "5"),
        ("03", "9"),
        ("04", "1"),
        ("999", "20"),
    ]
    rows = [
        ("2021", "Infirmiers", "tout_age", "tout sexe", *headcount)
        for headcount in headcounts
    ]
    rows += [("2021", "Infirmiers", "tout_age", "femmes", "01", "3")]
    health_df = create_string_df(
        spark,
        "annee profession_sante classe_age libelle_sexe departement effectif",
        rows,
    )
    assert collect_sorted_rows(
        compute_density(health_df, create_cog_df(spark, cog_rows)),
        "departement",
        "population",
        "densite",
        "rang",
    ) == [
        ("01", 50_000, 10, 1),
        ("02", 50_000, 10, 1),
        ("03", 50_000, 18, 3),
        ("04", None, None, None),
    ]


def test_hard_to_fill_jobs_aggregate_employment_areas_and_count_suppressed_values(
    spark,
):
    rows = [
        ("01", "B", "Soudeurs", "10", "4", None),
        ("01", "B", "Chaudronniers", "10", "*", None),
        ("01", "A", None, "*", "4", None),
        ("01", "C", "Vendeurs", "90", "3", None),
        (None, "D", "Maçons", "50", "50", None),
    ]
    assert collect_sorted_rows(
        rank_hard_to_fill_jobs(
            create_string_df(
                spark, "dept code_metier_bmo nom_metier_bmo met xmet smet", rows
            ),
            k=2,
        )
    ) == [
        ("01", 1, "A", None, 0, 4, 0, None),
        ("01", 2, "B", "Chaudronniers", 20, 4, 1, 0.2),
    ]


def test_regional_total_mismatch_is_reported_only_if_both_totals_exist_and_differ(
    spark,
):
    headcounts_by_region = {
        "right": ("0.3", "0.1", "0.2"),
        "wrong": ("5", "2", "2", "NC"),
        "lone": ("NC", "1"),
        None: ("1", "2"),
    }
    rows = [
        (
            "2021",
            "Infirmiers",
            region,
            "Ain" if index else "Tout département",
            headcount,
        )
        for region, headcounts in headcounts_by_region.items()
        for index, headcount in enumerate(headcounts)
    ]
    health_df = create_string_df(
        spark,
        "annee profession_sante libelle_region libelle_departement effectif",
        rows,
    )
    assert collect_sorted_rows(find_health_total_mismatches(health_df)) == [
        ("2021", "Infirmiers", "wrong", 4, 5)
    ]
