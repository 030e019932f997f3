"""Tests for the codebook and the wide census tables."""

import pytest

from hexastat.census import jobs, sql
from hexastat.census.analyses import compute_exact_label_counts
from hexastat.census.codebook import THEMES, Codebook
from hexastat.census.dwellings import COMMUNE, TRACT, label_dwellings
from hexastat.census.tables import STOCK_COUNTS, count_dwellings_by_label
from tests.support import assert_df_matches_table, collect_sorted_rows, create_string_df

CAR_CODEBOOK_ROWS = [
    ("VOIT", "0", "mobilite", "none"),
    ("VOIT", "1", "mobilite", "some"),
    ("VOIT", "2", "mobilite", "some"),
]

DWELLING_ROWS = [
    ("01004", "ZZZZZ", "ZZZZZZZZZ", "1", "1", "2.5"),
    ("01004", None, "ZZZZZZZZZ", "1", "02", "1.5"),
    ("01005", "ZZZZZ", "ZZZZZZZZZ", "4", "X", "1.0"),
    ("69123", "69381", "693810101", "1", "0", "3.6"),
    ("69123", "69381", None, None, "0", "1,25"),
]


def create_codebook(spark, rows):
    return Codebook.read(
        create_string_df(
            spark, "cod_var cod_mod theme libelle_a_afficher_apres_aggregation", rows
        )
    )


def create_census_df(spark, rows=DWELLING_ROWS):
    return create_string_df(spark, "commune arm iris catl voit ipondl", rows)


def test_counts_are_zero_for_unused_labels_and_null_for_inapplicable_variables(spark):
    variables = create_codebook(
        spark,
        [*CAR_CODEBOOK_ROWS, *CAR_CODEBOOK_ROWS, ("VOIT", "X", "IGNORE", "hors_champ")],
    ).variables()
    counts_df = count_dwellings_by_label(
        create_census_df(spark), variables, [COMMUNE, TRACT]
    )
    assert counts_df.columns == [COMMUNE, TRACT, *STOCK_COUNTS, "none", "some"]
    assert collect_sorted_rows(counts_df) == [
        ("01004", "010040000", 5, 0, 0, 0, 5, 0, 5),
        ("01005", "010050000", 0, 0, 0, 1, 1, None, None),
        ("69381", "693810101", 4, 0, 0, 0, 4, 4, 0),
        ("69381", None, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_exact_counts_round_after_aggregation(spark):
    counts_df = compute_exact_label_counts(
        create_census_df(spark), create_codebook(spark, CAR_CODEBOOK_ROWS).variables()
    )
    assert collect_sorted_rows(counts_df.drop("cod_var")) == [
        ("01004", "some", 4),
        ("01005", None, 1),
        ("69381", "none", 4),
    ]


def test_codes_are_padded_but_not_truncated(spark):
    entries = [
        ("VOIT", code, "mobilite", f"is {code}")
        for code in ("0", "2", "C2018", "C2019")
    ]
    expected = {
        "": "is 0",
        "002": "is 2",
        "0002": None,
        " 2": None,
        "C2019": "is C2019",
        "C20": None,
        "c2018": None,
        None: None,
    }
    dwellings_df = create_census_df(
        spark, [("01004", None, answer, "1", answer, "1") for answer in expected]
    )
    assert (
        dict(
            collect_sorted_rows(
                label_dwellings(
                    dwellings_df, create_codebook(spark, entries).variables()
                ),
                TRACT,
                "voit",
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("entry", "problem"),
    [
        (("VOIT", "01", "mobilite", "other"), "several labels"),
        (("CATL", "1", "habitat", "SOME"), "collide"),
        (("CATL", "1", "habitat", "nombre_de_logements_vacants"), "collide"),
        (("WC", "1", "habitat", "wc"), "lacks variables"),
    ],
)
def test_invalid_codebook_is_rejected(spark, entry, problem):
    with pytest.raises(ValueError, match=problem):
        count_dwellings_by_label(
            create_census_df(spark),
            create_codebook(spark, [*CAR_CODEBOOK_ROWS, entry]).variables(),
            [COMMUNE],
        )


def test_each_theme_has_view_and_housing_keeps_raw_occupancy_code(spark, data_dir):
    jobs.mobilite_renomee(spark, data_dir)
    assert all(spark.catalog.tableExists(f"{theme}_renomee") for theme in THEMES)
    assert (
        spark.sql(
            "SELECT DISTINCT catl_libelle FROM habitat_renomee WHERE catl = '4'"
        ).first()[0]
        == "usage_vacant"
    )


@pytest.mark.parametrize(
    ("job", "theme", "keys", "cells"),
    [
        (jobs.census_by_commune, "habitat", [COMMUNE], sql.COMMUNE_CELLS),
        (jobs.census_by_tract, "demographie", [TRACT], sql.TRACT_CELLS),
        (
            jobs.census_by_department,
            "activite",
            ["code_departement"],
            sql.DEPARTMENT_CELLS,
        ),
        (jobs.census_roll_up, "mobilite", ["niveau", "code"], sql.LARGER_AREA_CELLS),
    ],
    ids=["communes", "tracts", "departments", "larger areas"],
)
def test_wide_table_matches_reference_sql(
    spark, data_dir, raw, duck, job, theme, keys, cells
):
    columns = [*STOCK_COUNTS, *Codebook.read(raw["logement_valeurs"]).labels(theme)]
    expected = duck(f"SELECT * EXCLUDE (theme) FROM ({cells}) WHERE theme = '{theme}'")
    assert_df_matches_table(
        job(spark, data_dir)
        .unpivot(keys, columns, "colonne", "cell")
        .toDF(*expected.column_names),
        expected,
    )
