"""Tests for the statistical models: out-of-sample accuracy and behaviour on small datasets."""

import numpy as np
import pytest

from hexastat.estimates import jobs, poverty, rooms, typology
from hexastat.income.jobs import revenu_iris_on_current_tracts
from hexastat.sales.consolidation import build_home_sales
from tests.registers import line, register
from tests.support import create_df, collect_sorted_rows

INCOME_SCHEMA = """code_commune string, taux_pauvrete_ensemble_pourcentage double, mediane_niveau_vie_euro double,
            nombre_personnes double, nombre_menages_fiscaux double"""
SHARES_SCHEMA = ", ".join(
    [
        "code_commune_insee string",
        *(f"{share} double" for share in typology.SHARE_LABELS),
    ]
)


def test_room_estimates_beat_median_baseline_and_are_monotonic(spark, data_dir):
    sales = (
        jobs.sales_rooms_correction(spark, data_dir)
        .toPandas()
        .sort_values("total_surface")
    )
    plausible_sales = sales[sales.plausible]
    mae = (plausible_sales.pieces_estimees - plausible_sales.total_pieces).abs().mean()
    assert (
        mae
        <= 0.7
        * (plausible_sales.total_pieces - plausible_sales.total_pieces.median())
        .abs()
        .mean()
    )
    assert sales.groupby("type_local").pieces_estimees.is_monotonic_increasing.all()
    assert sales.pieces_estimees.min() >= 1
    assert (
        sales.pieces_corrigees
        == sales.total_pieces.where(sales.plausible, sales.pieces_estimees)
    ).all()


def test_room_estimates_with_few_plausible_sales(spark):
    outlier = line("absurd", "Appartement", "100", "40")
    for plausible_sales, expected in (
        ([], 1),
        ([line("house", "Maison", "50", "2")], 4),
    ):
        corrected_df = rooms.with_corrected_rooms(
            build_home_sales(register(spark, [outlier, *plausible_sales]))
        )
        assert collect_sorted_rows(
            corrected_df.where("NOT plausible"), "pieces_corrigees"
        ) == [(expected,)]


def test_typology_clusters_are_compact_and_numbered_by_size(spark, data_dir):
    result = jobs.commune_typology(spark, data_dir).toPandas()
    shares = result[list(typology.SHARE_LABELS)].to_numpy()
    labels = result.classe.to_numpy() - 1
    sizes = np.bincount(labels).tolist()
    assert len(sizes) == 6 and sizes == sorted(sizes, reverse=True)
    distances = np.array(
        [
            ((shares - shares[labels == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(6)
        ]
    ).T
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(result)), labels].sum()
        <= 0.5 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_typology_with_fewer_distinct_points_than_clusters(spark):
    shares_df = create_df(
        spark, SHARES_SCHEMA, [("a", *[0.0] * 5), ("b", *[1.0] * 5), ("c", *[1.0] * 5)]
    )
    assert collect_sorted_rows(
        typology.assign_clusters(shares_df), "code_commune_insee", "classe"
    ) == [("a", 2), ("b", 1), ("c", 1)]


def test_poverty_estimates_beat_mean_baseline(spark, data_dir):
    estimates = jobs.poverty_rate_estimates(spark, data_dir).toPandas()
    published = estimates[~estimates.est_estime]
    assert (
        estimates.taux_estime.between(0, 100).all()
        and (published.taux_retenu == published.taux_publie).all()
    )
    mae = (published.taux_estime - published.taux_publie).abs().mean()
    assert (
        mae <= 0.7 * (published.taux_publie - published.taux_publie.mean()).abs().mean()
    )


def collect_estimated_rates(spark, rates):
    income_df = create_df(
        spark,
        INCOME_SCHEMA,
        [(str(n), rate, 15_000.0 + 300 * n, None, 0.0) for n, rate in enumerate(rates)],
    )
    return dict(
        collect_sorted_rows(
            poverty.estimate_poverty_rates(
                income_df, create_df(spark, SHARES_SCHEMA, [])
            ),
            "code_commune",
            "taux_estime",
        )
    )


def test_poverty_estimates_have_no_target_leakage(spark):
    other_rates = [30 - n / 2 for n in range(40)]
    low = collect_estimated_rates(spark, [1.0, *other_rates])
    high = collect_estimated_rates(spark, [99.0, *other_rates])
    assert low["0"] == high["0"] and low != high


def test_single_published_rate_is_imputed_for_all_other_communes(spark):
    estimates = collect_estimated_rates(spark, [12.0, *[None] * 40])
    assert estimates.pop("0") is None and list(estimates.values()) == pytest.approx(
        [12] * 40
    )


def test_tract_crosswalk_covers_more_tracts_than_joining_on_code(spark, data_dir, duck):
    crosswalk = collect_sorted_rows(
        revenu_iris_on_current_tracts(spark, data_dir), "code_iris_2024", "anciens_iris"
    )
    published_codes = duck("SELECT codgeo FROM filosofi WHERE niveau = 'iris'")[
        "codgeo"
    ].to_pylist()
    assert {old_code for _, old_codes in crosswalk for old_code in old_codes} == set(
        published_codes
    )
    current_codes = [code for code, _ in crosswalk if code]
    exact_matches = duck(
        "SELECT code FROM contours JOIN filosofi ON code = codgeo WHERE couche = 'iris'"
    )
    assert len(current_codes) == len(set(current_codes)) and set(
        exact_matches["code"].to_pylist()
    ) < set(current_codes)
