"""Tests for the sales table's business rules, incremental updates and analyses that cannot be expressed in SQL."""

import math
from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from hexastat.concurrency import map_concurrently
from hexastat.geography.communes import communes
from hexastat.geography.sql import COMMUNE_BORDERS, COMMUNES
from hexastat.sales import jobs, neighbourhood, sql
from hexastat.sales.consolidation import build_home_sales, sales_table, cast_lines
from hexastat.sales.geocoding import geocode_sales
from hexastat.sales.incremental import (
    apply_delivery,
    merge_pending_deliveries,
    refresh_vintages,
)
from hexastat.sales.market import estimate_distinct_parcels
from hexastat.sales.quarantine import split_valid_and_quarantined
from hexastat.storage.scratch import materialize
from tests.registers import create_cog_df, make_cog_row, line, register
from tests.support import (
    assert_rows_equal,
    create_df,
    find_connected_components,
    collect_sorted_rows,
)

FIRST = date(2021, 10, 1)
SECOND = date(2022, 4, 1)
THIRD = date(2022, 10, 1)

DELIVERED_LINES = [
    line("untouched"),
    line("grows", "Appartement"),
    line("disqualified"),
    line("becomes a sale", "Dépendance"),
    line("stays out", nature_mutation="Echange"),
    line("grows", "Maison", "30", date_livraison=SECOND),
    line("grows", "Maison", "30", date_livraison=SECOND),
    line("disqualified", nature_mutation="Echange", date_livraison=SECOND),
    line("becomes a sale", date_livraison=THIRD),
    line("stays out", date_livraison=THIRD),
    line("new", millesime=2022, date_livraison=THIRD),
]


@pytest.fixture
def commune_table(spark):
    return communes(
        create_cog_df(spark, [make_cog_row("01004", code_departement="01")])
    )


def test_build_home_sales_filters_and_aggregates_transfers(spark):
    lines = [
        line("a", "Appartement", "90", "4", valeur_fonciere="300000"),
        line("a", "Maison", "60", "3", valeur_fonciere="300000"),
        line("a", "Dépendance", None, "0", valeur_fonciere="300000"),
        line("no home", "Dépendance"),
        line("lower case", "maison"),
        line("exchanged"),
        line("exchanged", None, nature_mutation="Echange"),
        line("no nature", "Appartement", nature_mutation=None),
        line("no surface", "Maison", "0", None),
        line("unreadable", "Maison", "95 m²", valeur_fonciere="n/c"),
        *[line("repeated")] * 2,
        line(None),
    ]
    actual = collect_sorted_rows(
        build_home_sales(register(spark, lines)),
        "id_mutation",
        "type_local",
        "total_surface",
        "total_pieces",
        "prix_m2",
    )
    assert actual == [
        ("a", "Maison", 150, 7, 2000),
        ("no nature", "Appartement", 50, 2, 2000),
        ("no surface", "Maison", 0, None, None),
        ("repeated", "Maison", 100, 4, 1000),
        ("unreadable", "Maison", None, 2, None),
    ]


def test_main_home_selection_breaks_ties_deterministically(spark):
    cases = {
        "unknown surface first": ({"surface": None}, {"surface": "80"}),
        "largest as a number": ({"surface": "100"}, {"surface": "99"}),
        "least price": ({"valeur_fonciere": "9"}, {"valeur_fonciere": "10"}),
        "known price": ({"valeur_fonciere": "9"}, {"valeur_fonciere": None}),
        "least padded postal code": ({"code_postal": "9000"}, {"code_postal": "10000"}),
        "known postal code": ({}, {"code_postal": None}),
    }
    lines = [
        line(name, code_commune=code, **overrides)
        for name, pair in cases.items()
        for code, overrides in zip(("won", "lost"), pair)
    ]
    sales_df = build_home_sales(register(spark, lines))
    assert dict(
        collect_sorted_rows(sales_df, "id_mutation", "code_commune")
    ) == dict.fromkeys(cases, "won")


def test_refresh_fully_overwrites_only_requested_vintages(
    spark, warehouse, commune_table
):
    initial = [line("kept as it was", millesime=2020), line("withdrawn")]
    updated = [
        *initial,
        initial[0],
        line("withdrawn", nature_mutation="Echange"),
        line("new", millesime=2022),
    ]
    table = refresh_vintages(
        warehouse.table("ventes"), register(spark, initial), commune_table, [2020, 2021]
    )
    for _ in range(2):
        refresh_vintages(table, register(spark, updated), commune_table, [2021, 2022])
        assert collect_sorted_rows(table.read(), "id_mutation", "total_surface") == [
            ("kept as it was", 50),
            ("new", 50),
        ]


@pytest.mark.parametrize(("early", "pending"), [(SECOND, THIRD), (THIRD, SECOND)])
def test_deliveries_in_any_order_match_full_rebuild(
    spark, warehouse, commune_table, early, pending
):
    dvf = register(spark, DELIVERED_LINES)
    table = warehouse.table("ventes")
    apply_delivery(table, dvf, commune_table, FIRST)
    assert collect_sorted_rows(table.read(), "id_mutation") == [
        ("disqualified",),
        ("grows",),
        ("untouched",),
    ]
    initial_files = set(table.read().inputFiles())

    for _ in range(2):
        apply_delivery(table, dvf, commune_table, early)
    with pytest.raises(Exception, match="stopped"):
        merge_pending_deliveries(
            table,
            dvf,
            commune_table.filter("assert_true(nom_commune = '', 'stopped') IS NULL"),
        )
    assert merge_pending_deliveries(table, dvf, commune_table) == [pending]

    expected_df = sales_table(dvf, commune_table)
    assert collect_sorted_rows(
        table.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert table.version().number == 3 and initial_files < set(
        table.read().inputFiles()
    )


def test_merge_detects_late_arriving_and_deleted_lines(spark, warehouse, commune_table):
    table = warehouse.table("ventes")
    lines = [line("a"), line("withdrawn", millesime=2020), line("b", millesime=2019)]
    for snapshot in (
        lines,
        [*lines, line("a"), line("c", date_livraison=None)],
        [line("a"), line("a"), lines[2]],
    ):
        dvf = register(spark, snapshot)
        merge_pending_deliveries(table, dvf, commune_table)
        expected_df = sales_table(dvf, commune_table)
        assert collect_sorted_rows(
            table.read(), *expected_df.columns
        ) == collect_sorted_rows(expected_df)
    assert (
        merge_pending_deliveries(table, dvf, commune_table) == []
        and table.version().number == 4
    )


def test_geocoding_falls_back_to_parcel_then_street_then_commune(spark):
    def make_line(
        transfer_id, parcel, street, longitude=None, type_local="Maison", **overrides
    ):
        location = {
            "id_parcelle": parcel,
            "adresse_code_voie": street,
            "longitude": longitude,
        }
        return line(transfer_id, type_local, **location, **overrides)

    reference_lines = [
        make_line(None, "P2", "S1", x, None, millesime=2014)
        for x in ("5", "5.0", "4", "4", "6", "6", "3", "999")
    ]
    reference_lines += [
        make_line(None, "P3", "S2", "7", None),
        *[make_line(None, None, "S1", "8", None)] * 3,
    ]
    sale_lines = [
        make_line("own", "P9", None, "1"),
        *(make_line("parcel", parcel, "S2") for parcel in ("P1", "P2", "P3")),
        make_line("street", "P1", "S1", "0", latitude="0"),
        make_line("street", "P3", None, type_local="Dépendance"),
        make_line("commune", None, "S1", code_commune="01005"),
        make_line("none", "P1", "S1", code_commune=None),
    ]
    centres_df = create_df(
        spark,
        "code_commune string, commune_longitude double, commune_latitude double",
        [("01005", 9, 45)],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            geocode_sales(register(spark, reference_lines + sale_lines), centres_df)
        )
    ] == [
        ("commune", 9, 45, "commune"),
        ("none", None, None, "none"),
        ("own", 1, 46.5, "own"),
        ("parcel", 4, 46.5, "parcel"),
        ("street", 8, 46.5, "street"),
    ]


def test_neighbour_searches_are_independent_of_tile_size(spark, raw):
    sales_df = materialize(build_home_sales(raw["dvf"].filter("millesime >= 2022")))

    def assert_same_results(search):
        assert_rows_equal(
            collect_sorted_rows(search(sales_df, tile_size=128)),
            collect_sorted_rows(search(sales_df)),
        )

    searches = (
        neighbourhood.with_neighbour_price,
        neighbourhood.with_verdict,
        neighbourhood.comparables,
    )
    map_concurrently(
        spark, assert_same_results, [*searches, neighbourhood.nearby_prices]
    )


def test_approximate_neighbours_are_within_distance_tolerance(spark, data_dir, duck):
    sales_by_vintage = defaultdict(dict)
    for sale in duck(
        f"FROM ({sql.HOME_SALES}) WHERE longitude + latitude + prix_m2 IS NOT NULL"
    ).to_pylist():
        sales_by_vintage[sale["millesime"]][sale["id_mutation"]] = (
            complex(sale["longitude"], sale["latitude"]),
            sale["prix_m2"],
        )
    points = {
        vintage: np.array([point for point, _ in sales.values()])
        for vintage, sales in sales_by_vintage.items()
    }
    actual = jobs.approx_neighbour_prices(spark, data_dir).collect()
    assert len(actual) == sum(map(len, sales_by_vintage.values()))
    for vintage, sale_id, count, neighbour_ids, price in actual:
        sales = sales_by_vintage[vintage]
        assert count == len(set(neighbour_ids) - {sale_id}) == min(
            20, len(sales) - 1
        ) and neighbour_ids == sorted(neighbour_ids)
        max_distance = (
            1.25 * np.sort(np.abs(points[vintage] - sales[sale_id][0]))[count] + 0.0005
        )
        assert all(
            abs(sales[neighbour_id][0] - sales[sale_id][0]) <= max_distance
            for neighbour_id in neighbour_ids
        )
        assert price == pytest.approx(
            fmean(sales[neighbour_id][1] for neighbour_id in neighbour_ids)
        )


def test_approximate_quantiles_are_within_one_percent_rank_error(spark, data_dir, duck):
    prices = defaultdict(list)
    for sale in duck(
        f"FROM ({sql.SALES_WITH_COMMUNE}) WHERE prix_m2 IS NOT NULL ORDER BY prix_m2"
    ).to_pylist():
        for area in (
            ("departement", sale["code_departement"]),
            ("region", sale["code_region"]),
            ("national", "FR"),
        ):
            if area[1] is not None:
                prices[(*area, sale["millesime"])].append(sale["prix_m2"])
    actual = jobs.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.nb_ventes for row in actual} == {
        area: len(values) for area, values in prices.items()
    }
    for row in actual:
        values, n = prices[row[:3]], row.nb_ventes
        for p, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert (
                values[max(math.floor((p - 0.01) * n), 1) - 1]
                <= estimate
                <= values[min(math.ceil((p + 0.01) * n), n) - 1]
            )


def test_distinct_parcel_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(200_000).selectExpr(
        "string(NULL) AS code_departement",
        "2020 + int(id / 100000) AS millesime",
        "nullif(string(id % 150000), '7') AS id_parcelle",
    )
    baseline = collect_sorted_rows(
        estimate_distinct_parcels(lines_df),
        "millesime",
        "nb_parcelles",
        "nb_parcelles_cumul",
    )
    assert np.array(baseline)[:, 1:] == pytest.approx(
        np.array([[100_000, 100_000], [100_000, 150_000]]), rel=0.05
    )
    result_df = estimate_distinct_parcels(lines_df.union(lines_df).repartition(5))
    assert (
        collect_sorted_rows(
            result_df, "millesime", "nb_parcelles", "nb_parcelles_cumul"
        )
        == baseline
    )


def test_repeat_sales_index_matches_least_squares_on_all_pairs(spark, data_dir, duck):
    pairs_by_region = defaultdict(list)
    resales = duck(
        f"FROM ({sql.RESALES}) JOIN ({COMMUNES}) USING (code_commune) WHERE code_region IS NOT NULL"
    )
    for pair in resales.to_pylist():
        years = pair["date_precedente"].year, pair["date_vente"].year
        if years[0] != years[1]:
            pairs_by_region[pair["code_region"]].append(
                (years, math.log(pair["valeur_fonciere"] / pair["valeur_precedente"]))
            )
    expected = []
    for region, pairs in pairs_by_region.items():
        spans = [span for span, _ in pairs]
        components = find_connected_components(
            {year for span in spans for year in span},
            lambda a, b, spans=spans: (min(a, b), max(a, b)) in spans,
        )
        years = sorted(min(components, key=min))
        design_matrix = [
            [(sold == year) - (bought == year) for year in years[1:]]
            for bought, sold in spans
        ]
        levels = [
            0,
            *np.linalg.lstsq(design_matrix, [log_ratio for _, log_ratio in pairs])[0],
        ]
        expected += [
            (region, y, 100 * math.exp(level), sum(y in span for span in spans))
            for y, level in zip(years, levels)
        ]
    assert_rows_equal(
        collect_sorted_rows(jobs.repeat_sales_index(spark, data_dir)), expected
    )


def test_commune_price_fill_matches_breadth_first_imputation(spark, data_dir, duck):
    medians = duck(f"""
        SELECT insee_com, median(prix_m2) FROM ({sql.HOME_SALES}) JOIN contours ON code = code_commune
        WHERE year(millesime) = 2024 AND prix_m2 IS NOT NULL GROUP BY ALL""")
    commune_prices = {
        code: (price, 0) for code, price in zip(*medians.to_pydict().values())
    }
    borders = [
        (row["code_a"], row["code_b"]) for row in duck(COMMUNE_BORDERS).to_pylist()
    ]
    borders += [(b, a) for a, b in borders]
    for step in range(1, len(borders)):
        neighbour_prices = defaultdict(list)
        for a, b in borders:
            if a in commune_prices and b not in commune_prices:
                neighbour_prices[b].append(commune_prices[a][0])
        if not neighbour_prices:
            break
        commune_prices |= {
            code: (fmean(prices), step) for code, prices in neighbour_prices.items()
        }
    codes = duck("SELECT code FROM contours WHERE couche = 'commune'")[
        "code"
    ].to_pylist()
    assert_rows_equal(
        collect_sorted_rows(jobs.commune_price_fill(spark, data_dir)),
        [(code, *commune_prices.get(code, (None, None))) for code in codes],
    )


def test_valid_lines_are_cast_and_invalid_lines_are_quarantined_unchanged(spark):
    # The invalid values are synthetic.
    valid_lines = [
        line("a"),
        line("b", surface=" -1.50 ", rooms=None, date_mutation=None),
    ]
    invalid_lines = [
        line(None, surface="x"),
        line("c", date_mutation="2021-02-30"),
        line("d", surface="1e5"),
    ]
    valid_df, quarantined_df = split_valid_and_quarantined(
        register(spark, valid_lines + invalid_lines)
    )
    expected_df = cast_lines(register(spark, valid_lines))
    assert valid_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        valid_df
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(quarantined_df, "statut", "surface_reelle_bati") == [
        ("bad_date", "50"),
        ("bad_number", "1e5"),
        ("no_id", "x"),
    ]
