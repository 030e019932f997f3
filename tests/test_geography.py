"""Tests for the geography tables. Dissolved geometries are verified by counting edges rather than tracing rings."""

import math
from collections import defaultdict

import duckdb
import pytest

from hexastat.functions.sql import with_lambert_93
from hexastat.geography import jobs, sql
from hexastat.geography.communes import HIERARCHY, communes, resolve_successors
from tests.registers import create_cog_df, make_cog_row
from tests.support import (
    assert_df_matches_table,
    assert_rows_equal,
    contains_point,
    collect_sorted_rows,
)

MEASURE_COLUMNS = ("aire_m2", "perimetre_m", "nb_polygones", "nb_trous")


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return {node: find_root(node) for node in parent}


def ring_area(points):
    return (
        abs(
            sum(
                (x1 - x2) * (y1 + y2 - 2 * points[0][1])
                for (x1, y1), (x2, y2) in zip(points, points[1:])
            )
        )
        / 2
    )


def compute_union_measures(polygons):
    """Return the area, perimeter, polygon count and hole count of the union of `polygons`.

    Polygons that share an edge merge into one part, which has one ring per independent cycle in its boundary graph.
    """
    polygons_by_edge = defaultdict(list)
    for polygon_id, polygon in enumerate(polygons):
        for points in polygon:
            for edge in zip(points, points[1:]):
                polygons_by_edge[frozenset(edge)].append(polygon_id)
    part_roots = find_component_roots(
        range(len(polygons)),
        (ids for ids in polygons_by_edge.values() if len(ids) == 2),
    )
    boundary = [
        [(part_roots[ids[0]], vertex) for vertex in edge]
        for edge, ids in polygons_by_edge.items()
        if len(ids) == 1
    ]
    vertex_roots = find_component_roots(
        {endpoint for edge in boundary for endpoint in edge}, boundary
    )
    num_parts = len(set(part_roots.values()))
    num_rings = len(boundary) - len(vertex_roots) + len(set(vertex_roots.values()))
    area = sum(
        ring_area(shell) - sum(map(ring_area, holes)) for shell, *holes in polygons
    )
    return (
        area,
        sum(math.dist(a, b) for (_, a), (_, b) in boundary),
        num_parts,
        num_rings - num_parts,
    )


@pytest.fixture(scope="module")
def measured(duck):
    """Return a function that computes the expected geometry measures for groups of communes.

    It takes SQL selecting the group keys followed by `code_commune`, and returns each group's keys and union measures.
    """
    shapes = {
        row["code"]: row
        for row in duck("FROM contours WHERE couche <> 'iris'").to_pylist()
    }

    def measure_union(codes):
        members = {code: shapes[code] for code in codes if code in shapes}
        top_level_rows = [
            row
            for row in members.values()
            if row["couche"] == "commune" or row["insee_com"] not in members
        ]
        polygons = [
            [[(v["x"], v["y"]) for v in ring] for ring in polygon]
            for row in top_level_rows
            for polygon in row["geom"]
        ]
        return compute_union_measures(polygons) if polygons else (None,) * 4

    def measure_groups(members_sql):
        groups = defaultdict(set)
        for *keys, code in zip(
            *(column.to_pylist() for column in duck(members_sql).columns)
        ):
            groups[tuple(keys)].add(code)
        return [(*keys, *measure_union(codes)) for keys, codes in groups.items()]

    return measure_groups


def test_departments(spark, data_dir, duck, measured):
    departments_df = jobs.infos_departements(spark, data_dir)
    assert_df_matches_table(
        departments_df.drop(*MEASURE_COLUMNS), duck(sql.DEPARTMENTS)
    )
    assert_rows_equal(
        collect_sorted_rows(departments_df, "code_departement", *MEASURE_COLUMNS),
        measured(f"SELECT code_departement, code_commune FROM ({sql.COMMUNES})"),
    )


def test_planning_areas(spark, data_dir, duck, measured):
    areas_df = jobs.infos_scot(spark, data_dir)
    assert_df_matches_table(areas_df.drop(*MEASURE_COLUMNS), duck(sql.PLANNING_AREAS))
    members_sql = """
        SELECT id_scot, siren_epci, scot, lpad(insee_commune, 5, '0') FROM communes_to_scot
        WHERE insee_commune IS NOT NULL"""
    assert_rows_equal(
        collect_sorted_rows(
            areas_df, "scot_code", "siren", "scot_name", *MEASURE_COLUMNS
        ),
        measured(members_sql),
    )


def test_map_layers(spark, data_dir, duck, measured):
    members_sql = f"""
        WITH outlined AS (FROM ({sql.COMMUNES}) WHERE code_commune IN (SELECT code FROM contours)),
        members(niveau, code, code_commune) AS (
            SELECT 'region', code_region, code_commune FROM outlined
            UNION SELECT 'arrondissement', code_arrondissement, code_commune FROM outlined
            UNION SELECT 'postal', lpad(code_postal, 5, '0'), code_commune
                  FROM outlined JOIN cog_poste ON code_commune = lpad(code_commune_insee, 5, '0'))
        FROM members WHERE code IS NOT NULL"""
    layers_df = jobs.dissolve_outlines(spark, data_dir)
    assert_df_matches_table(
        layers_df.drop(*MEASURE_COLUMNS),
        duck(
            f"SELECT niveau, code, count(*) AS nb_membres FROM ({members_sql}) GROUP BY ALL"
        ),
    )
    assert_rows_equal(
        collect_sorted_rows(layers_df, "niveau", "code", *MEASURE_COLUMNS),
        measured(members_sql),
    )


def test_tracts_have_interior_point_in_both_coordinate_systems(spark, data_dir, duck):
    tracts_df = jobs.infos_iris(spark, data_dir)
    hierarchy_sql = f"""
        SELECT code AS code_iris_2024, {sql.HIERARCHY_COLUMNS}
        FROM contours LEFT JOIN ({sql.COMMUNES}) ON code_commune = insee_com WHERE couche = 'iris'"""
    assert_df_matches_table(
        tracts_df.select("code_iris_2024", *HIERARCHY), duck(hierarchy_sql)
    )
    geometries = dict(
        zip(*duck("SELECT code, geom FROM contours").to_pydict().values())
    )
    assert all(
        contains_point(geometries[row.code_iris_2024], row.centre_x, row.centre_y)
        for row in tracts_df.collect()
    )
    connection = duckdb.connect()
    connection.register("tracts", tracts_df.toArrow())
    points = with_lambert_93(
        "SELECT *, iris_longitude AS longitude, iris_latitude AS latitude FROM tracts"
    )
    assert (
        connection.sql(
            f"SELECT max(abs(x - centre_x) + abs(y - centre_y)) FROM ({points})"
        ).fetchall()[0][0]
        < 1e-3
    )


def test_export_keeps_every_vertex(spark, data_dir, duck):
    exported_df = jobs.export_outlines_lon_lat(spark, data_dir)
    expected_counts = duck("""
        SELECT code, couche, len(flatten(flatten(geom))) AS nb_sommets, len(geom) AS nb_polygones,
               len(flatten(geom)) - len(geom) AS nb_trous
        FROM contours""")
    assert_df_matches_table(
        exported_df.select(*expected_counts.column_names), expected_counts
    )
    in_france = """-10 < longitude_min AND longitude_min < longitude_max
                   AND 41 < latitude_min AND latitude_min < latitude_max"""
    assert exported_df.filter(in_france).count() == len(expected_counts)


def test_commune_geopoint_is_stored_in_lon_lat_order(spark, data_dir, warehouse):
    jobs.infos_communes(spark, data_dir)
    row = (
        warehouse.table("infos_communes")
        .read()
        .dropna(subset=["commune_latitude", "commune_contour"])
        .first()
    )
    assert tuple(row.commune_centre_geopoint) == (
        row.commune_longitude,
        row.commune_latitude,
        4326,
    )


def test_commune_codes_are_deduplicated_across_types(spark):
    cog_df = create_cog_df(
        spark,
        [
            make_cog_row("1", "arrondissement-municipal", nom="district"),
            *[
                make_cog_row(
                    "1",
                    nom="commune",
                    population="804.5",
                    code_departement="11",
                    code_region="11",
                )
            ]
            * 2,
            make_cog_row("1", "commune-deleguee", chef_lieu="9"),
            make_cog_row("11", "departement", nom="Aude"),
            make_cog_row("2", "commune-associee", chef_lieu="9"),
            make_cog_row("2", "commune-deleguee", chef_lieu="1"),
        ],
    )
    assert collect_sorted_rows(
        communes(cog_df), "nom_commune", "population", "nom_departement", "nom_region"
    ) == [("commune", 805, "Aude", None)]
    assert collect_sorted_rows(resolve_successors(cog_df)) == [("2", "1", 1)]
