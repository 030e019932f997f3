"""Tests for the physical plan properties required to scale to large tables."""

import re

import pytest

from hexastat.census.codebook import Codebook
from hexastat.census.dwellings import COMMUNE, TRACT
from hexastat.census.tables import count_dwellings_by_label
from hexastat.estimates.rooms import with_corrected_rooms
from hexastat.geography.communes import layer
from hexastat.operators.containment import with_containing_shapes
from hexastat.sales import jobs
from hexastat.sales.consolidation import build_home_sales
from hexastat.sales.incremental import summarize_affected_transfers
from hexastat.sales.neighbourhood import with_neighbour_price
from hexastat.sources.raw import open_raw_tables
from hexastat.storage.scratch import materialize
from tests.support import get_physical_plan


@pytest.fixture
def large_register(spark, data_dir):
    """Return the DVF table with automatic broadcast joins disabled to simulate planning for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return open_raw_tables(session, data_dir)["dvf"]


def test_home_sales_use_one_pruned_scan_and_one_shuffle_with_partial_aggregation(raw):
    plan = get_physical_plan(build_home_sales(raw["dvf"]))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        len(columns.split(",")) == 11
        and plan.count("Exchange") == 1
        and "partial_min" in plan
    )


def test_all_census_themes_share_one_scan_and_one_shuffle(raw):
    variables = Codebook.read(raw["logement_valeurs"]).variables()
    plan = get_physical_plan(
        count_dwellings_by_label(raw["logement"], variables, [COMMUNE, TRACT])
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_spatial_joins_are_equi_joins(raw):
    sales_df = build_home_sales(raw["dvf"])
    containment_df = with_containing_shapes(
        sales_df.selectExpr("longitude AS x", "latitude AS y"),
        layer(raw["contours"]),
        "code",
        "contour",
    )
    for df in (with_neighbour_price(sales_df), containment_df):
        assert not re.search(
            "CartesianProduct|NestedLoop|SinglePartition", get_physical_plan(df)
        )


def test_vintage_filter_prunes_partitions(spark, data_dir):
    plan = get_physical_plan(
        jobs.ventes_immobilieres(spark, data_dir).filter(
            "millesime = DATE '2021-01-01'"
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*2021-01-01", plan)


def test_bounding_box_filters_are_pushed_down(spark, data_dir):
    assert re.search(
        r"PushedFilters: \[[^]]*Or\(",
        get_physical_plan(jobs.sales_spatial_lookup(spark, data_dir)),
    )


def test_delivery_aggregates_only_affected_transfers(large_register):
    pending = {"2021": {"2024-04-01": 1}}
    plan = get_physical_plan(
        summarize_affected_transfers(
            large_register, {"2021": {"2022-04-01": 1, **pending["2021"]}}, pending
        )
    )
    assert (
        plan.rindex("Aggregate") < plan.index("LeftSemi")
        and "EqualTo(millesime,2021)" in plan
    )


def test_room_counts_are_corrected_without_a_shuffle(large_register):
    assert "Exchange" not in get_physical_plan(
        with_corrected_rooms(materialize(build_home_sales(large_register)))
    )


def test_neighbour_search_projects_only_key_coordinates_and_price(raw):
    (cogroup_node,) = re.findall(
        "FlatMapCoGroupsInArrow.*",
        get_physical_plan(with_neighbour_price(build_home_sales(raw["dvf"]))),
    )
    assert "prix_m2" in cogroup_node and not re.search(
        "code_commune|total_surface", cogroup_node
    )
