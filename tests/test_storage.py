"""Tests for tables, scratch storage, database publishing and GeoJSON export."""

import json
import re
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from hexastat.functions.geometry import OUTLINE_TYPE, point
from hexastat.kernels.rings import signed_area
from hexastat.operators.grid import CELL_COLUMN, cluster_by_z_order, prefilter_by_boxes
from hexastat.storage import table as table_module
from hexastat.storage.database import Database, truncate_column_names
from hexastat.storage.geojson import write_features
from hexastat.storage.scratch import SHARED_FOLDER_SETTING, materialize_and_measure
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    shape,
    square,
)

YEARLY_SCHEMA = "year date, value int"
Y1, Y2, Y3 = (date(year, 1, 1) for year in (2021, 2022, 2023))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    failing_df = spark.range(10).selectExpr(
        "if(id = 7, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df)
    assert not table.exists() and warehouse.table_names() == []
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_overwrite_does_not_affect_existing_readers(spark, warehouse):
    table = warehouse.table("numbers")
    snapshot_df = table.write(spark.range(2)).read()
    assert collect_sorted_rows(
        table.write(snapshot_df.selectExpr("id + 5 AS other")).read()
    ) == [(5,), (6,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert len(table.obsolete_folders()) == 1


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, warehouse):
    table = warehouse.table("numbers").write(spark.range(10)).write(spark.range(10))
    for reader in (spark.read, spark.read.schema("id long")):
        with pytest.raises(Exception, match="read-with-hexastat"):
            reader.parquet(table.path).collect()


def test_append_preserves_schema_and_metadata_and_dropped_table_can_be_recreated(
    spark, warehouse
):
    table = warehouse.table("yearly").append(
        create_df(spark, YEARLY_SCHEMA, [(Y1, 1)]), "year", {"first": 1}
    )
    table.append(
        create_df(spark, "value string, year string", [("1", str(Y1))]),
        notes={"second": 2},
    )
    assert collect_sorted_rows(table.read()) == [(Y1, 1)] * 2 and table.notes() == {
        "first": 1,
        "second": 2,
    }
    table.drop()
    assert warehouse.table_names() == [] and len(table.obsolete_folders()) == 2
    assert (
        collect_sorted_rows(table.write(spark.range(1)).read()) == [(0,)]
        and table.notes() == {}
    )


def test_replace_partitions_preserves_files_and_upserts_of_other_partitions(
    spark, warehouse
):
    table = warehouse.table("yearly").write(
        create_df(spark, YEARLY_SCHEMA, [(Y1, 1), (Y2, 2)]), partition_by="year"
    )
    first_year_files = {path for path in table.read().inputFiles() if str(Y1) in path}
    table.upsert(
        create_df(spark, YEARLY_SCHEMA, [(Y1, 10), (Y2, 20)]), ["year", "value"]
    )
    table.replace_partitions(create_df(spark, YEARLY_SCHEMA, [(Y2, 3)]), [Y2])
    assert collect_sorted_rows(table.read()) == [
        (Y1, 1),
        (Y1, 10),
        (Y2, 3),
    ] and first_year_files < set(table.read().inputFiles())


def test_partitions_are_replaced_added_and_emptied(spark, warehouse):
    table = warehouse.table("yearly").write(
        create_df(spark, YEARLY_SCHEMA, [(Y1, 1), (Y2, 2)]), partition_by="year"
    )
    first_year_files = [path for path in table.read().inputFiles() if str(Y1) in path]
    table.replace_partitions(create_df(spark, YEARLY_SCHEMA, [(Y3, 3)]), [Y2, Y3])
    assert collect_sorted_rows(table.read()) == [(Y1, 1), (Y3, 3)]
    assert set(first_year_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(create_df(spark, YEARLY_SCHEMA, [(Y1, 9)]), [Y3])
    empty_df = table.replace_partitions(
        create_df(spark, YEARLY_SCHEMA, []), [Y1, Y3]
    ).read()
    assert empty_df.columns == ["year", "value"] and empty_df.count() == 0


@pytest.mark.parametrize(("rewrite_share", "pending"), [(0, 0), (1000, 1)])
def test_upsert_inserts_updates_deletes_and_compacts(
    spark, warehouse, monkeypatch, rewrite_share, pending
):
    monkeypatch.setattr(table_module, "REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 3)
    table = warehouse.table("keyed")

    def upsert(*rows):
        return dict(
            table.upsert(
                create_df(spark, "key string, value int, gone boolean", rows),
                ["key"],
                "gone",
            )
            .read()
            .collect()
        )

    assert upsert(("a", 1, False), (None, 1, False), ("never", 1, True)) == {
        "a": 1,
        None: 1,
    }
    assert upsert(("a", 2, True), (None, 2, False), ("b", 2, False)) == {
        None: 2,
        "b": 2,
    }
    assert upsert(("a", 3, False), ("b", 3, True)) == {"a": 3, None: 2}
    assert upsert() == {"a": 3, None: 2}
    assert len(table.version().upserts) == pending


def test_table_names_reject_path_traversal(warehouse):
    for name in ("..", "a/b", ""):
        with pytest.raises(ValueError, match="valid"):
            warehouse.table(name)


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df, total = materialize_and_measure(spark.range(5), "sum(id)")
    assert total == 10
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_database_replace_table_preserves_values(spark):
    database = Database.of_session(spark)
    df = create_df(
        spark,
        "code string, x double, tags array<string>",
        [("01400 é", 0.0001, ["a"]), (None, None, None)],
    )
    database.replace_table(spark.range(3), "essai", "lieux")
    database.replace_table(
        df.withColumn("point", point("x", "46.5D")), "essai", "lieux"
    )
    assert collect_sorted_rows(database.read_table("essai", "lieux")) == [
        ("01400 é", 0.0001, '["a"]', "SRID=4326;POINT(1.0E-4 46.5)"),
        (None, None, None, None),
    ]


def test_raw_publish_is_skipped_only_if_existing_copy_is_complete_and_identical(spark):
    database = Database.of_session(spark)
    long_text = " é😀\n" * 20_000

    def publish(*rows):
        return database.publish_raw_tables(
            {"brut": create_df(spark, "text string, year int", rows)}, "essai"
        )["brut"]

    rows = [("", 2021), (long_text, None), (None, 2021)]
    assert [publish(*rows), publish(*rows[::-1])] == ["copied", "present"]
    assert collect_sorted_rows(database.read_table("essai", "brut")) == [
        (long_text, None),
        ("", "2021"),
        (None, "2021"),
    ]
    spark.range(1).write.jdbc(database.url, '"essai"."brut"', "overwrite")
    assert [publish(*rows), publish(*rows[:2], (None, 2022))] == ["copied", "copied"]


def test_database_write_is_retried_on_duplicate_rows(spark, monkeypatch):
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def write_duplicate_on_first_attempt(writer, url, table, **options):
        original_jdbc(writer, url, table, **options)
        if not attempts:
            original_jdbc(spark.range(1).write, url, table, "append")
        attempts.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_duplicate_on_first_attempt)
    database = Database.of_session(spark)
    database.replace_table(spark.range(2), "essai", "nombres")
    assert (
        collect_sorted_rows(database.read_table("essai", "nombres")) == [(0,), (1,)]
        and len(attempts) == 2
    )


def test_column_names_that_collide_after_truncation_are_rejected():
    assert truncate_column_names(["é" * 40]) == ["é" * 31]
    with pytest.raises(ValueError, match="collide"):
        truncate_column_names(["x" * 63 + " en ville", "x" * 63 + " en clinique"])


def test_features_follow_geojson_winding_order(spark, tmp_path):
    polygon_with_hole = shape(
        [square(700_000, 6_600_000, 30)[::-1], square(700_010, 6_600_010, 10)]
    )
    write_features(
        create_df(
            spark, f"layer string, s {OUTLINE_TYPE}", [("iris", polygon_with_hole)]
        ),
        "s",
        str(tmp_path / "out"),
        "layer",
    )
    (feature,) = (
        json.loads(line)
        for file in tmp_path.glob("out/layer=iris/*.json")
        for line in file.read_text().splitlines()
    )
    assert (feature["type"], feature["properties"], feature["geometry"]["type"]) == (
        "Feature",
        {"layer": "iris"},
        "MultiPolygon",
    )
    ((shell, hole),) = feature["geometry"]["coordinates"]
    assert shell[0] == pytest.approx([3, 46.5], abs=1e-9)
    assert (
        signed_area(np.array(shell) @ [1, 1j])
        > 0
        > signed_area(np.array(hole) @ [1, 1j])
    )


def test_small_bounding_box_intersects_few_z_ordered_files(spark, tmp_path):
    points_df = spark.range(200_000).selectExpr(
        "id", "rand(1) * 10 AS x", "41 + rand(2) * 10 AS y"
    )
    cluster_by_z_order(points_df, "x", "y", "id").write.option(
        "maxRecordsPerFile", 2000
    ).parquet(f"{tmp_path}/points")
    file_coords = [
        pq.read_table(file, columns=["x", "y"]).to_pandas().to_numpy()
        for file in tmp_path.glob("*/*.parquet")
    ]
    probes = np.random.default_rng(0).uniform((0, 41), (10, 51), (500, 2))
    hit_rates = [
        ((probes >= coords.min(axis=0)) & (probes <= coords.max(axis=0)))
        .all(axis=1)
        .mean()
        for coords in file_coords
    ]
    assert len(file_coords) >= 100 and np.mean(hit_rates) < 0.04


def test_prefilter_by_many_nearby_boxes_prunes_partitions_without_dropping_matches(
    spark, warehouse
):
    points_df = spark.range(50_000).selectExpr(
        "id", "rand(1) * 10 AS x", "if(id > 9, 41 + rand(2) * 10, NULL) AS y"
    )
    stored_df = (
        warehouse.table("points")
        .write(cluster_by_z_order(points_df, "x", "y", "id"), CELL_COLUMN)
        .read()
    )
    boxes_df = spark.range(5000).selectExpr(
        "2.5D + id % 100 / 100 AS west", "44.7D + id DIV 100 / 100 AS south"
    )
    bounds = {"x": ("west", "west + 0.011"), "y": ("south", "south + 0.011")}
    filtered_df = prefilter_by_boxes(stored_df, boxes_df, bounds)
    area_filter = "x BETWEEN 2.5 AND 3.5 AND y BETWEEN 44.7 AND 45.2"
    (cells,) = re.findall(
        rf"PartitionFilters: \[{CELL_COLUMN}#\d+ IN \((.*?)\)",
        get_physical_plan(filtered_df),
    )
    assert len(cells.split(",")) == 4 and len(stored_df.inputFiles()) >= 64
    assert (
        stored_df.where(area_filter).count()
        == filtered_df.where(area_filter).count()
        > 0.9 * filtered_df.count()
    )
    assert prefilter_by_boxes(stored_df, boxes_df.limit(0), bounds).count() == 0
    x_deltas = [
        np.abs(np.diff(pq.read_table(file)["x"].to_numpy()))
        for file in stored_df.inputFiles()
    ]
    assert np.median(np.concatenate(x_deltas)) < 0.1
