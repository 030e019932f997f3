"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from hexastat.census.dwellings import COMMUNE
from hexastat.census.tables import count_dwellings_by_occupancy
from hexastat.geography.communes import communes, get_current_entities
from hexastat.places.sql import CURRENT_PLACES
from hexastat.plans.targets import PRODUCTION, get_target_warehouse
from hexastat.sales.consolidation import build_home_sales, sales_table
from hexastat.sales.incremental import get_build_metadata, republish, with_freshness
from hexastat.storage.table import Table
from hexastat.storage.warehouse import INTERMEDIATE, RAW
from hexastat.streaming import tables
from hexastat.streaming.runtime import read_csv_stream, read_parquet_stream
from tests.registers import create_cog_df, make_cog_row, line, register
from tests.support import assert_df_matches_table, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the landing directory, runs a stream to completion and reads its sink."""

    def run(df, start_stream, table):
        df.coalesce(1).write.parquet(str(tmp_path / "landing"), mode="append")
        start_stream(
            read_parquet_stream(spark, str(tmp_path / "landing"), df.schema), table
        ).awaitTermination()
        return table.read()

    return run


class CrashAfterWriteTable(Table):
    """A table that simulates a crash after a micro-batch is written but before it is committed to the checkpoint."""

    def upsert(self, *args, **kwargs):
        super().upsert(*args, **kwargs)
        raise RuntimeError("stopped")


def test_stream_inserts_updates_and_deletes_sales(spark, warehouse, deliver):
    first_batch = [
        line("grows"),
        line("disqualified"),
        line("home comes last", "Dépendance"),
    ]
    second_batch = [
        line("grows"),
        line("disqualified", nature_mutation="Echange"),
        line("home comes last"),
    ]
    table = warehouse.table("sales")
    assert collect_sorted_rows(
        deliver(register(spark, first_batch), tables.keep_sales, table), "id_mutation"
    ) == [
        ("disqualified",),
        ("grows",),
    ]
    result_df = deliver(register(spark, second_batch), tables.keep_sales, table)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        build_home_sales(register(spark, first_batch + second_batch), "nb_lignes")
    )


def test_batch_replayed_after_crash_is_not_double_counted(spark, warehouse, deliver):
    table = warehouse.table("monthly")
    start_stream = tables.keep_monthly_transfers
    with pytest.raises(StreamingQueryException, match="stopped"):
        rows = [line("a", nature_mutation=None)] * 2 + [
            line(None),
            line("b", date_mutation="2021-02-30"),
        ]
        deliver(
            register(spark, rows), start_stream, CrashAfterWriteTable(spark, table.path)
        )
    late_rows = [
        line(
            mutation_id,
            nature_mutation=None,
            millesime=2024,
            date_livraison=date(2024, 4, 1),
        )
        for mutation_id in "ac"
    ]
    assert collect_sorted_rows(
        deliver(register(spark, late_rows), start_stream, table)
    ) == [(date(2021, 3, 1), "01", None, 4, 2, 2)]


def test_streaming_dwelling_counts_match_batch(raw, warehouse, deliver):
    def start_stream(stream_df, table):
        return tables.stream_dwelling_counts(
            stream_df, get_current_entities(raw["cog"]), table
        )

    for batch_df in (
        raw["logement"]
        .select("commune", "arm", "iris", "ipondl", "catl")
        .randomSplit([1.0, 1.0], seed=1)
    ):
        counts_df = deliver(batch_df, start_stream, warehouse.table("dwellings"))
    assert collect_sorted_rows(
        counts_df.drop("nom_commune", "code_departement")
    ) == collect_sorted_rows(count_dwellings_by_occupancy(raw["logement"], COMMUNE))


def test_late_arriving_records_do_not_overwrite_newer_versions(
    raw, duck, warehouse, deliver
):
    for condition in ("IS TRUE", "IS NOT TRUE"):
        versions_df = raw["datatourisme_place"].filter(
            f"(date_de_mise_a_jour >= '2022') {condition}"
        )
        places_df = deliver(
            versions_df, tables.keep_current_places, warehouse.table("places")
        )
    assert_df_matches_table(places_df, duck(CURRENT_PLACES))


@pytest.mark.parametrize(
    ("malformed", "problem", "multiline"),
    [
        ("millesime,id_mutation\n2023,c\n", "FAILED_READ_FILE", True),
        ('id_mutation,millesime\nc,"2023\nd,2023\n', "never closed", True),
        ('id_mutation,millesime\nc,"2023\nd,"2023\n', "never closed", False),
    ],
)
def test_files_are_ingested_once_and_malformed_files_are_rejected(
    spark, tmp_path, warehouse, malformed, problem, multiline
):
    landing_dir = tmp_path / "landing"
    table = warehouse.table("dvf", RAW)
    landing_dir.mkdir()

    def ingest_file(filename, content):
        (landing_dir / filename).write_text(content)
        stream_df = read_csv_stream(
            spark, str(landing_dir), ["id_mutation", "millesime"], multiline=multiline
        )
        tables.keep_raw_lines(stream_df, table).awaitTermination()

    # These files are synthetic, including the malformed ones.
    quoted_value = "x\ny" if multiline else "x,y"
    ingest_file("first.csv", "id_mutation,millesime\na,2021\na,2021\n")
    ingest_file(
        "second.csv", f'id_mutation,millesime\n"",2022\n"{quoted_value}",2022\n'
    )
    with pytest.raises(StreamingQueryException, match=problem):
        ingest_file("third.csv", malformed)
    assert collect_sorted_rows(table.read()) == [
        ("", "2022"),
        ("a", "2021"),
        ("a", "2021"),
        (quoted_value, "2022"),
    ]


def test_raw_stream_partitions_by_vintage_without_planned_sort(
    spark, warehouse, deliver
):
    plans = []

    def capture_write_plan(session):
        plans.append(
            session.sql(
                "EXPLAIN INSERT INTO by_vintage SELECT id, id % 3 FROM range(9)"
            ).first()[0]
        )

    class PlanCapturingTable(Table):
        def append(self, df, *args):
            capture_write_plan(df.sparkSession)
            return super().append(df, *args)

    # Use more vintages than the limit on concurrent output file writers per task.
    input_df = register(
        spark, [line(str(i), millesime=1990 + i % 40) for i in range(80)]
    )
    spark.sql(
        "CREATE TABLE by_vintage (id bigint, millesime bigint) USING parquet PARTITIONED BY (millesime)"
    )
    try:
        stored_df = deliver(
            input_df,
            tables.keep_raw_lines,
            PlanCapturingTable(spark, warehouse.table("dvf", RAW).path),
        )
        capture_write_plan(spark)
    finally:
        spark.sql("DROP TABLE by_vintage")
    stream_plan, post_stream_plan = plans
    assert (
        "WriteFiles" in stream_plan
        and "Sort " not in stream_plan
        and "Sort " in post_stream_plan
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(input_df)


def test_published_sales_recover_after_crash_between_layers(
    spark, tmp_path, warehouse, monkeypatch
):
    communes_df = communes(
        create_cog_df(spark, [make_cog_row("01004", code_departement="01")])
    )
    initial_rows = [
        line("untouched", millesime=2019),
        line("only one", millesime=2020),
        line("a"),
        line("neighbour"),
    ]
    new_rows = [
        line("a"),
        line("a"),
        line("only one", millesime=2020, nature_mutation="Echange"),
    ]
    new_rows += [
        line("new", millesime=2022),
        line(None, date_livraison=date(2024, 4, 1)),
    ]
    target_warehouse = get_target_warehouse(PRODUCTION, warehouse)
    raw_table = warehouse.table("dvf", RAW).write(register(spark, initial_rows))
    intermediate_table = target_warehouse.table("ventes_immobilieres", INTERMEDIATE)
    published_table = target_warehouse.table("ventes_immobilieres_enrichies")
    intermediate_table.write(
        sales_table(raw_table.read(), communes_df),
        "millesime",
        get_build_metadata(raw_table.read()),
    )
    republish(intermediate_table, published_table)
    unchanged_files = {
        path for path in published_table.read().inputFiles() if "=2019" in path
    }

    register(spark, new_rows).write.parquet(str(tmp_path / "landing"))
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "landing"), raw_table.read().schema
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(tables, "republish", Mock(side_effect=RuntimeError("stopped")))
        tables.stream_published_sales(
            stream_df, warehouse, communes_df
        ).awaitTermination()
    tables.stream_published_sales(stream_df, warehouse, communes_df).awaitTermination()

    assert collect_sorted_rows(raw_table.read()) == collect_sorted_rows(
        register(spark, initial_rows + new_rows)
    )
    assert collect_sorted_rows(
        with_freshness(published_table),
        "id_mutation",
        "total_surface",
        "prix_m2_knn_5",
        "a_jour_au",
    ) == [
        ("a", 150, 2000, date(2024, 4, 1)),
        ("neighbour", 50, 100_000 / 150, date(2024, 4, 1)),
        ("new", 50, None, date(2021, 10, 1)),
        ("untouched", 50, None, date(2021, 10, 1)),
    ]
    assert unchanged_files and unchanged_files < set(
        published_table.read().inputFiles()
    )
