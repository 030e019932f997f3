"""Tests for the source readers and the loader. All file contents are synthetic, including the corrupted ones."""

import gzip
import json
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hexastat.kernels.shapefile import Field, decode_attribute
from hexastat.sources.conform import plain_name
from hexastat.sources.loader import Source, load, read_manifest
from hexastat.sources.shapefiles import read_shapefiles, parse_srid
from hexastat.sources.text_files import read_csv, read_json_records
from hexastat.storage.warehouse import RAW
from tests.shapefiles import write_archive
from tests.support import shape, square


def written(directory, filename, text):
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_preserves_raw_values(spark, tmp_path, line_end):
    lines = [
        '\N{BYTE ORDER MARK}code;"nom. complet"',
        "01004; é😀 ",
        '"";',
        '#1;"a;""b""\r\nc\rd\n"',
        "a\\;\\N",
        "a\\;\\N",
    ]
    df = read_csv(
        spark, written(tmp_path, "a.csv", line_end.join(lines) + line_end), ";"
    )
    assert df.dtypes == [("code", "string"), ("nom. complet", "string")]
    assert list(map(tuple, df.collect())) == [
        ("01004", " é😀 "),
        ("", None),
        ("#1", 'a;"b"\r\nc\rd\n'),
        *[("a\\", "\\N")] * 2,
    ]


def test_read_csv_supports_gzip_with_and_without_multiline(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b'code,ligne_5,point\n"69381",,"45.77,4.82"\n')
    )
    for multiline in (True, False):
        assert tuple(read_csv(spark, str(tmp_path), multiline=multiline).first()) == (
            "69381",
            None,
            "45.77,4.82",
        )


@pytest.mark.parametrize("record", ["1,2,3", "1", '"1"x,2', '"1\n2",3,4', '1,"x\n2,"y'])
def test_malformed_csv_fails(spark, tmp_path, record):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, written(tmp_path, "a.csv", f"a,b\n{record}\n")).collect()


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("records", ['"1,2\n', '1,"x\n2,y\n3,z\n', '1,"x\ny"\n2,"z""'])
def test_unterminated_quote_fails_the_load(tmp_path, warehouse, records, multiline):
    source = Source(
        written(tmp_path, "a.csv", f"a,b\n{records}"), "csv", csv_multiline=multiline
    )
    with pytest.raises(ValueError, match="never closed"):
        load({"broken": source}, warehouse)
    assert warehouse.table_names(RAW) == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_column_csv_preserves_null_records(spark, tmp_path, line_end):
    for name in ("a.csv", "b.csv"):
        written(
            tmp_path,
            name,
            line_end.join(["code", "", '""', '"x\n\ny"', " ", "z", "", ""]),
        )
    assert Counter(
        row.code for row in read_csv(spark, str(tmp_path)).collect()
    ) == Counter([None, "", "x\n\ny", " ", "z", None] * 2)


def test_large_csv_without_quoted_newlines_is_split_into_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    df = read_csv(session, written(tmp_path, "a.csv", "a,b\n" + '1,"x,\ry"\n' * 1000))
    assert df.select(F.spark_partition_id()).distinct().count() > 5
    assert list(map(tuple, df.collect())) == [("1", "x,\ry")] * 1000


def test_mismatched_csv_headers_are_rejected(spark, tmp_path):
    written(tmp_path, "a.csv", "a,b\n1,2\n")
    written(tmp_path, "b.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_read_json_preserves_raw_values(spark, tmp_path):
    document = """[
        {"code": "01", "population": 805.00, "postaux": ["09", "01"]},
        {"population": 805, "rang": true}
    ]
    """
    assert [
        row.asDict()
        for row in read_json_records(
            spark, written(tmp_path, "a.json", document)
        ).collect()
    ] == [
        {"code": "01", "population": "805.00", "postaux": ["09", "01"], "rang": None},
        {"code": None, "population": "805", "postaux": None, "rang": "true"},
    ]


@pytest.mark.parametrize(
    "document",
    [
        '[{"a": 1}, {"a": ',
        '[{"a": 1} {"a": 2}]',
        '{"a": 1}\n{"a": 2}\n',
        '[{"a": 1}]\n[{"a": 2}]',
        '[{"a": 1}], {"a": 2}]',
        '[{"a": 1}] garbage ]',
        '[{"a": 1}], "first": [{"a": 2}]',
        '[{"a": 1}]} [{"a": 2}]',
    ],
)
def test_malformed_json_fails(spark, tmp_path, document):
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json_records(spark, written(tmp_path, "a.json", document)).collect()


def test_read_shapefiles_casts_attributes_and_assigns_holes_to_shells(spark, tmp_path):
    outer_shell = square(0, 0, 9)[::-1]
    outer_hole = square(1, 1, 7)
    inner_shell = square(2, 2, 5)[::-1]
    inner_hole = square(3, 3)
    fields = [
        ("NOM", "C", 12, 0),
        ("POP", "N", 6, 0),
        ("PART", "N", 6, 2),
        ("JOUR", "D", 8, 0),
        ("CHEF", "L", 1, 0),
    ]
    records = [
        (
            " Cœur",
            "12",
            "0.50",
            "20240101",
            "T",
            [inner_hole, outer_shell, inner_shell, outer_hole],
        ),
        ("removed", "", "", "", "", [outer_shell]),
        ("", "******", "", "", "?", []),
    ]
    write_archive(tmp_path / "a.zip", fields, records, encoding="1252", deleted=[1])
    populated_row, null_row = (
        list(row.asDict(True).values())
        for row in read_shapefiles(spark, str(tmp_path)).orderBy("POP").tail(3)[::-1]
    )
    assert populated_row == [
        " Cœur",
        12,
        0.5,
        date(2024, 1, 1),
        True,
        shape([outer_shell, outer_hole], [inner_shell, inner_hole]),
    ]
    assert null_row == [None] * 6


def test_shapefile_archives_must_exist_and_share_a_schema(spark, tmp_path):
    directory = tmp_path / "régions à 100%"
    directory.mkdir()
    with pytest.raises(ValueError, match="at least one archive"):
        read_shapefiles(spark, str(directory))
    for name in "ab":
        write_archive(
            directory / f"{name}.zip",
            [("NOM", "C", 12, 0)],
            [(name, [square(0, 0)[::-1]])] * 500,
        )
    assert Counter(
        row.NOM for row in read_shapefiles(spark, str(directory)).collect()
    ) == {"a": 500, "b": 500}
    write_archive(directory / "c.zip", [("CODE", "C", 12, 0)], [("c", [])])
    with pytest.raises(PythonException, match="same layout"):
        read_shapefiles(spark, str(directory)).collect()


def decode_values(data_type, values, encoding="utf-8"):
    records = pa.array(
        [b" " + value.encode(encoding).ljust(12) + b"next" for value in values],
        pa.binary(),
    )
    return decode_attribute(
        records, Field("name", data_type, 1, 13), encoding
    ).to_pylist()


@pytest.mark.parametrize("encoding", ["utf-8", "cp1252"])
@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("string", {" Cœur": " Cœur", "": None, "a\0\0": "a", "*": "*"}),
        ("int", {"    -12": -12, "+007": 7, "0": 0, "****": None}),
        ("bigint", {"123456789012": 123456789012, "": None}),
        ("double", {" 1.5e+003": 1500.0, ".5": 0.5, "2.": 2.0, "*": None}),
        ("date", {"20240229": date(2024, 2, 29), "00000000": None, "": None}),
        ("boolean", {"y": True, "F": False, "?": None}),
    ],
)
def test_decode_attribute_parses_all_value_formats(data_type, expected, encoding):
    assert decode_values(data_type, expected, encoding) == list(expected.values())
    assert decode_values(data_type, [], encoding) == []


@pytest.mark.parametrize(
    ("data_type", "value"), [("int", "1 2"), ("double", "1,5"), ("date", "20230229")]
)
def test_decode_attribute_rejects_malformed_values(data_type, value):
    with pytest.raises(ValueError):
        decode_values(data_type, [value])


def test_srid_is_parsed_from_projection_wkt():
    assert parse_srid('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984"]]') == 4326
    assert (
        parse_srid(
            'PROJCS["x",GEOGCS["WGS 84",AUTHORITY["EPSG","4326"]],AUTHORITY["EPSG","3857"]]'
        )
        == 3857
    )
    with pytest.raises(ValueError, match="Unknown"):
        parse_srid('PROJCS["WGS_1984_UTM_Zone_20N",GEOGCS["GCS_WGS_1984"]]')


def test_loader_skips_resumes_and_reloads_failed_sources(spark, tmp_path, warehouse):
    written(tmp_path, "sample.csv", "a\n")
    written(tmp_path, "empty.json", "[]")
    written(tmp_path, "full.csv", "a;b\n1;2\n1;2;3\n")
    entries = {
        "sample": {"storage_path": "sample.csv", "file_format": "csv"},
        "empty": {
            "storage_path": "empty.json",
            "file_format": "json",
            "db_schema": "other",
        },
        "full": {
            "storage_path": str(tmp_path / "full.csv"),
            "file_format": "csv",
            "csv_delimiter": ";",
            "production": True,
        },
    }
    manifest = read_manifest(
        spark, written(tmp_path, "manifest.json", json.dumps(entries))
    )

    assert load(manifest, warehouse) == {
        "sample": "loaded",
        "empty": "loaded",
        "full": "skipped",
    }
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(manifest, warehouse, production=True)
    written(tmp_path, "full.csv", "a;b\n1;2\n1;2\n")
    assert load(manifest, warehouse, production=True) == {
        "sample": "present",
        "empty": "present",
        "full": "loaded",
    }
    assert set(load(manifest, warehouse).values()) == {"present"}
    assert [
        warehouse.table(name, source.db_schema).read().count()
        for name, source in manifest.items()
    ] == [0, 0, 2]
    assert warehouse.table("sample", RAW).version().number == 1


def test_example_manifest_is_valid(spark):
    pytest.importorskip("yaml")
    examples_dir = Path(__file__).parents[1] / "examples"
    census = read_manifest(spark, str(examples_dir / "manifest.yml"))["logement_2020"]
    assert census == Source(
        f"{examples_dir}/recensement/logement.csv",
        "csv",
        ";",
        csv_multiline=False,
        production=True,
    )


def test_unsupported_format_is_rejected():
    with pytest.raises(ValueError, match="Unsupported format"):
        Source("a.xlsx", "excel")


def test_headers_are_normalized_to_snake_case():
    assert [
        plain_name(name) for name in ("Code_métier_BMO", "Id SCoT", "_geopoint")
    ] == [
        "code_metier_bmo",
        "id_scot",
        "geopoint",
    ]
