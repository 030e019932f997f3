"""Tests for scalar functions: numbers, dates, codes, tags and projections."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from hexastat.functions import codes, geometry, parsing, projection, sphere
from hexastat.functions.expressions import text_literal
from tests.support import create_df, make_ring, shape, square, create_string_df

CASES = {
    parsing.number: {
        " -12.50 ": -12.5,
        "007": 7.0,
        "999999999999": 999999999999.0,
        **dict.fromkeys(
            [
                "1000000000000",
                "1e5",
                "+3",
                ".5",
                "5.",
                "1,5",
                "NaN",
                "12\n",
                "\t12",
                "73 m²",
                "",
                None,
            ]
        ),
    },
    parsing.french_number: {
        "21660": Decimal("21660"),
        "-14,8": Decimal("-14.8"),
        "0,0000005": Decimal("0.000001"),
        **dict.fromkeys(["s", "ns", "so", "nd", "1,2,3", None]),
    },
    parsing.rounded_number: {
        "2.5": 3,
        "-2.5": -3,
        "2.4" + "9" * 40: 2,
        "805.0": 805,
        "999999999999.5": 10**12,
        "1,25": None,
    },
    parsing.integer: {
        " 2": 2,
        "2147483647": 2147483647,
        "2147483648": None,
        "1.0": None,
    },
    parsing.iso_date: {
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            [
                "2021-02-30",
                "2021-2-3",
                "2021-02-03T10:00",
                "14/03/2014",
                "0000-01-01",
                " 2021-02-03",
                None,
            ]
        ),
    },
    parsing.uri_tags: {
        "http://a/b#Musee|http://c/Musee|http://c/Art": ["Art", "Musee"],
        "#first|a/|plain|a\nb/last": ["", "#first", "last", "plain"],
        "": [""],
        None: None,
    },
    codes.padded: {
        "1400": "01400",
        "2A004": "2A004",
        "750012": "75001",
        "": "00000",
        None: None,
    },
    codes.postal_department: {
        "01400": "01",
        "20000": "2A",
        "20167": "2A",
        "20200": "2B",
        "97133": "977",
        "97150": "978",
        "98799": "989",
        "97400": "974",
        "75001": "75",
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    df = create_string_df(spark, "text", [(text,) for text in CASES[function]])
    assert dict(df.select("text", function("text")).collect()) == CASES[function]


def test_missing_split_part_is_null_and_empty_part_is_preserved(spark):
    df = create_string_df(spark, "text", [("01400#Ville#x",), ("01400",), ("01400#",)])
    assert [row[0] for row in df.select(parsing.piece("text", "#", 2)).collect()] == [
        "Ville",
        None,
        "",
    ]


def test_text_literal_round_trips_special_characters(spark):
    values = ["it's", "a\\", "${spark.app.name}", "line\nbreak", "`é😀%_", ""]
    assert list(spark.range(1).selectExpr(*map(text_literal, values)).first()) == values


def test_point_requires_both_coordinates(spark):
    points_df = create_df(
        spark, "a double, b double", [(3.5, 46.0), (3.5, None)]
    ).withColumn("p", geometry.point("a", "b"))
    assert [row[0] for row in points_df.select(geometry.point_ewkt("p")).collect()] == [
        "SRID=4326;POINT(3.5 46.0)",
        None,
    ]


def test_outline_measures_ignore_winding_and_subtract_holes(spark):
    shapes = [(shape([square(0, 0, 3)[::-1], square(1, 1)], [square(5, 5)]),), (None,)]
    measures_df = create_df(spark, f"s {geometry.OUTLINE_TYPE}", shapes).withColumns(
        geometry.outline_measures("s")
    )
    assert [tuple(row) for row in measures_df.drop("s").collect()] == [
        (9.0, 20.0, 2, 1),
        (None,) * 4,
    ]


def test_geometry_serializes_to_ewkt(spark):
    triangle_df = create_df(
        spark,
        f"s {geometry.OUTLINE_TYPE}",
        [(shape([make_ring((0, 0), (1, 0), (0, 1))]),)],
    )
    (ewkt,) = triangle_df.select(geometry.outline_ewkt("s")).first()
    assert ewkt == "SRID=2154;MULTIPOLYGON(((0.0 0.0,1.0 0.0,0.0 1.0,0.0 0.0)))"


def test_projection_round_trip(spark):
    points = [
        (3.0, 46.5),
        (-10.0, 41.0),
        (11.0, 52.0),
        (2.35, 48.85),
        (0.0, 0.0),
        (46.5, 3.0),
    ]
    projected_df = create_df(spark, "lon double, lat double", points).withColumns(
        projection.to_lambert_93("lon", "lat")
    )
    projected_df = projected_df.withColumn(
        "p", geometry.point("x", "y", geometry.LAMBERT_93)
    )
    actual = projected_df.select(
        "x", "y", projection.longitude_of("p"), projection.latitude_of("p")
    ).collect()
    assert actual[0][:2] == pytest.approx((700_000, 6_600_000), abs=1e-6)
    for row, point in zip(actual[:4], points):
        assert row[2:] == pytest.approx(point, abs=1e-9)
    assert [tuple(row) for row in actual[4:]] == [(None,) * 4] * 2


def test_unsupported_coordinate_system_is_rejected(spark):
    shapes_df = create_df(
        spark, f"s {geometry.OUTLINE_TYPE}", [(shape([square(0, 0)], srid=3857),)]
    )
    for conversion in (projection.outline_in_degrees, projection.require_lambert_93):
        with pytest.raises(SparkRuntimeException, match="EPSG:3857"):
            shapes_df.select(conversion("s")).collect()


def test_arc_to_chord_round_trip(spark):
    chords_df = create_df(
        spark,
        "chord double",
        [(sphere.arc_to_chord(metres),) for metres in (0.0, 200.0, 2e7)] + [(None,)],
    )
    assert [
        row[0] for row in chords_df.select(sphere.chord_to_arc("chord")).collect()
    ] == pytest.approx([0, 200, 2e7, None])
