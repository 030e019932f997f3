"""Geometry I/O as newline-delimited GeoJSON (RFC 7946), which GIS tools can open and Spark can write in parallel."""

from pyspark.sql import DataFrame, SparkSession

from hexastat.functions.expressions import quoted
from hexastat.functions.geometry import WGS84, orient_rings, make_outline
from hexastat.functions.projection import outline_in_degrees


def write_features(
    df: DataFrame, geom_col: str, path: str, folder_by: str | None = None
) -> None:
    """Write one feature per line to a new directory, with `geom_col` in degrees and other columns as properties.

    Exterior rings are counter-clockwise and holes are clockwise. Output is partitioned by `folder_by`, if given.
    """
    properties = ", ".join(quoted(name) for name in df.columns if name != geom_col)
    coordinates = f"transform({geom_col}.polygons, p -> transform(p, r -> transform(r, v -> array(v.x, v.y))))"
    features_df = (
        df.withColumn(geom_col, orient_rings(geom_col))
        .withColumn(geom_col, outline_in_degrees(geom_col))
        .selectExpr(
            "'Feature' AS type",
            f"struct({properties}) AS properties",
            f"named_struct('type', 'MultiPolygon', 'coordinates', coalesce({coordinates}, array())) AS geometry",
            *filter(None, [folder_by]),
        )
    )
    features_df.write.save(path, "json", partitionBy=folder_by, ignoreNullFields=False)


def read_features(
    spark: SparkSession, path: str, properties_ddl: str, geom_col: str
) -> DataFrame:
    """Read MultiPolygon features into the columns declared in `properties_ddl`, plus the geometry as `geom_col`."""
    schema = f"properties struct<{properties_ddl}>, geometry struct<coordinates: array<array<array<array<double>>>>>"
    vertex = "named_struct('x', v[0], 'y', v[1])"
    polygons = f"transform(geometry.coordinates, p -> transform(p, r -> transform(r, v -> {vertex})))"
    features_df = spark.read.json(path, schema, mode="FAILFAST")
    return features_df.select(
        "properties.*", make_outline(polygons, str(WGS84)).alias(geom_col)
    )
