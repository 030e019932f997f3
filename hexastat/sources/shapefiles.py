"""Read zipped polygon shapefiles into DataFrames of typed attributes and geometries.

Zip archives are not splittable, so a single task extracts the raw records of each one. The records are then
repartitioned before the expensive step of decoding and assembling polygons. Spark limits each archive to 2 GB.
"""

import io
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hexastat.functions.expressions import quoted
from hexastat.functions.geometry import LAMBERT_93, OUTLINE_TYPE, WGS84
from hexastat.kernels.rings import outlines_to_arrow
from hexastat.kernels.shapefile import (
    ShapefileArchive,
    ShapefileSchema,
    decode_attribute,
    decode_polygons,
)
from hexastat.storage.files import Location

GEOMETRY = "geometry"

_BLOCK_BYTES = 8 * 2**20

# Patterns that identify known coordinate systems by the name at the start of a .prj file.
_SRID_BY_PATTERN = {
    r'PROJCS\["[^"]*lambert[-_ ]?93': LAMBERT_93,
    r'GEOGCS\["[^"]*wgs[_ ]?(19)?84': WGS84,
    r'GEOGCS\["[^"]*rgf[_ ]?(19)?93': 4171,
}


def read_shapefiles(
    spark: SparkSession, path: str, srid: int | None = None
) -> DataFrame:
    """Read the first shapefile in each archive at `path` into attribute columns and a `geometry` column.

    The encoding and, unless `srid` is given, the coordinate system are inferred from the first archive's headers.
    An archive with a different layout fails the job that reads it.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    fields, encoding, projection = expected_layout = _read_first_layout(archives, path)
    srid = srid or parse_srid(projection)

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                archive = ShapefileArchive(io.BytesIO(content.as_py()))
                if archive.layout() != expected_layout:
                    raise ValueError(
                        f"All the archives of {path} must have the same layout"
                    )
                for block in archive.blocks(_BLOCK_BYTES):
                    yield pa.record_batch(
                        [pa.array(values, pa.binary()) for values in block],
                        ["record", "shape"],
                    )

    def decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                field.name: decode_attribute(batch["record"], field, encoding)
                for field in fields
            }
            shapes = [decode_polygons(shape) for shape in batch["shape"].to_pylist()]
            yield pa.record_batch(
                {**columns, GEOMETRY: outlines_to_arrow(shapes, srid)}
            )

    schema = ", ".join(
        [
            *(f"{quoted(field.name)} {field.data_type}" for field in fields),
            f"{GEOMETRY} {OUTLINE_TYPE}",
        ]
    )
    return (
        archives.mapInArrow(extract_records, "record binary, shape binary")
        .hint("rebalance")
        .mapInArrow(decode_records, schema)
    )


def _read_first_layout(archives: DataFrame, path: str) -> ShapefileSchema:
    uris = archives.inputFiles()
    if not uris:
        raise ValueError(f"{path} must hold at least one archive")
    with Location(archives.sparkSession, unquote(min(uris))).open() as file:
        return ShapefileArchive(file).layout()


def parse_srid(projection: str) -> int:
    """Parse the EPSG code from .prj text, using its top-level AUTHORITY clause or a known coordinate system name."""
    if authority_match := re.search(
        r'AUTHORITY\["EPSG",\s*"?(\d+)"?\]\s*\]$', projection
    ):
        return int(authority_match.group(1))
    for pattern, srid in _SRID_BY_PATTERN.items():
        if re.match(pattern, projection, re.IGNORECASE):
            return srid
    raise ValueError(
        f"Unknown coordinate system, so an srid must be given: {projection[:80]!r}"
    )
