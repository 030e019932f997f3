"""Split a zipped polygon shapefile into blocks of records and decode them.

Binary layouts follow the ESRI Shapefile Technical Description (1998) and the dBASE III table format.
"""

import codecs
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hexastat.kernels.rings import assemble_polygons

_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_NUMBER_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}


class Field(NamedTuple):
    """An attribute's name, Spark type and byte offsets within a record."""

    name: str
    data_type: str
    start: int
    end: int


class ShapefileSchema(NamedTuple):
    """The fields, text encoding and projection definition shared by all archives of a table."""

    fields: list[Field]
    encoding: str
    projection: str


class ShapefileArchive:
    """Reader for the first shapefile in a zip archive."""

    def __init__(self, file: BinaryIO):
        self._zip = zipfile.ZipFile(file)
        self._names = {
            name.lower(): name
            for name in self._zip.namelist()
            if not name.startswith("__MACOSX/")
        }
        self._stem = next(
            (name[:-4] for name in self._names if name.endswith(".shp")), None
        )
        if self._stem is None:
            raise ValueError("The archive holds no .shp file")

    def text(self, extension: str) -> str:
        """Read a small sidecar file, or return an empty string if it is missing."""
        name = self._names.get(self._stem + extension)
        return self._zip.read(name).decode("latin-1").strip() if name else ""

    def encoding(self) -> str:
        """Return the text encoding declared in the .cpg file, or the format's default of Latin-1."""
        declared = self.text(".cpg") or "latin-1"
        return codecs.lookup(f"cp{declared}" if declared.isdigit() else declared).name

    def fields(self) -> list[Field]:
        """Return the attribute fields in table order."""
        with self._open(".dbf") as dbf_file:
            return _read_table_header(dbf_file)[2]

    def layout(self) -> ShapefileSchema:
        """Return the schema, reading only the zip directory, the .dbf header and small sidecar files."""
        return ShapefileSchema(self.fields(), self.encoding(), self.text(".prj"))

    def blocks(self, block_bytes: int) -> Iterator[tuple[list[bytes], list[bytes]]]:
        """Yield raw attribute and shape records in blocks of about `block_bytes`, skipping deleted records."""
        with self._open(".dbf") as dbf_file, self._open(".shp") as shp_file:
            record_count, record_length, _ = _read_table_header(dbf_file)
            _read_exactly(shp_file, 100)
            records, shapes, num_bytes = [], [], 0
            for _ in range(record_count):
                record = _read_exactly(dbf_file, record_length)
                shape = _read_exactly(
                    shp_file, 2 * struct.unpack(">4xi", _read_exactly(shp_file, 8))[0]
                )
                if not record.startswith(b"*"):
                    records.append(record)
                    shapes.append(shape)
                    num_bytes += len(record) + len(shape)
                if num_bytes >= block_bytes:
                    yield records, shapes
                    records, shapes, num_bytes = [], [], 0
            if shp_file.read(1):
                raise ValueError("The shapefile has more shapes than attribute records")
            yield records, shapes

    def _open(self, extension: str) -> BinaryIO:
        return self._zip.open(self._names[self._stem + extension])


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) != size:
        raise ValueError("The shapefile is cut short")
    return content


def _read_table_header(dbf_file: BinaryIO) -> tuple[int, int, list[Field]]:
    record_count, header_length, record_length = struct.unpack(
        "<4xIHH20x", _read_exactly(dbf_file, 32)
    )
    descriptors = _read_exactly(dbf_file, header_length - 32)
    fields, offset = [], 1
    while descriptors[32 * len(fields)] != 0x0D:
        name, type_code, width, decimals = struct.unpack_from(
            "<11sc4xBB", descriptors, 32 * len(fields)
        )
        numeric_type = "double" if decimals else "int" if width < 10 else "bigint"
        data_type = {
            b"N": numeric_type,
            b"F": "double",
            b"D": "date",
            b"L": "boolean",
        }.get(type_code, "string")
        fields.append(
            Field(
                name.partition(b"\0")[0].decode("latin-1"),
                data_type,
                offset,
                offset + width,
            )
        )
        offset += width
    return record_count, record_length, fields


def decode_attribute(records: pa.Array, field: Field, encoding: str) -> pa.Array:
    """Decode one field from all records. Blank values become null, and unparseable values raise an error."""
    text = pc.utf8_rtrim(
        _decode_text(pc.binary_slice(records, field.start, field.end), encoding), " \0"
    )
    if field.data_type == "string":
        return _nullify_placeholders(text, " ")
    text = _nullify_placeholders(pc.utf8_trim_whitespace(text), " *?")
    if field.data_type == "boolean":
        return pc.match_substring_regex(text, "^[TtYy]$")
    if field.data_type == "date":
        iso_dates = pc.replace_substring_regex(
            _nullify_placeholders(text, "0"), r"^(\d{4})(\d\d)(\d\d)$", r"\1-\2-\3"
        )
        return iso_dates.cast(pa.date32())
    return pc.utf8_ltrim(text, "+").cast(_NUMBER_TYPES[field.data_type])


def _decode_text(values: pa.Array, encoding: str) -> pa.Array:
    if encoding == "utf-8":
        return values.cast(pa.string())
    # Arrow only supports UTF-8, so decode each distinct value in Python.
    encoded = values.dictionary_encode()
    return pa.array(
        [value.decode(encoding) for value in encoded.dictionary.to_pylist()],
        pa.string(),
    ).take(encoded.indices)


def _nullify_placeholders(text: pa.Array, placeholder_chars: str) -> pa.Array:
    return pc.if_else(pc.equal(pc.utf8_trim(text, placeholder_chars), ""), None, text)


def decode_polygons(shape: bytes) -> list[list[np.ndarray]]:
    """Decode a shape record into polygons, grouping holes with their enclosing shells. Z and M values are ignored."""
    (shape_type,) = struct.unpack_from("<i", shape)
    if shape_type == _NULL_SHAPE:
        return []
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"Shape type {shape_type} is not a polygon")
    ring_count, vertex_count = struct.unpack_from("<ii", shape, 36)
    ring_offsets = np.frombuffer(shape, "<i4", ring_count, 44)
    vertices = np.frombuffer(shape, "<c16", vertex_count, 44 + 4 * ring_count)
    return assemble_polygons(
        np.split(vertices, ring_offsets)[1:], shells_clockwise=True
    )
