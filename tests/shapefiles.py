"""Write small zipped shapefiles for tests."""

import struct
import zipfile

LAMBERT_93_NAME = 'PROJCS["RGF_1993_Lambert_93",GEOGCS["GCS_RGF_1993"]]'


def write_archive(
    path, fields, records, encoding="UTF-8", projection=LAMBERT_93_NAME, deleted=()
):
    """Write a zipped polygon shapefile.

    Each field is (name, dBASE type, width, decimals). Each record is its string attributes followed by a list of rings.
    """
    shp_records = dbf_records = b""
    for record_index, (*values, rings) in enumerate(records):
        coords = [
            coordinate
            for ring in rings
            for point in ring
            for coordinate in (point["x"], point["y"])
        ]
        offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
        body = struct.pack(
            f"<i32xii{len(offsets)}i{len(coords)}d",
            5,
            len(rings),
            len(coords) // 2,
            *offsets,
            *coords,
        )
        body = body if rings else bytes(4)
        shp_records += struct.pack(">ii", record_index + 1, len(body) // 2) + body
        dbf_records += b"*" if record_index in deleted else b" "
        dbf_records += b"".join(
            value.encode(encoding).ljust(field[2])
            for value, field in zip(values, fields)
        )
    field_descriptors = b"".join(
        struct.pack("<11sc4xBB14x", name.encode(), field_type.encode(), *size)
        for name, field_type, *size in fields
    )
    header = struct.pack(
        "<4xIHH20x",
        len(records),
        33 + len(field_descriptors),
        1 + sum(field[2] for field in fields),
    )
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("layer/FIRST.SHP", bytes(100) + shp_records)
        archive.writestr(
            "layer/FIRST.dbf", header + field_descriptors + b"\r" + dbf_records
        )
        archive.writestr("layer/FIRST.cpg", encoding)
        archive.writestr("layer/FIRST.prj", projection)
        archive.writestr("layer/second.shp", b"")
