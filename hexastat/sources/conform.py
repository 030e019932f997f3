"""Conform loaded tables (one per source file, with the publisher's column names) to the raw table schemas."""

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import quoted
from hexastat.operators.joins import union_by_name
from hexastat.sources.raw import RawTables
from hexastat.storage.table import Table
from hexastat.storage.warehouse import RAW, Warehouse

_GEOMETRY_COLUMNS = {"srid": "geometry.srid", "geom": "geometry.polygons"}
_VINTAGE_COLUMNS = {"millesime": r"\1"}

# For each raw table, the name patterns of its loaded parts and the derived columns to add to each part.
# Derived columns are SQL expressions in which \1 refers to the pattern's capture group.
_PART_PATTERNS = {
    "dvf": {r"dvf_(\d{4})": _VINTAGE_COLUMNS, "dvf_flux": {}},
    "dvf_dev": {r"dvf_(\d{4})_dev": _VINTAGE_COLUMNS, "dvf_dev_flux": {}},
    "logement": {"logement_2020": {}},
    "logement_dev": {"logement_2020_dev": {}},
    "logement_valeurs": {"logement_2020_valeurs": {}},
    "cog": {
        "cog_communes": {},
        "cog_(arrondissement|departement|region)s": {
            "type_entite": r"'\1'",
            "codes_postaux": "NULL",
        },
    },
    "contours": {
        "shape_commune_2024": {
            "code": "insee_com",
            "couche": "'commune'",
            **_GEOMETRY_COLUMNS,
        },
        "shape_arrondissement_municipal_2024": {
            "code": "insee_arm",
            "couche": "'arrondissement_municipal'",
            **_GEOMETRY_COLUMNS,
        },
        "shape_iris_2024": {
            "code": "code_iris",
            "couche": "'iris'",
            "nom": "nom_iris",
            **_GEOMETRY_COLUMNS,
        },
    },
    "filosofi": {
        "filosofi_commune_2021": {"niveau": "'commune'"},
        "filosofi_iris_2021": {"niveau": "'iris'"},
    },
    "bmo": {"bmo_2024": {}},
    "seveso": {"seveso_2024": {}},
}

# Source-to-raw column renames, applied after headers are normalized to lowercase ASCII.
_COLUMN_RENAMES = {
    "cog": {
        "type": "type_entite",
        "zone": "code_zone",
        "arrondissement": "code_arrondissement",
        "departement": "code_departement",
        "region": "code_region",
        "cheflieu": "chef_lieu",
        "codespostaux": "codes_postaux",
    },
    "filosofi": {"iris": "codgeo"},
    "logement": {"region": "code_region"},
    "professionels_sante": {"region": "code_region"},
    "seveso": {
        "identifier": "site_identifier",
        "name": "site_name",
        "status": "site_status",
        "type": "site_type",
    },
}

# The only non-string columns in the DVF register.
_REGISTER_TYPES = {"millesime": "int", "date_livraison": "date"}


def plain_name(header: str) -> str:
    """Normalize a header to lowercase ASCII with underscores, e.g. `Code_métier_BMO` to `code_metier_bmo`."""
    unaccented = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
    )
    return re.sub("[^a-z0-9]+", "_", unaccented.lower()).strip("_")


def get_loaded_tables(warehouse: Warehouse) -> RawTables:
    """Return each raw table as the union of its loaded parts. A loaded table with the exact name is used alone."""
    stored_tables = warehouse.table_names(RAW)

    def open_table(name: str) -> DataFrame:
        parts = [
            _conform_part(warehouse.table(table, RAW).read(), name, derived_columns)
            for table, derived_columns in _find_table_parts(name, stored_tables)
        ]
        if not parts:
            raise FileNotFoundError(
                f"The raw table {name} has been neither loaded nor extracted in {warehouse.root}"
            )
        return union_by_name(parts)

    return RawTables(open_table)


def read_conformed_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read one loaded table and conform its columns to the raw table it belongs to."""
    matches = (
        (name, derived_columns)
        for name in _PART_PATTERNS
        for _, derived_columns in _find_table_parts(name, [table])
    )
    return _conform_part(
        warehouse.table(table, RAW).read(), *next(matches, (table, {}))
    )


def get_append_target(warehouse: Warehouse, table_name: str = "dvf") -> Table:
    """Return the table to append to so builds see new rows: `table_name` if it exists, else its `_flux` part."""
    base_table = warehouse.table(table_name, RAW)
    return (
        base_table
        if base_table.exists()
        else warehouse.table(f"{table_name}_flux", RAW)
    )


def _find_table_parts(
    name: str, stored_tables: Sequence[str]
) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield the name and derived column expressions of each stored table that belongs to a raw table."""
    patterns = {name: {}} if name in stored_tables else _PART_PATTERNS.get(name, {})
    for pattern, derived_columns in patterns.items():
        for table in stored_tables:
            if match := re.fullmatch(pattern, table):
                yield table, {
                    column: match.expand(sql) for column, sql in derived_columns.items()
                }


def _conform_part(
    df: DataFrame, name: str, derived_columns: Mapping[str, str]
) -> DataFrame:
    name = name.removesuffix("_dev")
    df = df.toDF(*map(plain_name, df.columns)).withColumnsRenamed(
        _COLUMN_RENAMES.get(name, {})
    )
    df = df.withColumns(
        {column: F.expr(sql) for column, sql in derived_columns.items()}
    ).drop("geometry")
    types = _REGISTER_TYPES if name == "dvf" else {}
    return df.selectExpr(
        *(
            f"cast({c} AS {types[c]}) AS {c}" if c in types else quoted(c)
            for c in df.columns
        )
    )
