"""Build targets: `production` uses nationwide data, and `dev` uses regional extracts of the two large tables."""

from hexastat.sources.conform import get_loaded_tables
from hexastat.sources.raw import RawTables, open_raw_tables
from hexastat.storage.warehouse import RAW, Warehouse

PRODUCTION = "production"
DEV = "dev"
TARGETS = (DEV, PRODUCTION)

# Row filters for the dev extracts: sales in Hérault and census records in Occitanie.
EXTRACT_FILTERS = {"dvf": "code_departement = '34'", "logement": "code_region = '76'"}


def get_project_tables(warehouse: Warehouse, data_dir: str | None = None) -> RawTables:
    """Return the warehouse's loaded raw tables or, if `data_dir` is given, its tables plus the warehouse's extracts."""
    loaded_tables = get_loaded_tables(warehouse)
    if data_dir is None:
        return loaded_tables
    source_tables = open_raw_tables(warehouse.spark, data_dir)
    return RawTables(
        lambda name: (
            loaded_tables[name] if name.endswith("_dev") else source_tables[name]
        ),
        data_dir,
    )


def resolve_source_name(target: str, name: str) -> str:
    """Return `<name>_dev` if the target is `dev` and the raw table has an extract, otherwise `name`."""
    return f"{name}_dev" if target == DEV and name in EXTRACT_FILTERS else name


def get_target_sources(target: str, raw: RawTables) -> RawTables:
    """Return the raw tables for a target, substituting the regional extracts under `dev`."""
    if target not in TARGETS:
        raise ValueError(f"Unknown target {target!r}; use one of {TARGETS}")
    return RawTables(lambda name: raw[resolve_source_name(target, name)], raw.data_dir)


def get_target_warehouse(target: str, warehouse: Warehouse) -> Warehouse:
    """Return the warehouse at `<root>/<target>`, which isolates each target's tables."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/{target}")


def with_extracts(raw: RawTables, warehouse: Warehouse) -> RawTables:
    """Write regional extracts of the full tables as `_dev` raw tables, and return them alongside those in `raw`."""
    extracts = warehouse.write_all(
        {
            f"{name}_dev": raw[name].filter(cond)
            for name, cond in EXTRACT_FILTERS.items()
        },
        RAW,
    )
    return RawTables(
        lambda name: extracts[name] if name in extracts else raw[name], raw.data_dir
    )
