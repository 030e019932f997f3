"""Load the files listed in a manifest into raw tables.

A manifest maps each table name to its source:

    dvf_2024:
      storage_path: dvf/2024.csv   # any path Spark can read, absolute or relative to the manifest
      file_format: csv             # csv, json or shape
      csv_delimiter: ","
      db_schema: sources
      production: true             # skipped in sample loads
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hexastat.concurrency import map_concurrently
from hexastat.sources.shapefiles import read_shapefiles
from hexastat.sources.text_files import read_csv, read_json_records
from hexastat.storage.files import Location
from hexastat.storage.warehouse import RAW, Warehouse

FORMATS = ("csv", "json", "shape")

LOADED = "loaded"
PRESENT = "present"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Source:
    """Configuration for one source in a manifest."""

    storage_path: str
    file_format: str
    csv_delimiter: str = ","
    csv_multiline: bool = True
    srid: int | None = None
    db_schema: str = RAW
    production: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"Unsupported format {self.file_format!r} for {self.storage_path}; use one of {FORMATS}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source without transforming its values."""
        if self.file_format == "csv":
            return read_csv(
                spark, self.storage_path, self.csv_delimiter, self.csv_multiline
            )
        if self.file_format == "json":
            return read_json_records(spark, self.storage_path)
        return read_shapefiles(spark, self.storage_path, self.srid)


def read_manifest(spark: SparkSession, path: str) -> dict[str, Source]:
    """Read and validate a JSON or YAML manifest. YAML requires PyYAML."""
    text = Location(spark, path).read_bytes().decode()
    entries = json.loads(text) if path.endswith(".json") else _parse_yaml(text)
    manifest_dir = path[: path.rfind("/") + 1]

    def resolve_path(source_path: str) -> str:
        return (
            source_path
            if source_path.startswith("/") or ":/" in source_path
            else manifest_dir + source_path
        )

    return {
        name: Source(**{**entry, "storage_path": resolve_path(entry["storage_path"])})
        for name, entry in entries.items()
    }


def _parse_yaml(text: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "A YAML manifest needs PyYAML; a .json manifest does not"
        ) from error
    return yaml.safe_load(text)


def load(
    manifest: Mapping[str, Source],
    warehouse: Warehouse,
    production: bool = False,
    overwrite: bool = False,
) -> dict[str, str]:
    """Load each source into its table and return a status per table: `loaded`, `present` or `skipped`.

    Fully loaded tables are left unchanged unless `overwrite` is set. Interrupted or failed loads never count as complete.
    """

    def load_source(name: str) -> str:
        source = manifest[name]
        table = warehouse.table(name, source.db_schema)
        if not overwrite and table.exists():
            return PRESENT
        if source.production and not production:
            return SKIPPED
        table.write(source.read(warehouse.spark))
        return LOADED

    return dict(zip(manifest, map_concurrently(warehouse.spark, load_source, manifest)))
