"""A file-based warehouse with one directory per schema and one subdirectory per table."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hexastat.concurrency import map_concurrently
from hexastat.storage.files import Location
from hexastat.storage.scratch import get_shared_folder
from hexastat.storage.table import Table

WAREHOUSE_SETTING = "spark.hexastat.warehouse"

# Warehouse layers: raw data, intermediate tables and published tables for analysts.
RAW = "sources"
INTERMEDIATE = "intermediaires"
PUBLISHED = "prepare"


class Warehouse:
    """Tables stored as `<root>/<schema>/<table>`; a schema is created with its first table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Warehouse":
        """Return the session's configured warehouse, or a new one in the shared directory if none is set."""
        root = spark.conf.get(WAREHOUSE_SETTING, None)
        return cls(spark, root) if root else cls.new(spark)

    @classmethod
    def new(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty, timestamped warehouse in the shared directory. Unlike scratch data, it persists after exit."""
        return cls(
            spark,
            f"{get_shared_folder(spark)}/hexastat-warehouses/{_generate_timestamped_name()}",
        )

    def table(self, name: str, schema: str = PUBLISHED) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        for identifier in (schema, name):
            if not identifier or "/" in identifier or identifier.startswith((".", "_")):
                raise ValueError(f"Not a valid schema or table name: {identifier!r}")
        return Table(self.spark, f"{self.root}/{schema}/{name}")

    def write_all(
        self, tables: Mapping[str, DataFrame], schema: str = PUBLISHED
    ) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames read back from storage, keyed by table name."""
        written_dfs = map_concurrently(
            self.spark,
            lambda name: self.table(name, schema).write(tables[name]).read(),
            tables,
        )
        return dict(zip(tables, written_dfs))

    def schemas(self) -> list[str]:
        """List the top-level directories that may contain tables."""
        return _list_visible_names(Location(self.spark, self.root))

    def table_names(self, schema: str = PUBLISHED) -> list[str]:
        """List the committed tables in a schema."""
        names = _list_visible_names(Location(self.spark, f"{self.root}/{schema}"))
        return [name for name in names if self.table(name, schema).exists()]

    def export_folder(self, name: str) -> str:
        """Return a new timestamped directory path for exports to external tools."""
        return f"{self.root}/exports/{name}/{_generate_timestamped_name()}"


def _list_visible_names(directory: Location) -> list[str]:
    return [name for name in directory.names() if not name.startswith((".", "_"))]


def _generate_timestamped_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame, name: str, schema: str = PUBLISHED, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a table in the session's warehouse and return it read back from storage."""
    return (
        Warehouse.of_session(df.sparkSession)
        .table(name, schema)
        .write(df, partition_by)
        .read()
    )
