"""Raw input tables for all models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class RawTables:
    """Lazy table lookup by name, e.g. `raw["dvf"]`. `data_dir` locates tables stored outside a warehouse."""

    def __init__(
        self, open_table: Callable[[str], DataFrame], data_dir: str | None = None
    ):
        self.data_dir = data_dir
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]


def open_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Return the raw tables stored as `<name>.parquet` in `data_dir`."""
    return RawTables(
        lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet"), data_dir
    )
