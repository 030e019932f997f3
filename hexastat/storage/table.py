"""A versioned Parquet table with atomic commits.

Each change is written to a new directory, then committed by creating a numbered JSON manifest that lists the
table's data directories. An interrupted job leaves the previous version intact, and no files are deleted.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexastat.functions.expressions import quoted
from hexastat.operators.joins import join_null_safe
from hexastat.operators.ranking import top_k_per_group
from hexastat.storage.files import Location

TableMetadata = Mapping[str, Any]

MAX_PENDING_UPSERTS = 16
REWRITE_SHARE = 0.25

# Write directories use Hive-style partition names so Spark can read multiple writes in a single scan.
_WRITE = "table_write"

# The only file visible to a direct Parquet read of the table path, so that read fails instead of mixing versions.
_MARKER_FILE = "read-with-hexastat.txt"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. `notes` records the build, deliveries or batches it reflects."""

    number: int
    schema: dict | None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    partition_by: str | None = None
    keys: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)


class Table:
    """A table stored at `path` that supports a single writer and concurrent readers.

    Write operations accept `notes`, metadata that is committed atomically with the data. It is merged into the
    existing metadata, except on a full overwrite, which replaces it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._writes = f"{path}/_writes"

    def version(self) -> TableVersion | None:
        """Return the latest committed version, or None if the table was never written or has been dropped."""
        latest = self._last_record()
        return latest if latest and latest.schema else None

    def exists(self) -> bool:
        """Return whether the table has a committed version and has not been dropped."""
        return self.version() is not None

    def notes(self) -> dict[str, Any]:
        """Return the latest commit metadata, which restarted jobs use to determine where to resume."""
        version = self.version()
        return version.notes if version else {}

    def read(self) -> DataFrame:
        """Return a snapshot of the latest committed version, unaffected by later writes."""
        version = self._current()
        base_df = self._scan(version.folders, StructType.fromJson(version.schema))
        if not version.upserts:
            return base_df
        changes_df = self._latest_changes(version)
        upserts_df = self._scan(version.upserts, base_df.schema)
        unchanged_df = join_null_safe(
            base_df, upserts_df.select(*version.keys), version.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").drop("_deleted", "_version")
        )

    def write(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        notes: TableMetadata | None = None,
    ) -> "Table":
        """Create or overwrite the table."""
        previous = self._last_record()
        next_number = previous.number + 1 if previous else 1
        folders = self._write_folder(rows, partition_by)
        return self._publish(
            TableVersion(
                next_number,
                rows.schema.jsonValue(),
                folders,
                dict(notes or {}),
                partition_by,
            )
        )

    def append(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        notes: TableMetadata | None = None,
    ) -> "Table":
        """Append rows, casting them to the table schema. `partition_by` applies only when creating the table."""
        previous = self.version()
        if previous is None:
            return self.write(rows, partition_by, notes)
        schema = StructType.fromJson(previous.schema)
        cast_df = rows.select(
            *(
                F.col(quoted(col.name)).cast(col.dataType).alias(col.name)
                for col in schema
            )
        )
        new_folders = self._write_folder(cast_df, previous.partition_by)
        return self._publish(
            _next_version(previous, notes, folders=previous.folders + new_folders)
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Iterable[object],
        notes: TableMetadata | None = None,
    ) -> "Table":
        """Overwrite only the partitions in `values` (dates or numbers), clearing any that have no new rows."""
        previous, values = self._current(), list(values)
        partition_col = previous.partition_by
        if partition_col is None:
            raise ValueError(f"{self.path} is not partitioned")
        if previous.upserts and partition_col not in previous.keys:
            previous = self.compact()._current()
        partition_suffixes = tuple(f"/{partition_col}={value}" for value in values)
        new_folders = self._write_folder(rows, partition_col)
        if not all(folder.endswith(partition_suffixes) for folder in new_folders):
            raise ValueError(
                f"Some rows lie outside the partitions to replace in {self.path}"
            )
        retained_folders = [
            folder
            for folder in previous.folders
            if not folder.endswith(partition_suffixes)
        ]
        is_retained = ~F.col(quoted(partition_col)).isin(values).eqNullSafe(True)
        upserts = previous.upserts and self._write_folder(
            self._latest_changes(previous).filter(is_retained), None
        )
        return self._publish(
            _next_version(
                previous, notes, folders=retained_folders + new_folders, upserts=upserts
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        deleted: str | None = None,
        notes: TableMetadata | None = None,
    ) -> "Table":
        """Upsert one row per key, and delete keys where the boolean column named by `deleted` is true.

        Uses merge-on-read, so only the changes are written. Pending upserts are compacted once there are
        `MAX_PENDING_UPSERTS` of them. The base data is rewritten only if they have reached `REWRITE_SHARE` of its size.
        """
        changes_df = (
            rows.withColumnRenamed(deleted, "_deleted")
            if deleted
            else rows.withColumn("_deleted", F.lit(False))
        )
        previous = self.version()
        if previous is None:
            return self.write(
                changes_df.filter("NOT _deleted").drop("_deleted"), notes=notes
            )
        versioned_df = changes_df.withColumn("_version", F.lit(previous.number + 1))
        upserts = previous.upserts + self._write_folder(versioned_df, None)
        version = _next_version(previous, notes, keys=list(keys), upserts=upserts)
        if len(upserts) < MAX_PENDING_UPSERTS:
            return self._publish(version)
        if self._size(upserts) >= REWRITE_SHARE * self._size(version.folders):
            return self._publish(version).compact()
        return self._publish(
            replace(
                version, upserts=self._write_folder(self._latest_changes(version), None)
            )
        )

    def compact(self) -> "Table":
        """Rewrite the table as a single Parquet directory, applying any pending upserts."""
        version = self._current()
        return self.write(self.read(), version.partition_by, version.notes)

    def drop(self) -> None:
        """Mark the table as dropped. Its files are retained for active readers."""
        self._publish(TableVersion(self._current().number + 1, schema=None))

    def obsolete_folders(self) -> list[str]:
        """List directories from superseded or interrupted writes, safe to delete while no job is using the table."""
        version = self.version()
        referenced = (
            {folder.partition("/")[0] for folder in version.folders + version.upserts}
            if version
            else set()
        )
        names = Location(self.spark, self._writes).names()
        return [
            f"{self._writes}/{name}"
            for name in names
            if name.startswith(_WRITE) and name not in referenced
        ]

    def _last_record(self) -> TableVersion | None:
        manifests = [
            name
            for name in Location(self.spark, f"{self.path}/_versions").names()
            if name.endswith(".json")
        ]
        if not manifests:
            return None
        return TableVersion(
            **json.loads(
                Location(
                    self.spark, f"{self.path}/_versions/{manifests[-1]}"
                ).read_bytes()
            )
        )

    def _current(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return version

    def _latest_changes(self, version: TableVersion) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add("_deleted", "boolean")
            .add("_version", "integer")
        )
        return top_k_per_group(
            self._scan(version.upserts, schema), version.keys, "_version DESC"
        )

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            Location(self.spark, f"{self._writes}/{folder}").size()
            for folder in folders
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._writes)
        df = reader.parquet(*(f"{self._writes}/{folder}" for folder in folders)).drop(
            _WRITE
        )
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def _write_folder(self, rows: DataFrame, partition_by: str | None) -> list[str]:
        if not rows.columns:
            return []
        name = f"{_WRITE}=w{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self._writes}/{name}", partitionBy=partition_by)
        if partition_by is None:
            return [name]
        children = Location(self.spark, f"{self._writes}/{name}").names()
        return [
            f"{name}/{child}"
            for child in children
            if child.startswith(f"{partition_by}=")
        ]

    def _publish(self, version: TableVersion) -> "Table":
        Location(self.spark, f"{self.path}/_versions/{version.number:010}.json").create(
            json.dumps(asdict(version))
        )
        if version.number == 1:
            Location(self.spark, f"{self.path}/{_MARKER_FILE}").create(
                "The last file of _versions names the folders of _writes that make up this table.\n"
            )
        _log.info("Wrote version %d of %s", version.number, self.path)
        return self


def _next_version(
    previous: TableVersion, notes: TableMetadata | None, **changes: object
) -> TableVersion:
    return replace(
        previous,
        number=previous.number + 1,
        notes={**previous.notes, **(notes or {})},
        **changes,
    )
