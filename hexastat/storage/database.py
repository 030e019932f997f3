"""Publish tables to a relational database over JDBC, for analysts and GIS tools."""

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from hexastat.functions.expressions import quoted
from hexastat.functions.geometry import make_outline, outline_ewkt, point_ewkt

DATABASE_SETTING = "spark.hexastat.jdbc.url"

# PostgreSQL silently truncates identifiers to this length.
MAX_NAME_BYTES = 63

MAX_COPY_ATTEMPTS = 3

# Per-schema metadata table that stores the checksum of each completed copy.
_COPIES = "hexastat_copies"

_EMBEDDED_URL = "jdbc:derby:memory:hexastat;create=true"


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, connection properties such as `user`, and a concurrent writer limit."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_writers: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured on the session, falling back to embedded Derby in local mode."""
        if url := spark.conf.get(DATABASE_SETTING, None):
            return cls(spark, url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {DATABASE_SETTING}: executors cannot see a database embedded in this process"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, _EMBEDDED_URL)

    def replace_table(self, df: DataFrame, schema: str, name: str) -> None:
        """Create or replace a table, serializing geometries as EWKT and other nested values as JSON.

        Rows are written to a staging table that is renamed only after its row count is validated, so readers never
        see partial data. If an executor is lost just after a task commits, the retried task writes duplicates.
        The row count check detects this and the copy is retried.
        """
        self._copy(df, schema, name, *_compute_fingerprint(df))

    def publish_raw_tables(
        self, tables: Mapping[str, DataFrame], schema: str
    ) -> dict[str, str]:
        """Publish raw tables using `cast_raw_to_strings` and return a status per table: `copied` or `present`.

        A table is `present` if its recorded checksum and current row count both match the source. Incomplete
        or stale tables are replaced.
        """
        statuses = {}
        for name, df in tables.items():
            row_count, checksum = _compute_fingerprint(df)
            is_up_to_date = (
                self._recorded_checksum(schema, name) == checksum
                and self._count(schema, name) == row_count
            )
            if not is_up_to_date:
                self._copy(cast_raw_to_strings(df), schema, name, row_count, checksum)
            statuses[name] = "present" if is_up_to_date else "copied"
        return statuses

    def read_table(
        self, schema: str, name: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table with one partition per SQL condition in `predicates`. The conditions must be disjoint."""
        return self.spark.read.jdbc(
            self.url,
            _quote_identifier(schema, name),
            predicates=predicates or None,
            properties=dict(self.properties),
        )

    def _count(self, schema: str, name: str) -> int:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT count(*) FROM {_quote_identifier(schema, name)}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _copy(
        self, df: DataFrame, schema: str, name: str, expected_count: int, checksum: str
    ) -> None:
        serialized = _serialize_nested_columns(df).toDF(
            *truncate_column_names(df.columns)
        )
        writer = serialized.write.option("numPartitions", self.max_writers)
        with self._transaction() as connection:
            if not connection.getMetaData().getSchemas(None, schema).next():
                _execute(connection, f"CREATE SCHEMA {_quote_identifier(schema)}")
            if not _table_exists(connection, schema, _COPIES):
                columns = "table_name VARCHAR(255), checksum VARCHAR(64)"
                _execute(
                    connection,
                    f"CREATE TABLE {_quote_identifier(schema, _COPIES)} ({columns})",
                )
        for _ in range(MAX_COPY_ATTEMPTS):
            staging_table = f"draft_{uuid.uuid4().hex}"
            try:
                writer.jdbc(
                    self.url,
                    _quote_identifier(schema, staging_table),
                    properties=dict(self.properties),
                )
                if self._count(schema, staging_table) == expected_count:
                    self._promote(schema, staging_table, name, checksum)
                    return
            finally:
                with self._transaction() as connection:
                    _drop_table_if_exists(connection, schema, staging_table)
        raise RuntimeError(
            f"{schema}.{name} was left as it was: no copy had the {expected_count} rows that were sent"
        )

    def _promote(
        self, schema: str, staging_table: str, name: str, checksum: str
    ) -> None:
        with self._transaction() as connection:
            _drop_table_if_exists(connection, schema, name)
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith("jdbc:derby:")
                else "ALTER TABLE {} RENAME TO {}"
            )
            _execute(
                connection,
                rename_sql.format(
                    _quote_identifier(schema, staging_table), _quote_identifier(name)
                ),
            )
            _execute(
                connection,
                f"DELETE FROM {_quote_identifier(schema, _COPIES)} WHERE table_name = ?",
                name,
            )
            _execute(
                connection,
                f"INSERT INTO {_quote_identifier(schema, _COPIES)} VALUES (?, ?)",
                name,
                checksum,
            )

    def _recorded_checksum(self, schema: str, name: str) -> str | None:
        with self._transaction() as connection:
            if not (
                _table_exists(connection, schema, _COPIES)
                and _table_exists(connection, schema, name)
            ):
                return None
            query = f"SELECT checksum FROM {_quote_identifier(schema, _COPIES)} WHERE table_name = ?"
            result_set = _prepare_statement(connection, query, name).executeQuery()
            return result_set.getString(1) if result_set.next() else None

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def truncate_column_names(columns: Sequence[str]) -> list[str]:
    """Truncate column names to the database's identifier limit, raising an error if any collide."""
    names = [
        column.encode()[:MAX_NAME_BYTES].decode(errors="ignore") for column in columns
    ]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Column names collide once cut to {MAX_NAME_BYTES} bytes: {duplicates}"
        )
    return names


def cast_raw_to_strings(df: DataFrame) -> DataFrame:
    """Cast scalar columns to strings to match the source files. Geometry tables keep their attribute types."""
    if {"geom", "srid"} <= set(df.columns):
        return df.withColumn("geom", make_outline("geom", "srid"))
    if "geometry" in df.columns:
        return df
    scalar_columns = [
        column.name
        for column in df.schema
        if not isinstance(column.dataType, StructType | ArrayType | MapType)
    ]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("string") for name in scalar_columns}
    )


def _compute_fingerprint(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a checksum of the schema and data that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted, df.columns))})"
    row_count, hash_sum = df.selectExpr(
        "count(*)", f"sum(cast({row_hash} AS decimal(28, 0)))"
    ).first()
    return row_count, hashlib.sha256(f"{df.dtypes} {hash_sum}".encode()).hexdigest()


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    geometry_serializers = {
        ("x", "y", "srid"): point_ewkt,
        ("srid", "polygons"): outline_ewkt,
    }
    serialized_columns = {}
    for column in df.schema:
        if isinstance(column.dataType, StructType | ArrayType | MapType):
            serialize = geometry_serializers.get(
                tuple(getattr(column.dataType, "names", ())), F.to_json
            )
            serialized_columns[column.name] = serialize(quoted(column.name))
    return df.withColumns(serialized_columns)


def _quote_identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def _prepare_statement(
    connection: JavaObject, statement: str, *params: str
) -> JavaObject:
    prepared = connection.prepareStatement(statement)
    for index, value in enumerate(params, start=1):
        prepared.setString(index, value)
    return prepared


def _execute(connection: JavaObject, statement: str, *params: str) -> None:
    _prepare_statement(connection, statement, *params).executeUpdate()


def _table_exists(connection: JavaObject, schema: str, name: str) -> bool:
    # JDBC metadata lookups treat underscores as wildcards, so check the results for an exact match.
    tables = connection.getMetaData().getTables(None, schema, name, None)
    exists = False
    while tables.next():
        exists |= (tables.getString("TABLE_SCHEM"), tables.getString("TABLE_NAME")) == (
            schema,
            name,
        )
    return exists


def _drop_table_if_exists(connection: JavaObject, schema: str, name: str) -> None:
    if _table_exists(connection, schema, name):
        _execute(connection, f"DROP TABLE {_quote_identifier(schema, name)}")
