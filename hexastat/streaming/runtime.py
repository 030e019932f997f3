"""Structured Streaming sources and sinks.

Public datasets receive corrections years later, so streams have no watermark and never drop late data. By default,
a stream processes the available data and stops. Rerun it or set a trigger interval to process new files.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hexastat.session import UNSORTED_WRITE_SETTINGS, defaults
from hexastat.sources.text_files import (
    TEXT_SENTINEL,
    csv_options,
    text_schema,
    find_unbalanced_quote_lines,
)
from hexastat.storage.table import Table

FILES_PER_BATCH = 1000

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(path)
    )


def read_csv_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    delimiter: str = ",",
    files_per_batch: int = FILES_PER_BATCH,
    multiline: bool = True,
) -> DataFrame:
    """Stream CSV files from a directory, reading all columns as strings.

    A header mismatch or an unclosed quote fails the stream before the micro-batch is committed.
    If `multiline` is false, fields cannot contain line breaks, and large files are split across tasks.
    """
    if len(columns) < 2:
        raise ValueError(
            "A stream needs two columns or more: with one, Spark would skip the null records"
        )

    def read_files(schema: StructType, options: Mapping[str, str | bool]) -> DataFrame:
        reader = spark.readStream.schema(schema).options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        return reader.options(**options).csv(path)

    def validate_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, line_count in Counter(
            file for batch in batches for file in batch["file"].to_pylist()
        ).items():
            if line_count % 2 or not multiline:
                raise ValueError(f"{file} is malformed: a quote is never closed")
        return iter(())

    # Read the same files as raw lines for validation. This branch emits no rows; it only fails malformed batches.
    lines_df = read_files(
        text_schema(["value"]),
        {"sep": TEXT_SENTINEL, "quote": "", "lineSep": "\n", "multiLine": multiline},
    )
    parsed_df = read_files(text_schema(columns), csv_options(delimiter, multiline))
    return parsed_df.union(
        find_unbalanced_quote_lines(lines_df).mapInArrow(
            validate_quotes, parsed_df.schema
        )
    )


def append_stream(
    stream_df: DataFrame,
    table: Table,
    partition_by: str,
    interval: str | None = None,
    then: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Append each micro-batch to a table exactly once, and call `then` to update downstream tables.

    The batch ID is committed atomically with the data, so a batch replayed after a restart skips the append and
    only calls `then`. Rows are written to their partition files without sorting.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes().get("batch") != batch_id:
            table.append(batch_df, partition_by, {"batch": batch_id})
        then()

    with defaults(stream_df.sparkSession, UNSORTED_WRITE_SETTINGS):
        return _start_query(
            stream_df.writeStream.foreachBatch(write_batch), table.path, interval
        )


def upsert_stream(
    updates_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    deleted: str | None = None,
    interval: str | None = None,
    small_state: bool = False,
) -> StreamingQuery:
    """Upsert only the changed rows of a streaming aggregation into a table after each micro-batch.

    Each row holds the full aggregate for its key rather than a delta, so replaying a batch is idempotent.
    State is stored on disk in RocksDB unless `small_state` is set or the session configures a state store provider.
    There is one state store per shuffle partition for the life of the stream, so tune that count before the first run.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, keys, deleted, {"batch": batch_id})

    with defaults(
        updates_df.sparkSession, {} if small_state else _ROCKSDB_STATE_STORE_CONFIG
    ):
        return _start_query(
            updates_df.writeStream.outputMode("update").foreachBatch(write_batch),
            table.path,
            interval,
        )


def _start_query(
    writer: DataStreamWriter, table_path: str, interval: str | None
) -> StreamingQuery:
    # Store the checkpoint under the target table so a restart recovers its offsets and state automatically.
    writer = writer.option("checkpointLocation", f"{table_path}/_stream")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
