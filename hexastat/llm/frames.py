"""DataFrame helpers shared by the corpus operators.

Operators append their result columns to the input, replacing any input column of the same name. Temporary
columns use unique names to avoid collisions with the input.
"""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from hexastat.functions.expressions import quoted
from hexastat.llm.kernels.text import chunks, split_words
from hexastat.operators.joins import join_null_safe
from hexastat.storage.scratch import materialize

Value = TypeVar("Value")
Columns = Mapping[str, Any]

# Maximum number of lookup table rows to broadcast.
HOT_KEYS = 20_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_lock = threading.Lock()


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().int % 10**18}"


def select_valid_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `id` and `text`, dropping documents where either is null."""
    texts = docs.select(
        column(id_col).cast("long"), column(text_col).cast("string")
    ).toDF("id", "text")
    return texts.where("id IS NOT NULL AND text IS NOT NULL")


def select_versioned_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Extend `select_valid_texts` with a `version` hash that distinguishes different texts with the same ID."""
    return select_valid_texts(docs, id_col, text_col).withColumn(
        "version", _text_version_hash(F.col("text"))
    )


def _text_version_hash(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query finishes instead of waiting for garbage collection."""
    with _lock:
        is_overridden = (
            spark in _cleanup_ref_counts or spark.conf.get(_SHUFFLE_CLEANUP) == "false"
        )
        if is_overridden:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            _cleanup_ref_counts[spark] -= is_overridden
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, not is_overridden)


def materialize_step(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and delete its shuffle files, so disk holds only one step's shuffles at a time."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df.toDF(*(f"c{i}" for i in range(len(df.columns))))).toDF(
            *df.columns
        )


def broadcast_model(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a model of bounded size. Each worker deserializes it once and reuses its caches across tasks."""
    broadcast_var = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_model() -> Value:
        payload = broadcast_var.value
        if "value" not in payload:
            payload["value"] = cloudpickle.loads(payload.pop("packed"))
        return payload["value"]

    return get_model


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that converts named arrays or lists to a batch with this Spark schema."""
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return lambda cols: pa.record_batch(
        [to_array(cols[field.name], field.type) for field in fields], schema=fields
    )


def make_text_udf(
    compute: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that passes a text column and any extra columns to `compute` in chunks of bounded size."""
    to_batch = _make_batch_builder(schema)

    def process_texts(texts: pa.Array, *args: pa.Array) -> pa.Array:
        results = (
            compute(texts[rows], *(arg[rows] for arg in args)) for rows in chunks(texts)
        )
        return pa.concat_arrays(
            [to_batch(result).to_struct_array() for result in results]
        )

    text_udf = F.arrow_udf(process_texts, schema)
    return lambda text, *args: text_udf(text.cast("string"), *args)


def flat_map_texts(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Flat-map `compute` over bounded-size chunks of `df`, which must have a `text` column."""
    to_batch = _make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_batch(compute(batch[rows]))
            for batch in batches
            for rows in chunks(batch["text"])
        )

    return df.mapInArrow(process_batches, schema)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return make_text_udf(
        lambda texts: {"words": split_words(texts).counts}, "words long"
    )(text)["words"]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a per-document table as the build side of a shuffle hash join with the texts.

    The table grows with the corpus, so it must not be broadcast, however well it compresses. The hint also
    avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def with_lookup_fields(
    df: DataFrame,
    id_col: str,
    lookup_df: DataFrame,
    derive: Callable[[Column], Column],
    text_col: str | None = None,
) -> DataFrame:
    """Left-join `lookup_df` on `id` and add the struct fields returned by `derive`.

    `derive` receives the single matching row as a struct, or null if there is no match. With `text_col`, the join
    key also includes the text's `version`, which spreads texts with a shared or null ID across tasks.
    """
    key = temp_column_name()
    record = temp_column_name()
    rows = lookup_df.select(F.col("id").alias(key), F.struct("*").alias(record))
    condition = column(id_col).cast("long") == F.col(key)
    if text_col is not None:
        condition &= _text_version_hash(column(text_col)) == F.col(record)["version"]
    return with_struct_fields(
        df.join(hint_shuffle_hash(rows), condition, "left"), derive(F.col(record))
    ).drop(key, record)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Inner-join a materialized `lookup_df` that has one row per key, with that key's `count` in `rows`.

    The most frequent keys are broadcast to avoid shuffling their rows. Any other key accounts for at most
    1 / `HOT_KEYS` of the rows.
    """
    keys = list(keys)
    if lookup_df.count() <= HOT_KEYS:
        return rows.join(F.broadcast(lookup_df), keys)
    hot_keys_df = materialize_step(
        lookup_df.orderBy(F.desc(count), *keys).limit(HOT_KEYS)
    )
    remaining_df = rows.join(F.broadcast(hot_keys_df.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot_keys_df), keys).unionByName(
        remaining_df.join(lookup_df, keys)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], value: Column
) -> DataFrame:
    """Add the `running` sum of `value` per group, using range partitioning to spread large groups across tasks."""
    blocks = materialize_step(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.groupBy(*keys, "block").agg(F.sum(value).alias("carried"))
    block_offsets = block_offsets.withColumn(
        "carried", F.coalesce(F.sum("carried").over(preceding_window), F.lit(0))
    )
    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_null_safe(blocks, block_offsets, [*keys, "block"])
    return joined.withColumn(
        "running", F.col("carried") + F.sum(value).over(block_window)
    ).drop("block", "carried")
