"""Weighted counts of many categorical columns in a single scan.

Each task pre-aggregates bounded Arrow batches, and Spark sums the partial results. Hundreds of conditional sums
would generate more code than the JVM compiles efficiently, and an unpivot would multiply the row count by the
number of columns; both benchmark about five times slower. Only partial aggregates are shuffled, so hot keys do
not cause skew.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from hexastat.functions.expressions import aliased_exprs, quoted
from hexastat.kernels.batches import rebatch
from hexastat.kernels.tally import encode_labels, aggregate_long, aggregate_wide

ROWS_PER_PARTIAL_AGG = 250_000

# Caps a task's running sums (one per group and label) at 32 MB.
CELLS_PER_TALLY = 4_000_000


def _pack_columns(
    df: DataFrame, kept: Iterable[str], value_cols: Iterable[str]
) -> DataFrame:
    # A single array column converts to Arrow faster than the equivalent separate columns.
    return df.selectExpr(
        *map(quoted, kept), f"array({', '.join(map(quoted, value_cols))}) AS _values"
    )


def weighted_crosstab(
    df: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, Mapping[str, str]],
    weight: str,
) -> DataFrame:
    """Sum the non-null integer `weight`, returning one row per group and one column per label.

    `labels` maps each string column to a value-to-label mapping; unmapped values are not counted. A label absent
    from a group is 0, unless all of that column's labels are absent, in which case they are all null.
    """
    keys, labels = list(keys), dict(labels)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return aggregate_wide(
            encode_labels(batches, labels), keys, labels, weight, CELLS_PER_TALLY
        )

    label_cols = [
        label
        for label_by_value in labels.values()
        for label in dict.fromkeys(label_by_value.values())
    ]
    schema = (
        StructType([df.schema[key] for key in keys])
        .toNullable()
        .add("cells", ArrayType(LongType()))
    )
    partial_sums = _pack_columns(df, [*keys, weight], labels).mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums.groupBy(*keys).agg(
        *aliased_exprs(
            **{name: f"sum(cells[{index}])" for index, name in enumerate(label_cols)}
        )
    )


def weighted_counts(
    df: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, Mapping[str, str] | None],
    weights: Sequence[str],
) -> DataFrame:
    """Return the exact sum of each weight in long format: one row per observed group, `variable` and `label`.

    `labels` maps each string column to a value-to-label mapping, or to None to count its raw values.
    Unmapped values are counted under a null label. Weights must be bigint or decimal with precision 38.
    """
    keys, labels, weights = list(keys), dict(labels), list(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(encode_labels(batches, labels), ROWS_PER_PARTIAL_AGG):
            yield from aggregate_long(batch, keys, labels, weights)

    schema = (
        StructType([df.schema[key] for key in keys])
        .add("variable", "string")
        .add("label", "string")
    )
    schema = StructType([*schema, *(df.schema[name] for name in weights)]).toNullable()
    partial_sums = _pack_columns(df, [*keys, *weights], labels).mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums.groupBy(*keys, "variable", "label").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in weights})
    )
