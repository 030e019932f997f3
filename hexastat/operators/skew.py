"""Skew-resistant joins and per-group operations that distribute hot keys across tasks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import aliased_exprs, quoted
from hexastat.operators.joins import join_null_safe
from hexastat.storage.scratch import materialize, materialize_and_measure

# Maximum number of rows from one group that a single task should sort.
HOT_GROUP_THRESHOLD = 250_000

# Maximum number of salt buckets per group.
NUM_SALTS = 4096


class SkewSplit(NamedTuple):
    """Rows split into ordinary groups and hot groups (if any), with the row count of the largest hot group."""

    ordinary: DataFrame
    hot: DataFrame | None = None
    hottest: int = 0


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], threshold: int = HOT_GROUP_THRESHOLD
) -> SkewSplit:
    """Separate groups with more than `threshold` rows from the rest."""
    rows, row_count = materialize_and_measure(df)
    if row_count <= threshold:
        return SkewSplit(rows)
    hot_keys = (
        rows.groupBy(*keys)
        .agg(*aliased_exprs(_size="count(*)"))
        .filter(f"_size > {threshold}")
    )
    hot_keys, max_group_size = materialize_and_measure(hot_keys, "max(_size)")
    if max_group_size is None:
        return SkewSplit(rows)
    return SkewSplit(
        join_null_safe(rows, hot_keys, keys, "left_anti"),
        join_null_safe(rows, hot_keys, keys, "left_semi"),
        max_group_size,
    )


def _with_salt(df: DataFrame, spread_by: Sequence[str], salts: int) -> DataFrame:
    # Use a hash rather than a random number so that salts are deterministic across task retries.
    return df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({', '.join(map(quoted, spread_by))}), {salts})")
    )


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Left join to a `lookup` table with one row per key, salting on `spread_by` to distribute hot keys.

    Lookup rows are replicated only to the salts that occur for their key, so small groups incur no unused copies.
    """
    salted = _with_salt(df, spread_by, salts)
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")


def slice_and_replicate(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `_slice` to both sides, hashing `left` rows across their key's slices and replicating `right` rows to each.

    `slice_counts` holds the number of `_slices` for keys that need more than one.
    """

    def with_slice(df: DataFrame, slice_expr: str) -> DataFrame:
        joined = join_null_safe(
            df, slice_counts.select(*keys, "_slices"), keys, "left"
        ).fillna(1, "_slices")
        return joined.selectExpr("* EXCEPT (_slices)", f"{slice_expr} AS _slice")

    return with_slice(left, "pmod(xxhash64(*), _slices)"), with_slice(
        right, "explode(sequence(0, _slices - 1))"
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    aggregations: Mapping[str, tuple[str, str]],
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Add group-level aggregates to each row, specified as `name: (sum, min or max, SQL expression)`.

    A plain window would shuffle an entire group to one task. Instead, rows are pre-aggregated and joined back by
    key and salt (a hash of `spread_by`), so the window runs only over the partial aggregates.
    """
    salted = _with_salt(df, spread_by, salts)
    partial_aggs = {
        name: f"{function}({value})" for name, (function, value) in aggregations.items()
    }
    final_aggs = {
        name: f"{function}({name}) OVER (PARTITION BY {key})"
        for name, (function, _) in aggregations.items()
    }
    group_totals = (
        salted.groupBy(key, "_salt")
        .agg(*aliased_exprs(**partial_aggs))
        .select(key, "_salt", *aliased_exprs(**final_aggs))
    )
    return join_null_safe(salted, group_totals, [key, "_salt"]).drop("_salt")


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
    threshold: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Add `previous`, a struct of `order_by` and `value_cols` from the preceding row in the group, or null if none.

    `order_by` must uniquely identify rows within a group. Hot groups are range-partitioned into blocks, and the
    first row of each block takes its value from the last row of the preceding block.
    """
    record = f"struct({', '.join([*order_by, *value_cols])})"

    def lag_sql(partition_by: str) -> str:
        return f"lag({record}) OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)})"

    groups = split_hot_groups(df, [key], threshold)
    ordinary_rows = groups.ordinary.withColumn("previous", F.expr(lag_sql(key)))
    if groups.hot is None:
        return ordinary_rows
    # Range boundaries are sampled, so materialize the blocks to keep them identical for both downstream reads.
    partitioned = groups.hot.repartitionByRange(
        groups.hot.count() // threshold + 1, key, *order_by
    )
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    boundary_records = (
        blocks.groupBy(key, "_block")
        .agg(*aliased_exprs(_last=f"max({record})"))
        .selectExpr(
            key,
            "_block",
            f"lag(_last) OVER (PARTITION BY {key} ORDER BY _block) AS _before",
        )
    )
    hot_rows = join_null_safe(blocks, boundary_records, [key, "_block"])
    hot_rows = hot_rows.withColumn(
        "previous", F.expr(f"coalesce({lag_sql(f'{key}, _block')}, _before)")
    )
    return ordinary_rows.unionByName(hot_rows.drop("_block", "_before"))
