"""Pack pieces into bounded-length sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending pieces together with the gaps (free space) in open sequences, longest first.
A sequential sweep with a stack of gaps would assign each piece the smallest free gap that fits, giving longer
pieces priority. Tasks never build that stack: its depth is a running sum, and each piece is matched to the last
gap pushed at the same depth. Gap sizes are then updated for the next pass.

The state has one row of `item`, `tie`, `size`, `sequence` and `offset` per pending piece (null sequence), gap
(null item) and newly placed piece. It is materialized after every pass, and only counts per size are collected.
"""

import json
import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import aliased_exprs
from hexastat.llm.frames import (
    column,
    temp_column_name,
    materialize_step,
    with_lookup_fields,
)
from hexastat.llm.tokenizing import SEQUENCE_TOKENS

log = logging.getLogger(__name__)


class _SweepPlan(NamedTuple):
    """Parameters for one pass, including each block's starting stack depth and the depth range that pieces reach."""

    longest: int
    new_sequences: int
    block_depths: list[int]
    lowest: int
    highest: int


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_col: str = "length",
    tie_cols: Sequence[str] = ("doc_id", "piece"),
    slack: float = 0.0005,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    New sequences are opened only when a lower bound requires them, though an extra `slack` fraction is allowed
    if that finishes packing in the current pass. Ties in length are broken by a hash of `tie_cols`, so the result
    is independent of partitioning. Duplicate rows are packed separately. Pieces whose length is null, non-positive
    or above `capacity` get nulls, and empty input gives empty output. Existing output columns are overwritten;
    all others are passed through, so drop unneeded columns first.
    """
    spark = pieces.sparkSession
    row_id_col = temp_column_name()
    indexed = materialize_step(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    size = column(length_col).cast("long")
    state = indexed.filter(size.between(1, capacity)).select(
        row_id_col, F.xxhash64(size, *map(column, tie_cols)), size
    )
    state = state.toDF("item", "tie", "size").select(
        "*", *aliased_exprs(sequence="bigint(NULL)", offset="bigint(NULL)")
    )
    placements, n_sequences = [], 0
    while True:
        partitioned = state.repartitionByRange(
            F.desc("size"), F.isnotnull("item"), "tie", "item"
        )
        state = materialize_step(
            partitioned.withColumn("block", F.spark_partition_id())
        )
        placements.append(
            state.filter("offset IS NOT NULL").selectExpr(
                "item AS id", "sequence", "offset"
            )
        )
        events = state.filter("offset IS NULL")
        plan = _plan_sweep(events, capacity, spare=int(slack * n_sequences))
        if plan is None:
            break
        log.info(
            "Pass %d: pieces up to %d, %d new sequences",
            len(placements),
            plan.longest,
            plan.new_sequences,
        )
        new_sequences = spark.range(plan.new_sequences).selectExpr(
            f"{n_sequences} + id AS sequence", "id AS rank"
        )
        state = _fill_gaps(
            _match_pieces_to_gaps(events, new_sequences, plan, capacity), capacity
        )
        n_sequences += plan.new_sequences

    def build_placement(match: Column) -> Column:
        return F.struct(
            match["sequence"].alias("sequence_id"), match["offset"].alias("offset")
        )

    return with_lookup_fields(
        indexed, row_id_col, reduce(DataFrame.union, placements), build_placement
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Return one row per `sequence_id`, with concatenated binary `ids` and piece start offsets in `boundaries`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", column(ids_col).alias("ids")))
    ).alias("parts")
    output_cols = aliased_exprs(
        ids="aggregate(parts.ids, X'', (done, more) -> concat(done, more))",
        boundaries="parts.offset",
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", *output_cols)
    )


def _plan_sweep(events: DataFrame, capacity: int, spare: int) -> _SweepPlan | None:
    """Plan a pass from piece and gap counts per block and size. Return None if no pieces are pending."""
    histogram = (
        events.groupBy("block", "size", F.isnotnull("item").alias("is_piece"))
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by(
        [("block", "ascending"), ("size", "descending"), ("is_piece", "ascending")]
    )
    block, size, is_piece, count = (values.to_numpy() for values in histogram.columns)
    if not is_piece.any():
        return None
    max_length = int(size[is_piece].max())
    piece_counts, gap_counts = (
        np.bincount(size[mask], count[mask], capacity + 1)
        for mask in (is_piece, ~is_piece)
    )
    n_new_sequences = _count_sequences_to_open(
        piece_counts.astype(np.int64), gap_counts.astype(np.int64), spare
    )

    depth_delta = count * np.where(is_piece, -1, np.maximum(size // max_length, 1))
    depth_after = n_new_sequences * (capacity // max_length) + np.cumsum(depth_delta)
    depth_before = depth_after - depth_delta
    block_depths = depth_before[
        np.searchsorted(block, np.arange(block[-1] + 1))
    ].tolist()
    return _SweepPlan(
        max_length,
        n_new_sequences,
        block_depths,
        depth_after[is_piece].min() + 1,
        depth_before[is_piece].max(),
    )


def _count_sequences_to_open(
    piece_counts: np.ndarray, gap_counts: np.ndarray, spare: int
) -> int:
    """Return a lower bound on new sequences, from the count and total size of pieces at or above each length.

    Up to `spare` more are added if that lets all pending pieces be placed in one pass.
    """

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    lengths = np.flatnonzero(piece_counts)
    cumulative_gaps = reverse_cumsum(gap_counts)
    slots = np.array([cumulative_gaps[length::length].sum() for length in lengths])
    count_bound = -(
        (slots - reverse_cumsum(piece_counts)[lengths]) // (capacity // lengths)
    )
    volume_bound = -(
        reverse_cumsum((gap_counts - piece_counts) * sizes)[lengths] // capacity
    )
    lower_bound = max(0, count_bound.max(), volume_bound.max())
    single_pass_count = max(
        0, -((slots[-1] - piece_counts.sum()) // (capacity // lengths[-1]))
    )
    return int(
        single_pass_count if single_pass_count <= lower_bound + spare else lower_bound
    )


def _match_pieces_to_gaps(
    events: DataFrame, new_sequences: DataFrame, plan: _SweepPlan, capacity: int
) -> DataFrame:
    """Return all gaps and pieces, giving each matched piece its gap's `sequence` and size (as `room`).

    A gap is pushed once for each time the longest piece fits in it, so short pieces fill it in few passes.
    """
    order = "size DESC, item IS NOT NULL"
    block_depth = f"from_json('{json.dumps(plan.block_depths)}', 'array<long>')[block]"
    depth = f"{block_depth} + sum(step) OVER (PARTITION BY block ORDER BY {order}, tie, item ROWS UNBOUNDED PRECEDING)"
    stack_events = events.selectExpr(
        "*", f"if(item IS NULL, greatest(size DIV {plan.longest}, 1), -1) AS step"
    )
    stack_events = stack_events.selectExpr(
        "item", "tie", "size", "sequence", "step", f"{depth} AS depth"
    )
    step = capacity // plan.longest
    new_gaps = new_sequences.selectExpr(
        "NULL", "sequence", str(capacity), "sequence", str(step), f"(rank + 1) * {step}"
    )

    top_level = f"greatest(least(depth, {plan.highest}), depth - step + 1)"
    gap_levels = f"sequence(least(greatest(depth - step + 1, {plan.lowest}), {top_level}), {top_level})"
    levels = (
        f"posexplode(if(item IS NULL, {gap_levels}, array(depth + 1))) AS (push, level)"
    )
    previous_gap = (
        f"lag(struct(sequence, size)) OVER (PARTITION BY level ORDER BY {order}) AS gap"
    )
    matched = (
        stack_events.union(new_gaps)
        .selectExpr("*", levels)
        .selectExpr("*", previous_gap)
        .filter("push = 0")
    )
    return matched.selectExpr(
        "item",
        "tie",
        "size",
        "coalesce(sequence, gap.sequence) AS sequence",
        "gap.size AS room",
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute the next state by assigning offsets to matched pieces and subtracting their sizes from the gaps."""
    # Each unmatched piece gets its own window partition.
    window = "PARTITION BY coalesce(sequence, ~item) ORDER BY item IS NULL, size DESC, tie, item"
    running_totals = matched.selectExpr(
        "*", f"sum(if(item IS NULL, 0, size)) OVER ({window}) AS taken"
    )
    updated_cols = aliased_exprs(
        size="if(item IS NULL, size - taken, size)",
        offset=f"if(item IS NULL, NULL, {capacity} - room + taken - size)",
    )
    return running_totals.select("item", "tie", "sequence", *updated_cols).filter(
        "size > 0"
    )
