"""Iterative graph algorithms for paths of any length. Each pass is materialized to truncate lineage."""

import math
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexastat.functions.expressions import aliased_exprs
from hexastat.kernels.batches import rebatch
from hexastat.kernels.forests import local_roots
from hexastat.operators.skew import salted_left_join, with_group_totals
from hexastat.storage.scratch import materialize, materialize_and_measure

EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return one row per `node` of the two-column `edges`, with an arbitrary representative node as `component`.

    In each pass, tasks contract bounded batches of edges to one root per local component. Roots that share a
    node are connected to form the much smaller graph of the next pass. Roots are chosen by hash, so even a long
    chain converges in a logarithmic number of passes. To avoid skew, a high-degree node appears only once per
    batch, and the join that assigns IDs to the nodes of a giant component is salted.
    """
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    current_edges = edges.toDF("a", "b").dropna()
    pass_results = []
    while True:
        roots, unmerged_count = materialize_and_measure(
            _contracted(current_edges, batch_size), "count_if(root != component)"
        )
        pass_results.append(roots.filter("chosen").select("node", "component"))
        if not unmerged_count:
            break
        # Keep partitions small, up to the partition limit; only a small final remainder goes to a single task.
        current_edges = _build_root_edges(
            roots, min(math.ceil(10 * unmerged_count / batch_size), max_partitions)
        )

    # Walk the passes in reverse, mapping each component to the one it was merged into.
    components = pass_results.pop()
    while pass_results:
        merge_mapping = components.toDF("component", "merged")
        components = salted_left_join(
            pass_results.pop(), merge_mapping, ["component"], spread_by=["node"]
        )
        components = components.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
        components = materialize(components) if pass_results else components
    return components


def _contracted(edges: DataFrame, batch_size: int) -> DataFrame:
    """Return each `node` with its `root` in each batch. The root in its one `chosen` row is its `component`."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(local_roots, rebatch(batches, batch_size))

    node_type = edges.schema["a"].dataType
    priority_window = "OVER (PARTITION BY node ORDER BY xxhash64(root))"
    return (
        edges.selectExpr(
            "a", "b", "xxhash64(a) AS a_priority", "xxhash64(b) AS b_priority"
        )
        # Sort so that a retried task builds the same batches and stays consistent with output already consumed.
        .sortWithinPartitions("a_priority", "b_priority")
        .mapInArrow(
            contract_partition,
            StructType().add("node", node_type).add("root", node_type),
        )
        .select(
            "*",
            *aliased_exprs(
                component=f"first(root) {priority_window}",
                chosen=f"row_number() {priority_window} = 1",
            ),
        )
    )


def _build_root_edges(roots: DataFrame, num_partitions: int) -> DataFrame:
    """Connect roots that share a node. Each shared node yields an edge, so deduplicate before repartitioning."""
    return (
        roots.filter("root != component")
        .selectExpr("root AS a", "component AS b")
        .distinct()
        .repartition(num_partitions, "a")
    )


def find_linked_groups(
    links: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Group members (first string column of `links`) that are linked by shared connectors (second column).

    Returns each `member` with its group's `least_member` and its `members` and `connectors` counts.
    """
    # Prefix the IDs so that a member and a connector with the same value do not collide.
    edges = links.toDF("member", "connector").selectExpr(
        "concat('m', member)", "concat('c', connector)"
    )
    nodes = connected_components(edges, batch_size)
    nodes = nodes.selectExpr(
        "component", "if(startswith(node, 'm'), substr(node, 2), NULL) AS member"
    )
    aggregations = {
        "least_member": ("min", "member"),
        "members": ("sum", "int(member IS NOT NULL)"),
        "connectors": ("sum", "int(member IS NULL)"),
    }
    return (
        with_group_totals(nodes, "component", ["member"], aggregations)
        .filter("member IS NOT NULL")
        .select("member", *aggregations)
    )


def follow_links(links: DataFrame, destinations: DataFrame) -> DataFrame:
    """Follow `links` (a node and its only successor) until a node of the one-column `destinations` is reached.

    Returns `node`, `destination` and the number of `steps`; the last two are null if the path hits a cycle or a
    dead end. Uses pointer jumping, which doubles the jump length on each pass.
    """
    terminal_nodes = (
        destinations.toDF("destination").distinct().withColumn("arrived", F.lit(True))
    )
    jumps = (
        links.toDF("node", "destination")
        .join(terminal_nodes, "destination", "left")
        .withColumn("steps", F.lit(1))
    )
    prev_arrived_count = 0
    while True:
        progress_sql = "struct(count(arrived) AS arrived, count(destination) AS alive)"
        jumps, progress = materialize_and_measure(
            jumps.select("node", "destination", "steps", "arrived"), progress_sql
        )
        if progress.arrived in (prev_arrived_count, progress.alive):
            break
        prev_arrived_count = progress.arrived
        next_jumps = jumps.toDF(
            "destination", "next_destination", "next_steps", "next_arrived"
        )
        extended_jumps = jumps.filter("arrived IS NULL").join(
            next_jumps, "destination", "left"
        )
        extended_jumps = extended_jumps.selectExpr(
            "node", "next_destination", "steps + next_steps", "next_arrived"
        )
        jumps = jumps.filter("arrived").union(extended_jumps)
    return jumps.select(
        "node",
        *aliased_exprs(
            destination="if(arrived, destination, NULL)",
            steps="if(arrived, steps, NULL)",
        ),
    )


def propagate_values(
    nodes: DataFrame, edges: DataFrame, steps_per_pass: int = 4
) -> DataFrame:
    """Fill nulls in `nodes` (a node and its value) breadth-first along the distinct undirected `edges`.

    At each step, a null value is set to the mean of the node's non-null neighbours and is not updated again.
    Returns `node`, `value` and `step`, which is 0 for an input value and null for an unreachable node.

    Each row includes the node's adjacency list, so a step takes a single shuffle. This suits geographic data,
    where a shape has fewer neighbours than vertices.
    """
    symmetric_edges = edges.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    neighbours = symmetric_edges.groupBy("node").agg(
        *aliased_exprs(neighbours="collect_list(neighbour)")
    )
    state = nodes.toDF("node", "value").join(neighbours, "node", "left")
    state = state.select(
        "node",
        "neighbours",
        *aliased_exprs(value="double(value)", step="if(value IS NULL, NULL, 0)"),
    )
    for step in count(1):
        state = _propagate_step(state, step)
        if step % steps_per_pass == 0:
            continue_condition = f"max(step) = {step} AND bool_or(step IS NULL AND neighbours IS NOT NULL)"
            state, should_continue = materialize_and_measure(state, continue_condition)
            if not should_continue:
                return state.select("node", "value", "step")


def _propagate_step(state: DataFrame, step: int) -> DataFrame:
    """Run one superstep: each node messages itself, and its neighbours too if it was filled in the previous step."""
    recipients = f"concat(array(node), coalesce(if(step = {step - 1}, neighbours, NULL), array()))"
    messages = state.selectExpr(
        f"posexplode({recipients}) AS (hop, node)", "neighbours", "value", "step"
    )
    aggregations = aliased_exprs(
        neighbours="first(if(hop = 0, neighbours, NULL), true)",
        value="coalesce(max(if(hop = 0, value, NULL)), avg(value))",
        step=f"coalesce(max(if(hop = 0, step, NULL)), if(count(value) > 0, {step}, NULL))",
        is_node="min(hop) = 0",
    )
    return messages.groupBy("node").agg(*aggregations).filter("is_node")
