"""Traversal of parent-child hierarchies, which may be very deep or contain dangling references and cycles.

Each iteration quadruples the distance covered (Wyllie's pointer jumping), so a chain of a million
edges takes about ten. An iteration processes only the unfinished nodes, never enumerates a
node's ancestors or descendants, and is materialized to the shared directory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, greatest, lit

from rosterlake.operators.ordered import add_running_aggregates
from rosterlake.operators.shaping import union_all
from rosterlake.operators.skew import salted_join
from rosterlake.session import materialize

# Number of pointer-jumping joins per iteration.
_HOPS_PER_ITERATION = 3


def find_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Find each node's root (``top_id``) and its ``depth`` below that root.

    ``df`` has one row per node. ``outcome`` is ``rooted`` if the root has no parent, ``broken`` if its
    parent reference is dangling, and ``loop``, with null root and depth, if the path leads into a cycle.
    """
    edges = materialize(
        df.select(col(node_col).alias("node"), col(parent_col).alias("parent"))
    )
    nodes = edges.selectExpr("node as parent", "true as known")
    state = salted_join(edges, nodes, ["parent"], "left").selectExpr(
        "node",
        "parent",
        "if(known, parent, node) as top_id",
        "if(known, 1L, 0L) as depth",
        "case when parent is null then 'rooted' when known is null then 'broken' end as outcome",
        "false as reported",
    )

    resolved: list[DataFrame] = []
    prev_unresolved_count = math.inf
    while True:
        state = materialize(state)
        resolved.append(state.where("outcome is not null and not reported"))
        unresolved = state.where("outcome is null")
        unresolved_count = unresolved.count()
        # Each iteration resolves a node while any can still reach a root, so no progress means only cyclic paths remain.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        pointer_targets = unresolved.selectExpr("top_id as node").distinct()
        resolved_targets = state.where("outcome is not null").join(
            pointer_targets, "node", "left_semi"
        )
        state = _jump_pointers(unresolved, state, unresolved_count).unionByName(
            resolved_targets.withColumn("reported", lit(True))
        )

    cyclic = unresolved.selectExpr("node", "parent", "'loop' as outcome")
    return union_all([*resolved, cyclic]).select(
        col("node").alias(node_col),
        col("parent").alias(parent_col),
        "top_id",
        col("depth").cast("int"),
        "outcome",
    )


def _jump_pointers(
    unresolved: DataFrame, state: DataFrame, row_count: int
) -> DataFrame:
    """Advance each unresolved node's pointer to its target's pointer, once per hop."""
    targets = state.selectExpr(
        "node as top_id", "struct(top_id, depth, outcome) as ahead"
    )
    for _ in range(_HOPS_PER_ITERATION):
        unresolved = salted_join(
            unresolved, targets, ["top_id"], "left", max_rows=row_count
        ).selectExpr(
            "node",
            "parent",
            "coalesce(ahead.top_id, top_id) as top_id",
            "depth + coalesce(ahead.depth, 0) as depth",
            "coalesce(ahead.outcome, outcome) as outcome",
            "reported",
        )
    return unresolved


def roll_up(
    df: DataFrame, node_col: str, parent_col: str, amount_col: str
) -> DataFrame:
    """Compute ``children``, ``descendants``, ``levels`` and ``amount`` for each node that has descendants.

    ``df`` has one row per node. ``amount`` sums the descendants' integer amounts, treating nulls as 0. A node
    is never its own descendant; in a cycle, every other node counts once, at its shortest distance.
    """
    own_amount = coalesce(col(amount_col), lit(0)).cast("decimal(38,0)").alias("own")
    edges = materialize(
        df.select(
            col(node_col).alias("node"), col(parent_col).alias("parent"), own_amount
        )
    )
    subtrees, cycle_nodes = _aggregate_subtrees(edges)
    if cycle_nodes is not None:
        subtrees = union_all([subtrees, _aggregate_cycles(cycle_nodes, subtrees)])
    child_counts = (
        edges.where("parent != node").groupBy(col("parent").alias("node")).count()
    )
    return subtrees.join(child_counts, "node").select(
        col("node").alias(node_col),
        col("count").alias("children"),
        (col("size") - 1).alias("descendants"),
        col("height").cast("int").alias("levels"),
        (col("total") - col("own")).cast("bigint").alias("amount"),
    )


def _aggregate_subtrees(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the subtree aggregates of nodes outside cycles, and the nodes in cycles, if any.

    Before each iteration, a node's ``size``, ``total`` and ``height`` cover the nodes fewer than ``stride``
    steps below it, ``up`` is its ancestor ``stride`` steps above, and ``least`` holds the smallest node on
    the path to that ancestor, with the distance to it.
    """
    state = edges.selectExpr(
        "*",
        "parent as up",
        "1L as size",
        "own as total",
        "0L as height",
        "struct(node, 0L as steps) as least",
    )
    finished: list[DataFrame] = []
    stride = 1
    row_count = edges.count()
    prev_receiver_count = math.inf
    while True:
        propagated = materialize(_propagate_to_ancestors(state, stride, row_count))
        is_active = expr("received or up is not null")
        row_count, receiver_count, unconverged_count = propagated.agg(
            count_if(is_active),
            count_if("received"),
            count_if(col("received") & (col("least.steps") >= stride)),
        ).first()
        # Only nodes in a cycle keep receiving aggregates indefinitely.
        if receiver_count == 0 or (
            receiver_count == prev_receiver_count and not unconverged_count
        ):
            subtrees = union_all([*finished, propagated.where("not received")])
            return subtrees, propagated.where("received") if receiver_count else None
        finished.append(propagated.where(~is_active))
        state = propagated.where(is_active).drop("received")
        prev_receiver_count = receiver_count
        stride *= _HOPS_PER_ITERATION + 1


def _propagate_to_ancestors(state: DataFrame, stride: int, row_count: int) -> DataFrame:
    """Add each node's aggregates to its ancestors 1 to ``_HOPS_PER_ITERATION`` strides above it.

    ``received`` is true if a node got aggregates from the maximum distance.
    """
    ancestors = state.selectExpr("node as up", "up as next_up", "least as next_least")
    paths = state.selectExpr("*", "array(node) as stops")
    for hop in range(1, _HOPS_PER_ITERATION + 1):
        candidate_min = (
            f"struct(next_least.node, next_least.steps + {hop * stride} as steps)"
        )
        paths = salted_join(
            paths, ancestors, ["up"], "left", max_rows=row_count
        ).selectExpr(
            "* except (stops, least, up, next_up, next_least)",
            "array_append(stops, up) as stops",
            f"if(next_least is null, least, least(least, {candidate_min})) as least",
            "next_up as up",
        )
    passthrough_columns = ("parent", "own", "up", "least")
    return (
        paths.selectExpr("* except (node, stops)", "posexplode(stops) as (hop, node)")
        .where("node is not null")
        .groupBy("node")
        .agg(
            *[
                expr(f"max({name}) filter (where hop = 0) as {name}")
                for name in passthrough_columns
            ],
            expr("sum(size) as size"),
            expr("sum(total) as total"),
            expr(f"max(height + hop * {stride}L) as height"),
            expr(f"max(hop) = {_HOPS_PER_ITERATION} as received"),
        )
        .where("least is not null")
    )


def _aggregate_cycles(cycle_nodes: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Compute aggregates for nodes in cycles, each covering the whole cycle and its attached subtrees.

    A node's position in a cycle is its distance in ``steps`` to the cycle's smallest node. A path that
    enters the cycle at a lower position than a given node must wrap around to reach that node.
    """
    attached_subtrees = subtrees.groupBy(col("parent").alias("node")).agg(
        F.sum("size").alias("size"),
        F.sum("total").alias("total"),
        (F.max("height") + 1).alias("height"),
    )
    node_stats = materialize(
        cycle_nodes.select(
            "node", "own", col("least.node").alias("loop"), "least.steps"
        )
        .join(attached_subtrees, "node", "left")
        .fillna(0, ["size", "total", "height"])
        .withColumn("farthest", col("height") + col("steps"))
    )
    cycle_stats = node_stats.groupBy("loop").agg(
        count("*").alias("length"),
        F.sum(col("size") + 1).alias("size"),
        F.sum(col("total") + col("own")).alias("total"),
        F.max("farthest").alias("farthest_of_all"),
    )
    positions = add_running_aggregates(
        node_stats.drop("size", "total"),
        ["loop"],
        ["steps"],
        behind=(F.max, "farthest"),
    )
    height = greatest("farthest_of_all", col("behind") + col("length")) - col("steps")
    return salted_join(positions, cycle_stats, ["loop"]).select(
        "node", "own", "size", "total", height.alias("height")
    )
