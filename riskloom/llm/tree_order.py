"""Depth-first (preorder) traversal of a forest of any shape and size, using only built-ins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from riskloom.operators.ranking import with_row_index
from riskloom.sources.scratch import staged

# The root-to-node paths of a tree with this many nodes take at most a megabyte.
MAX_NODES_PER_ROW = 512


def depth_first_order(
    nodes: DataFrame, max_nodes_per_row: int = MAX_NODES_PER_ROW
) -> DataFrame:
    """Return each `node` with its preorder `position` and `depth`, both zero-based per tree.

    `nodes` has columns (`node`, `parent`, `root`, `tree_size`) and is read more than once. Node IDs
    in a tree must be consecutive, starting at the root, which is non-negative and has no parent. A
    parent's ID must be smaller than its children's. Siblings are visited in ascending order.

    Trees of up to `max_nodes_per_row` nodes are each ordered within a single row. Larger trees are
    distributed across tasks, with the same result.
    """
    is_small = col("tree_size") <= max_nodes_per_row
    small_df = _order_by_sorted_paths(nodes.filter(is_small))
    large_df = nodes.filter(~is_small)
    return (
        small_df
        if large_df.isEmpty()
        else small_df.unionByName(_order_by_pointer_doubling(large_df))
    )


def _order_by_sorted_paths(nodes: DataFrame) -> DataFrame:
    paths_sql = """aggregate(members, CAST(array() AS array<array<bigint>>), (paths, member) ->
        paths || array(ifnull(paths[int(member.parent - root)], array()) || array(member.node)))"""
    visits_sql = f"transform(sort_array({paths_sql}), path -> (array_max(path) AS node, size(path) AS n))"
    return (
        nodes.groupBy("root")
        .agg(sort_array(collect_list(struct("node", "parent"))).alias("members"))
        .selectExpr(f"posexplode({visits_sql}) AS (position, visit)")
        .selectExpr("visit.node", "bigint(position)", "visit.n - 1L AS depth")
    )


def _order_by_pointer_doubling(nodes: DataFrame) -> DataFrame:
    """Rank the steps of each tree's Euler tour in O(log n) rounds of pointer doubling.

    The tour enters and exits every node once. Each step has at most one successor, so the join key
    is not skewed.
    """
    ranked_dfs = []
    steps_df = staged(_build_euler_tour(nodes))
    while True:
        ranked_dfs.append(steps_df.filter("previous IS NULL"))
        pending_df = steps_df.filter("previous IS NOT NULL")
        if pending_df.isEmpty():
            break
        all_steps_df = reduce(DataFrame.union, ranked_dfs, pending_df).alias("earlier")
        joined_df = pending_df.alias("own").join(
            all_steps_df, expr("own.previous = earlier.step")
        )
        steps_df = staged(
            joined_df.selectExpr(
                "own.step",
                "earlier.previous",
                "own.entries + earlier.entries AS entries",
                "own.exits + earlier.exits AS exits",
            )
        )
    return (
        reduce(DataFrame.union, ranked_dfs)
        .filter("step >= 0")
        .selectExpr(
            "step AS node", "entries - 1 AS position", "entries - 1 - exits AS depth"
        )
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Link each `step` to its `previous` step. Step n enters node n, and step ~n exits it."""
    children_df, _ = with_row_index(
        nodes.select("node", "parent"), ["parent", "node"], "place"
    )
    prev_siblings_df = children_df.selectExpr(
        "place + 1 AS place", "parent", "node AS elder"
    )
    entries_df = children_df.join(
        prev_siblings_df, ["place", "parent"], "left"
    ).selectExpr(
        "node AS step",
        "coalesce(~elder, parent) AS previous",
        "1L AS entries",
        "0L AS exits",
    )
    # A node exits after its last child (the highest ID); a leaf exits right after its entry.
    self_and_children_df = nodes.selectExpr(
        "explode(array_compact(array(node, parent))) AS head", "node"
    )
    exits_df = (
        self_and_children_df.groupBy("head")
        .agg(F.max("node").alias("last"))
        .selectExpr("~head", "if(last = head, head, ~last)", "0L", "1L")
    )
    return entries_df.union(exits_df)
