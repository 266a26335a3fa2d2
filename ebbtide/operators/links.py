"""Detect groups of accounts linked by matching transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from ebbtide.operators.joins import skew_join
from ebbtide.operators.running import running_min, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.storage.scratch import materialize


def find_linked_groups(df: DataFrame) -> DataFrame:
    """Group users who are transitively linked by payments with the same timestamp and amount.

    Returns one row per linked user, with ``group_id`` (the group's minimum user ID) and ``group_size``.
    """
    components_df = connected_components(_build_edges(df))
    sizes_df = materialize(
        components_df.groupBy("other").agg((count("*") + 1).alias("group_size"))
    )
    members_df = skew_join(components_df, sizes_df, ["other"]).select(
        "node", "other", "group_size"
    )
    return members_df.union(sizes_df.select("other", "other", "group_size")).toDF(
        "user_id", "group_id", "group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges ``(node, other)`` with ``node > other`` until each node points to its component's minimum node.

    Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond". The edge count never grows, and even a long chain needs only about log(n) iterations.
    """
    edges = materialize(edges.distinct())
    edge_count = edges.count()
    while not _is_star_forest(edges):
        large_star_df = _with_min_neighbour(
            _symmetrize_edges(edges), 2 * edge_count
        ).filter("other > node")
        edges = materialize(
            large_star_df.selectExpr(
                "other AS node", "least(node, nearest) AS other"
            ).distinct()
        )
        small_star_df = _with_min_neighbour(edges, edge_count)
        edges = materialize(
            small_star_df.selectExpr(
                "if(other = nearest, node, other) AS node", "nearest AS other"
            ).distinct()
        )
    return edges


def _build_edges(df: DataFrame) -> DataFrame:
    """Link each user to the minimum user ID with the same timestamp and amount, which avoids generating all pairs."""
    # Adding zero normalizes -0.0 to 0.0.
    payments_df = df.select(
        "ts_ms", (col("amount") + 0.0).alias("amount"), "user_id", "seq"
    )
    slices = HotKeySlices.plan(payments_df, ["ts_ms", "amount"], ["user_id", "seq"])
    min_user_df = with_running_aggregates(
        payments_df, slices, {"other": running_min("user_id")}
    )
    return min_user_df.filter("user_id != other").select(
        col("user_id").alias("node"), "other"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame, edge_count: int) -> DataFrame:
    slices = HotKeySlices.plan(edges, ["node"], ["other"], edge_count)
    return with_running_aggregates(edges, slices, {"nearest": running_min("other")})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("any(other < node) AND count(*) > 1 AS is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()
