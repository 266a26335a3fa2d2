"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from ebbtide.llm.frames import materialize
from ebbtide.operators.arrow import register_pickle_by_value

# Maximum number of edges processed in a single task (16 MB of ids).
TASK_LINKS = 1_000_000


def find_connected_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` of a materialized edge list ``(a, b)`` with its smallest reachable id, as ``component``.

    Applies randomised contraction (Bögeholz, Brand and Todor, 2020) until the remaining graph fits in one task.
    Each round removes a constant fraction of the nodes regardless of topology, and uses only aggregations and
    joins that Spark can split across tasks, so there is no limit on node degree.
    """
    if links.count() <= TASK_LINKS:
        register_pickle_by_value()
        return materialize(
            links.select("a", "b")
            .coalesce(1)
            .mapInArrow(_find_local_components, "node bigint, component bigint")
        )
    adjacency = links.selectExpr("a AS node", "b AS other").union(
        links.select("b", "a")
    )
    min_hash_endpoint = least(
        *(
            struct(xxhash64(lit(depth), endpoint), col(endpoint).alias("end"))
            for endpoint in ("node", "other")
        )
    )
    choices = materialize(
        adjacency.groupBy("node").agg(F.min(min_hash_endpoint)["end"].alias("choice"))
    )
    # Contract nodes that chose the same neighbour into one node, identified by their smallest id.
    representatives = materialize(
        choices.groupBy("choice").agg(F.min("node").alias("merged"))
    )
    node_mapping = materialize(
        choices.join(representatives, "choice").select("node", "merged")
    )
    contracted_edges = (
        links.join(node_mapping.toDF("a", "x"), "a")
        .join(node_mapping.toDF("b", "y"), "b")
        .filter("x != y")
    )
    components = find_connected_components(
        materialize(
            contracted_edges.selectExpr(
                "least(x, y) AS a", "greatest(x, y) AS b"
            ).distinct()
        ),
        depth + 1,
    )
    return materialize(
        with_component(node_mapping, "merged", components).select("node", "component")
    )


def with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return rows.join(components.toDF(node, "component"), node, "left").withColumn(
        "component", coalesce("component", node)
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` (smallest reachable indices) after adding edges from ``left`` to ``right``."""
    roots = roots.copy()
    while len(left):
        is_disjoint = roots[left] != roots[right]
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        roots = union_roots(np.arange(len(nodes)), endpoints[0::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
