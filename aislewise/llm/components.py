"""Connected components of a near-duplicate graph, computed by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batches import Batches, map_batches
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import staged

# Finish in a single task once the graph has contracted to this many edges (16 MB).
EDGES_PER_TASK = 1_000_000


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` for each ``node`` with the minimum value in its connected component.

    ``edges`` has the columns ``left`` and ``right``. ``nodes`` is read twice and should be
    materialised.
    """
    labelled = staged(components(edges).join(nodes.select("node", column), "node"))
    minima = labelled.groupBy("component").agg(F.min(column).alias("least"))
    node_minima = lookup_join(labelled.drop(column), minima, ["component"]).drop(
        "component"
    )
    joined = nodes.join(node_minima, "node", "left")
    return joined.withColumn(column, F.coalesce("least", column)).drop("least")


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    Each iteration labels every node with the lowest-hashing node among itself and its neighbours,
    then merges nodes that share a label. The graph shrinks by a constant factor on average,
    regardless of its diameter. To limit skew, high-degree nodes only go through partial
    aggregations and salted joins.
    """
    label_history = []
    edges = _stage_edges(edges)
    while edges.count() > edges_per_task:
        labels = staged(_pick_min_neighbours(edges, seed=len(label_history)))
        label_history.append(labels)
        edges = _stage_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "left", labels, edges), "right", labels, edges
            )
        )

    result = map_batches(
        edges.coalesce(1), _find_local_components, "node bigint, component bigint"
    )
    for labels in reversed(label_history):
        result = _relabel_nodes(labels, "component", staged(result), labels)
    return result


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find over the ``(left, right)`` pairs and return the updated roots.

    ``roots`` maps each item to the lowest index in its set.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _stage_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ]
    return staged(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _pick_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str):
        return F.xxhash64(column, F.lit(seed))

    min_node = F.when(hash_node("left") < hash_node("right"), F.col("left")).otherwise(
        F.col("right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_node.alias("name")
    )
    return candidates.groupBy("node").agg(
        F.min_by("name", hash_node("name")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, probe: DataFrame
) -> DataFrame:
    """Map the nodes in ``column`` to their components in ``labels``, leaving unmatched ones as is."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("name")
    )
    joined = lookup_join(df, lookup, [column], "left", probe)
    return joined.withColumn(column, F.coalesce("name", column)).select(*df.columns)


def _find_local_components(batches: Batches) -> Iterator[list]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        endpoints = np.concatenate(
            [edges["left"].to_numpy(), edges["right"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        yield [
            nodes,
            nodes[merge_sets(np.arange(len(nodes)), *np.split(node_indices, 2))],
        ]
