"""Connected components of edge lists with ``source`` and ``target`` columns of type long.

Message passing needs one Spark job per hop of the longest chain. Instead, the edges are partitioned
into blocks of bounded size, each task computes its block's components locally, and further jobs
only merge components that span blocks. Assign nearby IDs to nearby nodes to minimise those merges.
"""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, spark_partition_id

from motewatch.folders import cut_lineage, materialise

EDGES_PER_BLOCK = 200_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` that has an edge, with a representative node as its ``component``.

    Each iteration merges every node into the highest-ranked node it is connected to in any block.
    Ranks are hashes reseeded per iteration, so the graph shrinks by a constant factor on average.
    """
    label_history = []
    for seed in itertools.count():
        blocks, block_count = _partition_edges(edges, edges_per_block)
        local_roots = _local_components(blocks, seed)
        if block_count == 1:
            break
        labels = materialise(
            local_roots.groupBy("node").agg(max_by("root", "rank").alias("label"))
        )
        label_history.append(labels)
        edges = _contract_edges(local_roots, labels)

    components = local_roots.select("node", col("root").alias("component"))
    for labels in reversed(label_history):
        resolved = labels.join(
            components.withColumnRenamed("node", "label"), "label", "left"
        )
        components = resolved.select(
            "node", coalesce("component", "label").alias("component")
        )
    return components


def _partition_edges(edges: DataFrame, edges_per_block: int) -> tuple[DataFrame, int]:
    """Range-partition edges and add a ``block`` ID; a high-degree node may span several blocks."""
    edges = cut_lineage(edges)
    block_count = max(1, math.ceil(edges.count() / edges_per_block))
    if block_count == 1:
        return edges.withColumn("block", lit(0)), block_count
    partitioned = edges.repartitionByRange(block_count, "source", "target")
    # Materialising also resets the size estimate, which would otherwise grow with each iteration.
    return (
        materialise(partitioned.withColumn("block", spark_partition_id())),
        block_count,
    )


def _local_components(blocks: DataFrame, seed: int) -> DataFrame:
    """Return the highest-ranked ``root`` connected to each ``node`` within each block."""

    def find_roots(block: pd.DataFrame) -> pd.DataFrame:
        nodes, source, target = _reindex_nodes(block)
        rank = pd.util.hash_array(nodes + seed).astype(np.int64)
        component = label_components_by_min_node(len(nodes), source, target)
        root = pd.Series(rank).groupby(component).transform("idxmax")
        return pd.DataFrame({"node": nodes, "root": nodes[root], "rank": rank[root]})

    return cut_lineage(
        blocks.groupBy("block").applyInPandas(
            find_roots, "node long, root long, rank long"
        )
    )


def _contract_edges(local_roots: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each node with its label and return the distinct edges, excluding self-loops."""
    source_labelled = (
        local_roots.join(labels, "node")
        .select(col("label").alias("source"), "root")
        .distinct()
    )
    contracted = source_labelled.join(labels.toDF("root", "target"), "root")
    return (
        contracted.where(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )


def _reindex_nodes(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted nodes and its edge endpoints as indices into that array."""
    nodes, indices = np.unique(
        np.concatenate([block.source, block.target]), return_inverse=True
    )
    return nodes, indices[: len(block)], indices[len(block) :]


def label_components_by_min_node(
    node_count: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label each of ``node_count`` nodes with the smallest node index in its component."""
    root = np.arange(node_count)
    while (roots_differ := root[source] != root[target]).any():
        source = root[source[roots_differ]]
        target = root[target[roots_differ]]
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
