"""Distributed connected components for graphs that need not fit on one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import skewed_join
from lumigrid.llm.corpus import Batches, materialize_narrow

EDGE_SCHEMA = "node long, parent long"
# Approximate maximum number of edges that a task merges at a time.
EDGES_PER_MERGE = 2_000_000


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace a 2 x N edge array with an edge from each node to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[np.stack([children, root[children]])]


def to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x N edge array to a record batch with ``EDGE_SCHEMA``."""
    return pa.record_batch({"node": edges[0], "parent": edges[1]})


def _merge_partition_edges(batches: Batches) -> Batches:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_MERGE:
            yield to_edge_batch(to_star_edges(np.hstack(buffer)))
            buffer, edge_count = [], 0
    if buffer:
        yield to_edge_batch(to_star_edges(np.hstack(buffer)))


def connected_components(edges: DataFrame, node_count: int | None = None) -> DataFrame:
    """Map each ``node`` to the smallest node of its component, as ``parent``. Roots get no row.

    This alternates the two star steps of Kiveris et al. (2014). Each task merges its local edges,
    and then each edge is repointed to its grandparent. Edges are partitioned by their larger
    endpoint and parents are resolved with a join, so no task has to collect a whole component.
    ``node_count``, if known, determines the number of partitions.
    """
    while True:
        partitioned = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize_narrow(
            partitioned.mapInArrow(_merge_partition_edges, EDGE_SCHEMA), node_count
        )
        endpoints = edges.select(
            "node", "parent", F.lit(False).alias("has_child")
        ).union(edges.select("parent", F.lit(None), F.lit(True)))
        node_stats = endpoints.groupBy("node").agg(
            F.count("parent").alias("parents"),
            F.max("has_child").cast("int").alias("has_child"),
        )
        if not node_stats.filter(F.col("parents") + F.col("has_child") > 1).count():
            return edges
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        joined = skewed_join(edges, grandparents, ["parent"], "left")
        edges = joined.select("node", F.coalesce("above", "parent").alias("parent"))
