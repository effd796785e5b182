"""Connected components by repeated local contraction.

Each task runs union-find on its edges in bounded batches and emits only a spanning forest. When a
node appears in several batches, its roots must be merged in turn, which is the same problem on a
smaller graph. After the first level, edges are partitioned by node and roots are chosen in a
pseudorandom order, so the recursion depth is logarithmic (Lacki, Mirrokni and Wlodarczyk, 2018).
Components stay distributed across the cluster regardless of their size or diameter.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake import storage
from framelake.session import ship_package

BATCH_EDGES = 2_000_000

# 2**64 divided by the golden ratio. Its powers are odd, so multiplying by them permutes 64-bit ids.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame, batch_edges: int = BATCH_EDGES) -> DataFrame:
    """Label each ``node`` in ``src`` and ``dst`` with a representative node as its ``component``.

    The input edges are consumed in the tasks that produce them and are never shuffled.
    """
    ship_package(edges.sparkSession)
    return _compute_components(edges, batch_edges, level=1)


def with_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique 64-bit ``node`` id and checkpoint the result so the ids stay stable."""
    return storage.checkpoint(df.withColumn("node", F.monotonically_increasing_id()))


def _compute_components(edges: DataFrame, batch_edges: int, level: int) -> DataFrame:
    contract = partial(_spanning_forests, batch_edges=batch_edges, level=level)
    forests = edges.select("src", "dst").mapInArrow(
        contract, "node long, root long, opens boolean"
    )
    # A retried task may have different batch boundaries, so checkpoint before any shuffle.
    forests, metrics = storage.checkpoint_with_metrics(
        forests, batches=F.count_if("opens")
    )
    if metrics["batches"] <= 1:
        return forests.select("node", F.col("root").alias("component"))

    labels = forests.groupBy("node").agg(F.min("root").alias("component"))
    min_root = F.min("root").over(Window.partitionBy("node"))
    root_edges = forests.select(
        F.col("root").alias("src"), min_root.alias("dst")
    ).filter("src != dst")
    contracted_edges, metrics = storage.checkpoint_with_metrics(root_edges.distinct())
    if not metrics["rows"]:
        return labels

    partitioned = _partition_edges_by_node(
        contracted_edges, metrics["rows"], batch_edges
    )
    parents = _compute_components(partitioned, batch_edges, level + 1).toDF(
        "component", "parent"
    )
    merged = labels.join(parents, "component", "left")
    return merged.select("node", F.coalesce("parent", "component").alias("component"))


def _partition_edges_by_node(
    edges: DataFrame, num_edges: int, batch_edges: int
) -> DataFrame:
    """Co-locate the edges of each node, skipping the shuffle if all edges fit in one batch."""
    if 2 * num_edges <= batch_edges:
        return edges.coalesce(1)
    symmetric = edges.union(edges.select("dst", "src"))
    num_partitions = math.ceil(2 * num_edges / batch_edges)
    return symmetric.repartitionByRange(
        num_partitions, "src", "dst"
    ).sortWithinPartitions("src")


def _spanning_forests(
    batches: Iterator[pa.RecordBatch], batch_edges: int, level: int
) -> Iterator[pa.RecordBatch]:
    multiplier = np.uint64(pow(_HASH_MULTIPLIER, level, 2**64))
    for edges in _rebatch(batches, batch_edges):
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        priorities = endpoints.astype(np.uint64) * multiplier
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = nodes[_union_find(*np.split(ranks, 2), len(nodes))]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "opens": np.arange(len(nodes)) == 0}
        )


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _union_find(u: np.ndarray, v: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorized union-find: link roots to their smallest neighbor, compress paths, repeat."""
    parent = np.arange(num_nodes)
    while u.size:
        np.minimum.at(parent, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        u, v = parent[u], parent[v]
        roots_differ = u != v
        u, v = u[roots_differ], v[roots_differ]
    return parent
