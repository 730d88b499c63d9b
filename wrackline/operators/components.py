"""Connected components of a graph with 64-bit node ids.

Edges are range-partitioned by node id, and each task contracts its local subgraph. Only nodes shared
by several tasks produce edges for the next pass. When neighbours have nearby ids, few nodes are shared
and two or three passes suffice. For any other numbering, choosing each local component's root by
hash still removes a constant fraction of the nodes per pass (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020), so the graph's diameter does not determine the number of passes.
The final pass runs once the edge count is small enough for a single task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize

# Approximate number of edges a task contracts at a time, which bounds its memory usage.
EDGES_AT_ONCE = 1_000_000
# An odd multiplier, so that multiplying by any of its powers permutes the 64-bit integers.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the bigint columns ``a`` and ``b`` with the smallest node id in its ``component``."""
    return _find_components(edges, 1)


def _find_components(edges: DataFrame, pass_no: int) -> DataFrame:
    edges = materialize(edges.select("a", "b"))
    if edges.count() < EDGES_AT_ONCE:
        contract_final = partial(_contract_edges, at_once=EDGES_AT_ONCE, mixer=1)
        return materialize(
            edges.coalesce(1).mapInArrow(
                contract_final, "node bigint, component bigint"
            )
        )

    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    ).orderBy("a", "b")
    contract = partial(
        _contract_edges,
        at_once=EDGES_AT_ONCE,
        mixer=pow(_HASH_MULTIPLIER, pass_no, 1 << 63),
    )
    local_labels = symmetric_edges.mapInArrow(contract, "node bigint, component bigint")
    nodes = materialize(
        local_labels.groupBy("node").agg(F.collect_set("component").alias("leaders"))
    )

    root_edges = (
        nodes.selectExpr("array_min(leaders) AS a", "explode(leaders) AS b")
        .filter("a != b")
        .distinct()
    )
    merged_roots = _find_components(root_edges, pass_no + 1).toDF("leader", "merged")
    node_roots = lookup_join(
        nodes.selectExpr("node", "array_min(leaders) AS leader"),
        merged_roots,
        ["leader"],
    )
    labels = materialize(
        node_roots.selectExpr("node", "coalesce(merged, leader) AS part")
    )
    return lookup_join(
        labels, labels.groupBy("part").agg(F.min("node").alias("component")), ["part"]
    ).drop("part")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], at_once: int, mixer: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with its local component's root: the node with the smallest hash, ``node * mixer``."""
    for chunk in _chunk_batches(batches, at_once):
        endpoints = np.concatenate([column.to_numpy() for column in chunk.columns])
        _, first_indexes, inverse_indexes = np.unique(
            endpoints * mixer, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indexes]
        roots = _label_local_components(*inverse_indexes.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _label_local_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, for nodes indexed from 0."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent
