"""Connected components over a distributed edge list."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hydroprofile.llm.workspace import Store
from hydroprofile.operators.skew import salted_lookup

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, store: Store, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node to its component's minimum node, given materialized ``(node, root)`` edges.

    The minimum nodes have no output row. Each task first contracts a bounded number of edges.
    Large-star and small-star steps (Kiveris et al., 2014) then merge components across partitions,
    in a number of iterations that is logarithmic in the component size.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    while True:
        n_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        coalesced = edges.select("node", "root").coalesce(n_partitions)
        edges = store(coalesced.mapInArrow(contract_partition, "node long, root long"))
        if _is_star_forest(edges):
            return edges
        edges = store(_small_star(store(_large_star(edges))))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each node directly to the minimum node of its component within the batch."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    (left, right), parent = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    non_root = nodes[parent] != nodes
    return pa.record_batch({"node": nodes[non_root], "root": nodes[parent][non_root]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = edges.selectExpr(
        "stack(2, node, root, root, root) AS (root, neighbour)"
    )
    minima = neighbours.groupBy("root").agg(
        F.min("neighbour").alias("lowest"), count("*").alias("n")
    )
    joined = salted_lookup(edges, minima, "root", "node", size="n")
    return joined.select("node", col("lowest").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    minima = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("n")
    )
    joined = salted_lookup(edges, minima, "node", "root", size="n")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
