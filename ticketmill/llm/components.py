"""Task-local and distributed connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from ticketmill.llm.tasks import Batches, map_groups
from ticketmill.workspace import checkpoint

BATCH_EDGES = 1 << 20
_MIN_BATCHES = 4


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to `num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def build_spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each endpoint to the smallest id in its component, preserving connectivity with one edge per node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    return (
        nodes,
        nodes[
            find_local_roots(len(nodes), endpoints[: len(left)], endpoints[len(left) :])
        ],
    )


def connected_components(edges: DataFrame, batch_edges: int = BATCH_EDGES) -> DataFrame:
    """Return each `node` with the smallest node it is connected to, as `component`.

    Expects materialized edges in two integer columns. The smallest node of each component is omitted. In every
    iteration, each node picks its smallest neighbour as parent, shortcuts to its grandparent, and moves its other
    edges to the parents (Liu and Tarjan, 2019). Even a path graph needs only about log n iterations, each of which
    is checkpointed. Iterations use `contract_edge_batches` to avoid skew: a high-degree node's edges are spread
    across all tasks, and its parent is chosen from one row per batch.
    """
    src, dst = (col(name).cast("long") for name in edges.columns)
    edges = (
        edges.where(src != dst)
        .select(greatest(src, dst), least(src, dst))
        .toDF("node", "root")
    )
    num_edges, edges = edges.count(), edges.distinct()
    has_changed = num_edges > 0
    while has_changed:
        stars = contract_edge_batches(
            edges, max(_MIN_BATCHES, math.ceil(num_edges / batch_edges))
        )
        stars = stars.withColumn(
            "parent", F.min("root").over(Window.partitionBy("node"))
        )
        edges = checkpoint(
            map_groups(
                stars,
                ["batch"],
                _relink_to_parents,
                "node long, root long, moved boolean",
            )
        )
        num_edges, has_changed = edges.agg(count("*"), bool_or("moved")).first()
    return edges.select("node", col("root").alias("component")).distinct()


def contract_edge_batches(edges: DataFrame, batches: int) -> DataFrame:
    """Hash-partition edges by both endpoints and return one row per `batch` and `node` with its batch-local `root`."""

    def contract_batch(batch: pa.Table) -> Batches:
        nodes, roots = build_spanning_stars(
            batch["node"].to_numpy(), batch["root"].to_numpy()
        )
        yield pa.record_batch(
            {
                "batch": pa.repeat(batch["batch"][0], len(nodes)),
                "node": nodes,
                "root": roots,
            }
        )

    batched_edges = edges.select(
        "node", "root", pmod(xxhash64("node", "root"), lit(batches)).alias("batch")
    )
    return map_groups(
        batched_edges, ["batch"], contract_batch, "batch long, node long, root long"
    )


def _relink_to_parents(stars: pa.Table) -> Batches:
    """Yield a batch's edges for the next iteration. `moved` is false once all batches agree on every node's root."""
    stars = stars.sort_by("node")
    nodes, roots, parents = (
        stars[name].to_numpy() for name in ("node", "root", "parent")
    )
    is_converged = roots == parents
    nodes, roots = build_spanning_stars(
        np.where(is_converged, nodes, parents), parents[np.searchsorted(nodes, roots)]
    )
    edges = pa.record_batch(
        {
            "node": nodes,
            "root": roots,
            "moved": np.full(len(nodes), not is_converged.all()),
        }
    )
    yield edges.filter(nodes != roots)
