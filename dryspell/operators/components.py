"""Connected components by iterative graph contraction.

Each iteration merges every node into the lowest-hash node reachable within one task, considering at least all of
its neighbours. This removes a constant fraction of the nodes on average, regardless of the graph's topology, so
even a long chain converges in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from dryspell.operators.keyed import join_summary
from dryspell.sources.folders import stage

# Maximum number of Arrow batches of edges that a task holds in memory.
_BATCHES_PER_CHUNK = 100


def find_connected_components(edges: DataFrame, gather_by: str = "a") -> DataFrame:
    """Label each `node` with the minimum node id in its `component`, given edges between bigint nodes `a` and `b`.

    Isolated nodes are omitted. `gather_by` is a SQL partitioning expression over node `a`. Nodes with the same
    value are contracted together, which saves iterations if nodes in a component tend to share that value.
    """
    edges = stage(_normalize_edges(edges))
    merges = []
    while not edges.isEmpty():
        merges.append(stage(_find_merge_targets(edges, gather_by, seed=len(merges))))
        edges = stage(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", merges[-1]), "b", merges[-1])
            )
        )
    if not merges:
        return edges.toDF("node", "component")

    labels = merges.pop()
    for merge in reversed(merges):
        labels = stage(_relabel_nodes(merge, "component", labels))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return join_summary(labels, min_nodes, ["component"]).selectExpr(
        "node", "lowest AS component"
    )


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given in-memory `edges` of shape (2, n)."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, gather_by: str, seed: int) -> DataFrame:
    """Find each node's merge target. Rebalancing splits the edges of high-degree nodes across tasks."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    rebalanced = symmetric_edges.selectExpr("*", f"{gather_by} AS _group").hint(
        "rebalance", "_group"
    )
    hashed = rebalanced.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
    )
    targets = hashed.mapInArrow(_find_reachable_targets, "node bigint, target bigint")
    return targets.groupBy("node").agg(
        expr(f"min_by(target, xxhash64({seed}, target)) AS component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    return (
        df.join(label_lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _find_reachable_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node reachable within its chunk of edges.

    The bigint hash is one-to-one, so indexing the distinct hashes also indexes the nodes.
    """
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        a, b, a_hash, b_hash = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        _, first_indices, node_indices = np.unique(
            np.concatenate([a_hash, b_hash]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "target": nodes[
                    find_component_roots(len(nodes), node_indices.reshape(2, -1))
                ],
            }
        )
