"""Connected components by alternating star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice the
iteration count is logarithmic in the length of the longest chain, and no step collects a node's
neighbours, so the algorithm scales to both long chains and high-degree nodes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from registerflow.operators.joins import join_details
from registerflow.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node of its component.

    Root nodes have no row of their own.
    """
    links = edges.toDF("node", "root").hint("rebalance", "root")
    links = materialize(links.mapInArrow(_contract_batches, links.schema))
    while not _has_converged(links):
        links = materialize(_merge_roots(materialize(_compress_paths(links))))
    return links


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each batch of edges to save iterations and sparsify dense components."""
    for batch in batches:
        parents = {}
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        yield pa.record_batch(
            [list(parents), [_find_root(parents, node) for node in parents]],
            schema=batch.schema,
        )


def _find_root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _get_min_roots(links: DataFrame) -> DataFrame:
    """Return each node's minimum root as `least`. The result grows with the graph, so it is never broadcast."""
    return links.groupBy("node").agg(F.min("root").alias("least")).hint("merge")


def _compress_paths(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's own minimum root, if it has one."""
    root_parents = _get_min_roots(links).withColumnRenamed("node", "root")
    return join_details(links, root_parents, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _merge_roots(links: DataFrame) -> DataFrame:
    """Keep each node's minimum root and link its other roots to that minimum."""
    return (
        join_details(links, _get_min_roots(links), ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Check whether every node has exactly one root and no root has a root of its own."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        count_if("points").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
