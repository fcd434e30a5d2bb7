"""Connected components for graphs with string or integer node IDs.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The iteration count grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from fundtrail.scaling.hot_keys import find_hot_keys, with_group_aggregates
from fundtrail.workspace import materialize

BATCHES_PER_LOCAL_MERGE = 50


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (`node`, `root`) pairs for a two-column edge list, where `root` is the component's minimum node.

    Root nodes have no row of their own.
    """
    endpoint_columns = edges_df.columns
    components_df = _merged(
        edges_df.select(
            greatest(*endpoint_columns).alias("node"),
            least(*endpoint_columns).alias("root"),
        )
    )
    while not _has_converged(components_df):
        # Large-star never increases a node's number of smaller neighbours, so both steps can use the same hot keys.
        hot_keys = find_hot_keys(_symmetrize_edges(components_df), "node")
        components_df = _merged(
            _small_star(_large_star(components_df, hot_keys), hot_keys)
        )
    return components_df.distinct()


def _merged(edges_df: DataFrame) -> DataFrame:
    # The local merge depends on row order within each task, so materialize its output before any shuffle.
    node_type = edges_df.schema["node"].dataType.simpleString()
    return materialize(
        edges_df.filter("node != root").mapInArrow(
            _merge_local_components, f"node {node_type}, root {node_type}"
        )
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every component is a star, meaning any node with a smaller neighbour has only that neighbour."""
    neighbour_bounds = (
        F.min("neighbour").alias("lowest"),
        F.max("neighbour").alias("highest"),
    )
    nodes_df = _symmetrize_edges(edges_df).groupBy("node").agg(*neighbour_bounds)
    return nodes_df.filter("lowest < node AND lowest != highest").isEmpty()


def _large_star(edges_df: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df), "node", hot_keys, lowest=F.min("neighbour")
    )
    return neighbours_df.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(lowest, node) AS root"
    )


def _small_star(edges_df: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    smaller_neighbours_df = with_group_aggregates(
        edges_df, "node", hot_keys, lowest=F.min("root")
    )
    return smaller_neighbours_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each group of batches to reduce global iterations without increasing the edge count."""
    for batch_group in batched(batches, BATCHES_PER_LOCAL_MERGE):
        endpoints = [
            column.combine_chunks()
            for column in pa.Table.from_batches(batch_group).columns
        ]
        nodes = pc.unique(pa.concat_arrays(endpoints)).sort()
        left, right = (pc.index_in(column, nodes).to_numpy() for column in endpoints)
        roots = np.arange(len(nodes))
        while np.any(roots[left] != roots[right]):
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while np.any(roots != roots[roots]):
                roots = roots[roots]
        non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "node": nodes.take(non_root_indices),
                "root": nodes.take(roots[non_root_indices]),
            }
        )
