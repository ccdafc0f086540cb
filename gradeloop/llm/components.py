"""Distributed connected components for graphs too large for a single machine.

Alternates the large-star and small-star operations of Kiveris et al. ("Connected Components in
MapReduce and Beyond", 2014). Small-star is extended so that each task runs union-find on its local
edges, which avoids shuffling all members of a component to the same task as its root.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from gradeloop.scaling.joins import lookup_join
from gradeloop.workspace import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of `left[i]` and `right[i]`. `roots` maps each element to its set minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, indices[: len(left)], indices[len(left) :])
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_partitions(edges_df: DataFrame, links_at_once: int) -> DataFrame:
    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((2, 0), np.int64)]
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= links_at_once:
                star_edges = np.stack(to_star_edges(*np.hstack(buffer)))
                # The last node may have more edges in the next batch, so keep its edge buffered.
                carry_over = star_edges[0] == buffer[-1][0, -1]
                yield pa.record_batch(
                    list(star_edges[:, ~carry_over]), ["node", "root"]
                )
                buffer = [star_edges[:, carry_over]]
        yield pa.record_batch(list(to_star_edges(*np.hstack(buffer))), ["node", "root"])

    return edges_df.mapInArrow(contract_edges, "node long, root long")


def connected_components(
    edges_df: DataFrame, *, links_at_once: int = 1_000_000
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges_df` has two non-null long columns. Edge direction, self-loops and duplicates are ignored.
    Each task buffers about `links_at_once` edges in memory. Every iteration is materialized to
    shared storage.
    """
    oriented_df = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        partitioned_df = oriented_df.repartition("node").sortWithinPartitions("node")
        star_edges_df = materialize(_contract_partitions(partitioned_df, links_at_once))
        endpoints_df = star_edges_df.selectExpr(
            "stack(2, node, root, root, NULL) AS (root, above)"
        )
        # A node has converged if it only appears as a root, or has one edge and is never a root.
        unconverged_df = materialize(
            endpoints_df.groupBy("root")
            .agg(F.min("above").alias("above"), count("*").alias("roles"))
            .filter("above IS NOT NULL AND roles > 1")
            .drop("roles")
        )
        if unconverged_df.isEmpty():
            return star_edges_df
        joined_df = lookup_join(star_edges_df, unconverged_df, ["root"])
        oriented_df = joined_df.selectExpr("node", "coalesce(above, root) AS root")


def assign_component_ids(
    nodes_df: DataFrame, key: str, edges_df: DataFrame
) -> DataFrame:
    """Replace each node's `first_id` with `component_id`, the minimum `first_id` in its component.

    `nodes_df` must be unique on the long column `key`, which `edges_df` references.
    """
    roots_df = connected_components(edges_df).withColumnRenamed("node", key)
    labeled_df = materialize(
        nodes_df.join(roots_df, key, "left").withColumn("root", coalesce("root", key))
    )
    component_ids_df = labeled_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(labeled_df, component_ids_df, ["root"]).drop("root", "first_id")
