"""Hamming-distance search over 64-bit fingerprints, using a hierarchical index in Gray order.

Neighbours in Gray order agree in most of their leading bits. Each node of the index stores the bits
that all its descendants share and no ancestor stores. A search accumulates the distance along its
path and prunes a subtree as soon as that exceeds the maximum (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries over MapReduce", 2015).

Fingerprints are range-partitioned into blocks of about equal size, so a dense cluster spans many
blocks. The levels above the blocks route fingerprints; the levels below are built in the tasks.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from gradeloop.llm.components import to_star_edges
from gradeloop.llm.frames import bounded_sample
from gradeloop.workspace import materialize

_FAN_OUT = 4
_PATH_BATCH_SIZE = 1 << 15
_ROUTING_BATCH_SIZE = 1 << 12
_SAMPLE_PER_BLOCK = 16
_MIN_BLOCK_ROWS = 1024
# Caps the boundaries and upper levels sent to every task at 8 MB. Past this limit, blocks get larger.
_MAX_BLOCKS = 1 << 18
_ALL_BITS = ~np.uint64(0)


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned fingerprint in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> np.uint64(shift))
    return fingerprints


class GrayIndex:
    """A search tree over bit patterns in Gray order. Only the bits set in `masks` are compared."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(patterns), _ALL_BITS) if masks is None else masks
        self._levels = []
        while True:
            count = len(patterns)
            patterns, masks = (
                np.pad(values, (0, -count % _FAN_OUT), "edge").reshape(-1, _FAN_OUT)
                for values in (patterns, masks)
            )
            if count <= _FAN_OUT:
                self._levels.append((count, patterns, masks))
                return
            shared_bits = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            self._levels.append((count, patterns, masks & ~shared_bits[:, None]))
            patterns, masks = patterns[:, 0], shared_bits

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and leaf indices of pairs whose masked Hamming distance is at most `max_distance`."""
        top_level = len(self._levels) - 1
        zeros = np.zeros(len(queries), np.intp)
        stack = [(top_level, np.arange(len(queries)), zeros, zeros.astype(np.uint8))]
        while stack:
            level, query_idx, parents, distances = stack.pop()
            if len(query_idx) > _PATH_BATCH_SIZE:
                halves = (
                    np.array_split(values, 2)
                    for values in (query_idx, parents, distances)
                )
                stack += [(level, *half) for half in zip(*halves)]
                continue
            count, patterns, masks = self._levels[level]
            diff_bits = (
                patterns.take(parents, 0) ^ queries[query_idx, None]
            ) & masks.take(parents, 0)
            distances = (distances[:, None] + np.bitwise_count(diff_bits)).ravel()
            in_range = np.flatnonzero(distances <= max_distance)
            paths = in_range // _FAN_OUT
            nodes = (parents[paths] - paths) * _FAN_OUT + in_range
            is_valid = nodes < count
            if level:
                stack.append(
                    (
                        level - 1,
                        query_idx[paths[is_valid]],
                        nodes[is_valid],
                        distances[in_range[is_valid]],
                    )
                )
            else:
                yield query_idx[paths[is_valid]], nodes[is_valid]


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _compute_block_boundaries(
    fingerprints_df: DataFrame, row_count: int, block_rows: int
) -> np.ndarray:
    """Return the Gray ranks that separate blocks. They affect load balance, never the result."""
    num_cores = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(row_count / block_rows),
        min(4 * num_cores, row_count // _MIN_BLOCK_ROWS),
    )
    sample_size = _SAMPLE_PER_BLOCK * min(num_blocks, _MAX_BLOCKS)
    sample = bounded_sample(
        fingerprints_df, col("fingerprint"), sample_size, row_count
    ).toArrow()
    quantiles = np.sort(gray_rank(_to_uint64(sample[0])))[::_SAMPLE_PER_BLOCK].tolist()
    # Between two quantiles, split at the rank with the most trailing zeros to maximize the bits
    # shared within the blocks on both sides.
    bits_to_clear = [
        (high, (low ^ high).bit_length() - 1) for low, high in pairwise(quantiles)
    ]
    return np.array([high >> bits << bits for high, bits in bits_to_clear], np.uint64)


def _build_blocks(fingerprints_df: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Group fingerprints into blocks, with the mask and pattern of each block's shared bits."""

    @arrow_udf("long")
    def get_block_id(values: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, gray_rank(_to_uint64(values)), "right")
        )

    return fingerprints_df.groupBy(get_block_id("fingerprint").alias("block")).agg(
        expr("bit_and(fingerprint) AS pattern"),
        expr("bit_and(fingerprint) | ~bit_or(fingerprint) AS mask"),
        expr("collect_list(fingerprint) AS fingerprints"),
    )


def _route_to_candidate_blocks(blocks_df: DataFrame, max_distance: int) -> DataFrame:
    """Emit each block as a `home` row, and its fingerprints as queries to later blocks in range."""
    summaries = blocks_df.select("block", "pattern", "mask").toArrow().sort_by("block")
    block_ids = summaries["block"].to_numpy()
    block_index = GrayIndex(
        _to_uint64(summaries["pattern"]), _to_uint64(summaries["mask"])
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, members in zip(
                batch["block"].to_pylist(), batch["fingerprints"]
            ):
                fingerprints = members.values.to_numpy()
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "home": [True],
                        "fingerprints": [fingerprints],
                    }
                )
                for chunk in np.array_split(
                    fingerprints, math.ceil(len(fingerprints) / _ROUTING_BATCH_SIZE)
                ):
                    query_idx, leaf_idx = np.hstack(
                        [*block_index.search(chunk.view(np.uint64), max_distance)]
                    )
                    is_later = block_ids[leaf_idx] > block_id
                    probes = pa.table(
                        {
                            "to": block_ids[leaf_idx[is_later]],
                            "who": chunk[query_idx[is_later]],
                        }
                    )
                    for grouped in (
                        probes.group_by("to").aggregate([("who", "list")]).to_batches()
                    ):
                        columns = [
                            grouped["to"],
                            pa.repeat(False, len(grouped)),
                            grouped["who_list"],
                        ]
                        yield pa.record_batch(
                            columns, ["block", "home", "fingerprints"]
                        )

    return blocks_df.mapInArrow(
        route, "block long, home boolean, fingerprints array<long>"
    )


def link_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance` bits.

    `fingerprints_df` must be materialized, with distinct longs in the column `fingerprint`. A task
    holds one block of about `block_rows` rows at a time and reduces its matches to star edges.
    """
    spark = fingerprints_df.sparkSession
    schema = "node long, root long"
    row_count = fingerprints_df.count()
    if not row_count:
        return spark.createDataFrame([], schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_home, members in zip(
                batch["home"].to_pylist(), batch["fingerprints"]
            ):
                queries = _to_uint64(members.values)
                if is_home:
                    queries = leaves = queries[np.argsort(gray_rank(queries))]
                    index = GrayIndex(leaves)
                for query_idx, leaf_idx in index.search(queries, max_distance):
                    edges = to_star_edges(
                        queries[query_idx].view(np.int64),
                        leaves[leaf_idx].view(np.int64),
                    )
                    if len(edges[0]):
                        yield pa.record_batch(list(edges), ["node", "root"])

    boundaries = _compute_block_boundaries(fingerprints_df, row_count, block_rows)
    routed_df = _route_to_candidate_blocks(
        materialize(_build_blocks(fingerprints_df, boundaries)), max_distance
    )
    partitioned_df = routed_df.repartition(len(boundaries) + 1, "block")
    return partitioned_df.sortWithinPartitions("block", desc("home")).mapInArrow(
        search, schema
    )
