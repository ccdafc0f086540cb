"""Near-duplicate embeddings: candidates from an inverted multi-index, verified by exact cosine.

Exact duplicates are collapsed into one vector with a count. Each vector is then assigned to one
cell and probes its nearest cells with an equal or higher id, so a pair is compared at most once and
links can be counted locally. Pairs are never shuffled: a task emits a count and one edge per vector.

Most probes find no match, so they first run on sketches an eighth of a vector's size. Full vectors
are then shuffled only to the cells in which their sketch could not rule out a link.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from gradeloop.functions.sql import with_columns, alias_expressions, create_empty_df
from gradeloop.llm.components import union_sets, assign_component_ids
from gradeloop.llm.frames import bounded_sample, quoted_col
from gradeloop.llm.multi_index import MultiIndex, split_into_chunks, normalize_rows
from gradeloop.llm.vector_sketches import Sketches, to_sketches
from gradeloop.scaling.joins import lookup_join
from gradeloop.workspace import log, materialize

_SEARCH_RESULT_SCHEMA = "node long, root long, n_links long"
# A shard is a range of cells, keyed by its first cell. `visits` holds probed cells as offsets from it.
_SHARD_PROBE_TYPE = "struct<shard: long, visits: array<short>>"
_MAX_CELLS_PER_SHARD = 1 << 15
# Indexed rows are replicated for each tile of queries, so the smaller sketches use larger tiles.
_SKETCHES_PER_VECTOR = 4
_DIGEST = "struct(xxhash64(vector), xxhash64(0, vector))"
_IS_VALID_VECTOR = """NOT exists(vector, x -> x IS NULL)
    AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')
    AND (array_min(vector) != 0 OR array_max(vector) != 0)"""


def _fold_to_width(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return unit vectors of length `width`, zero-padding shorter inputs and wrapping longer ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths != width).any():
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        col_idx = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_idx]
        values = np.bincount(
            row_idx * width + col_idx % width, values, len(lengths) * width
        )
    return normalize_rows(values.reshape(-1, width))


def _sample_exact_neighbours(
    distinct_df: DataFrame, query_ids: np.ndarray, queries: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Search by brute force and return the queries that match, with one random neighbour each."""
    width = queries.shape[1]

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _fold_to_width(batch["vector"], width)
            node_ids = batch["node"].to_numpy()
            for chunk in split_into_chunks(
                np.argsort(batch["draw"].to_numpy()), len(queries)
            ):
                hits = (queries @ unit_vectors[chunk].T >= threshold) & (
                    query_ids[:, None] != node_ids[chunk]
                )
                matched_idx = np.flatnonzero(hits.any(axis=1))
                neighbours = batch.take(chunk[hits[matched_idx].argmax(axis=1)])
                yield neighbours.append_column("query", pa.array(matched_idx))

    df = distinct_df.selectExpr("node", "vector", "xxhash64(1, digest) AS draw")
    by_query = df.mapInArrow(
        find_neighbours, with_columns(df, query="0L").schema
    ).groupBy("query")
    neighbours = by_query.agg(min_by("vector", "draw").alias("vector")).toArrow()
    return queries[neighbours["query"].to_numpy()], _fold_to_width(
        neighbours["vector"], width
    )


def _choose_cells_per_shard(index: MultiIndex, num_tiles: float, num_cores: int) -> int:
    """Return the number of cells per shard: whole grid rows, unless they exceed half a tile.

    A vector's nearest cells lie in few grid rows, so splitting a row sends it to an extra shard.
    """
    row_aligned_cells = index.codewords * math.ceil(index.codewords / (4 * num_cores))
    return min(
        row_aligned_cells,
        math.ceil(index.grid_cells / (2 * num_tiles)),
        _MAX_CELLS_PER_SHARD,
    )


def _group_probes_by_shard(
    cells: np.ndarray, probe_mask: np.ndarray, cells_per_shard: int
) -> pa.ListArray:
    """Group each row's cells selected by `probe_mask` into one probe struct per shard."""
    sorted_cells = np.sort(np.where(probe_mask, cells, -1), axis=1)
    row_idx, col_idx = np.nonzero(sorted_cells >= 0)
    shards, offsets = np.divmod(sorted_cells[row_idx, col_idx], cells_per_shard)
    starts = np.flatnonzero(np.diff(row_idx, prepend=-1) | np.diff(shards, prepend=-1))
    offset_lists = pa.ListArray.from_arrays(
        np.append(starts, len(offsets)), offsets.astype(np.int16)
    )
    first_cells = shards[starts] * cells_per_shard
    shard_probes = pa.StructArray.from_arrays(
        [first_cells, offset_lists], ["shard", "visits"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx[starts], np.arange(len(cells) + 1)), shard_probes
    )


def _assign_cells(
    distinct_df: DataFrame, index: MultiIndex, num_probes: int, cells_per_shard: int
) -> DataFrame:
    """Replace each vector with its `width`, `sketch`, assigned `cell` and shard probes (`trips`)."""
    width = index.crowds.shape[1]

    def assign_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = _fold_to_width(chunk["vector"], width)
        nearest_cells = np.column_stack(
            list(islice(index.nearest_cells(unit_vectors), num_probes))
        )
        lengths = chunk["width"].to_numpy()
        width_matches = lengths[:, None] == width
        in_cluster, near_cluster = (
            mask & width_matches for mask in index.crowd_cells(unit_vectors)
        )
        cluster_cells = np.broadcast_to(
            index.grid_cells + np.arange(len(index.crowds)), in_cluster.shape
        )
        own_cell = np.hstack([nearest_cells[:, :1], cluster_cells * in_cluster]).max(
            axis=1, keepdims=True
        )
        probe_mask = np.hstack(
            [nearest_cells >= own_cell, near_cluster & (cluster_cells > own_cell)]
        )
        probes = _group_probes_by_shard(
            np.hstack([nearest_cells, cluster_cells]), probe_mask, cells_per_shard
        )
        sketches = to_sketches(unit_vectors, faithful=lengths <= width)
        sketched = chunk.drop_columns("vector").append_column("sketch", sketches)
        return sketched.append_column("cell", pa.array(own_cell[:, 0])).append_column(
            "trips", probes
        )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_per_row = num_probes + len(index.crowds) + 4 * index.codewords
        for batch in batches:
            yield from (
                assign_chunk(batch.take(idx))
                for idx in split_into_chunks(np.arange(len(batch)), values_per_row)
            )

    df = distinct_df.selectExpr("node", "copies", "size(vector) AS width", "vector")
    schema = f"node long, copies long, width int, sketch binary, cell long, trips array<{_SHARD_PROBE_TYPE}>"
    return df.mapInArrow(assign_batches, schema)


def _group_into_tiles(probes_df: DataFrame, tile_rows: int) -> GroupedData:
    """Partition indexed rows and query rows into tiles of about `tile_rows` of each.

    A query row lists all cells that a vector probes in a `shard` as `visits`. A row with no `visits`
    is an indexed row (`resident`) in the vector's own shard. Skewed shards are salted on both sides,
    and every bucket of indexed rows is paired with every bucket of query rows.
    """
    df = with_columns(probes_df, resident="size(visits) = 0")
    bucket_counts = alias_expressions(
        resident_parts=f"ceil(count_if(resident) / {tile_rows})",
        visitor_parts=f"ceil(count_if(NOT resident) / {tile_rows})",
    )
    skewed_df = (
        df.groupBy("shard")
        .agg(*bucket_counts)
        .filter("greatest(resident_parts, visitor_parts) > 1")
    )
    salted_df = with_columns(
        lookup_join(df, materialize(skewed_df), ["shard"]),
        own="pmod(xxhash64(node), greatest(IF(resident, resident_parts, visitor_parts), 1))",
        met="explode(sequence(0, greatest(IF(resident, visitor_parts, resident_parts), 1) - 1))",
    )
    tile_expr = (
        "IF(resident, shiftleft(own, 32) + met, shiftleft(met, 32) + own) AS tile"
    )
    return salted_df.selectExpr(*df.columns, tile_expr).groupBy(
        "shard", "tile", "width"
    )


def _iter_comparison_blocks(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield positions of query rows, of one cell's indexed rows, and a mask deduplicating pairs."""
    node = tile["node"].to_numpy()
    cell = tile["cell"].to_numpy()
    target_cells = pc.add(pc.list_flatten(tile["visits"]), tile["shard"][0])
    probes = pa.table(
        {"cell": target_cells, "row": pc.list_parent_indices(tile["visits"])}
    )
    probes = probes.group_by("cell", use_threads=False).aggregate([("row", "list")])
    indexed_rows = np.flatnonzero(tile["resident"].to_numpy())
    indexed_rows = indexed_rows[np.argsort(cell[indexed_rows])]
    probed_cells = probes["cell"].to_numpy()
    spans = np.searchsorted(
        cell[indexed_rows], np.column_stack([probed_cells, probed_cells + 1])
    )
    for (start, end), query_rows in zip(spans, probes["row_list"]):
        if start < end:
            member_rows = indexed_rows[start:end]
            for chunk in split_into_chunks(
                query_rows.values.to_numpy(), len(member_rows)
            ):
                from_earlier_cell = cell[chunk, None] < cell[member_rows[0]]
                yield chunk, member_rows, from_earlier_cell | (
                    node[chunk, None] < node[member_rows]
                )


def _filter_candidates(tile: pa.Table, max_angle: float) -> pa.Table:
    """Return the nodes that may link: queries with the `cell` to probe, indexed rows with null."""
    node = tile["node"].to_numpy()
    cell = tile["cell"].to_numpy()
    sketches = Sketches(tile["sketch"])
    is_candidate = np.zeros(len(tile), bool)
    probes = []
    for query_rows, member_rows, pair_mask in _iter_comparison_blocks(tile):
        may_link = pair_mask & sketches.may_link(query_rows, member_rows, max_angle)
        if may_link.any():
            is_candidate[member_rows[may_link.any(axis=0)]] = True
            probes.append(
                (node[query_rows[may_link.any(axis=1)]], cell[member_rows[0]])
            )
    nodes, cells = zip((node[is_candidate], -1), *probes)
    cells = np.repeat(cells, list(map(len, nodes)))
    return pa.table(
        {"node": np.concatenate(nodes), "cell": pa.array(cells, mask=cells < 0)}
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine and return link counts and star edges."""
    node = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _fold_to_width(tile["vector"], tile["width"][0].as_py())
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for query_rows, member_rows, pair_mask in _iter_comparison_blocks(tile):
        left, right = np.nonzero(
            pair_mask
            & (unit_vectors[query_rows] @ unit_vectors[member_rows].T >= threshold)
        )
        left, right = query_rows[left], member_rows[right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_sets(roots, left, right)
    return pa.table({"node": node, "root": node[roots], "n_links": link_counts}).filter(
        link_counts > 0
    )


def _find_similarity_links(
    distinct_df: DataFrame,
    threshold: float,
    target_recall: float,
    sample_rows: int,
    recall_queries: int,
    cell_rows: int,
    tile_values: int,
) -> DataFrame:
    """Return rows of `node`, a `root` in the same component, and a partial `n_links` count."""
    spark = distinct_df.sparkSession
    row_count, width = distinct_df.selectExpr(
        "count(*)", "mode(size(vector), true)"
    ).first()
    if not row_count:
        return create_empty_df(spark, _SEARCH_RESULT_SCHEMA)
    sample = bounded_sample(
        distinct_df, col("digest"), sample_rows, row_count
    ).toArrow()
    unit_vectors = _fold_to_width(sample["vector"], width)
    # Hold out the recall queries: measuring on the training vectors would overestimate recall.
    num_held_out = min(recall_queries, len(unit_vectors) // 2)
    index = MultiIndex.fit(
        unit_vectors[num_held_out:], row_count / cell_rows, threshold
    )

    unclustered_idx = np.flatnonzero(
        ~index.crowd_cells(unit_vectors[:num_held_out])[0].any(axis=1)
    )
    queries = unit_vectors[unclustered_idx]
    true_pairs = _sample_exact_neighbours(
        distinct_df, sample["node"].to_numpy()[unclustered_idx], queries, threshold
    )
    num_probes = max(
        index.probes_for(*true_pairs, target_recall),
        index.probes_for(queries, index.farthest_neighbours(queries), target_recall),
    )
    log.info(
        "multi-index: %d of %d cells reach the target recall",
        num_probes,
        index.grid_cells,
    )

    tile_rows = max(1, tile_values // width)
    sketch_rows = _SKETCHES_PER_VECTOR * tile_rows
    num_cores = spark.sparkContext.defaultParallelism
    cells_per_shard = _choose_cells_per_shard(index, row_count / sketch_rows, num_cores)
    assigned_df = materialize(
        _assign_cells(distinct_df, index, num_probes, cells_per_shard)
    )
    shard_expr = f"cell - cell % {cells_per_shard}"
    offset_expr = f"smallint(cell % {cells_per_shard})"
    explode_probes = f"inline(array_append(trips, CAST(struct({shard_expr}, array()) AS {_SHARD_PROBE_TYPE})))"
    sketches_df = assigned_df.selectExpr(
        "node", "width", "cell", "sketch", explode_probes
    )
    prefiltered_df = _group_into_tiles(sketches_df, sketch_rows).applyInArrow(
        lambda tile: _filter_candidates(tile, math.acos(threshold)),
        "node long, cell long",
    )
    by_shard = with_columns(prefiltered_df, shard=shard_expr).groupBy("node", "shard")
    probes_df = by_shard.agg(*alias_expressions(visits=f"collect_set({offset_expr})"))
    probes_df = assigned_df.select("node", "width", "cell").join(probes_df, "node")
    probes_df = materialize(
        with_columns(probes_df, shard=f"coalesce(shard, {shard_expr})")
    )
    candidates_df = distinct_df.select("node", "copies", "vector").join(
        probes_df, "node"
    )
    verified_df = _group_into_tiles(candidates_df, tile_rows).applyInArrow(
        lambda tile: _verify_candidates(tile, threshold), _SEARCH_RESULT_SCHEMA
    )
    clustered_df = assigned_df.filter(col("cell") >= index.grid_cells)
    clusters_df = clustered_df.groupBy("cell").agg(
        *alias_expressions(root="min(node)", everyone="sum(copies)")
    )
    cluster_links_df = clustered_df.join(broadcast(clusters_df), "cell")
    return materialize(
        verified_df.union(
            cluster_links_df.selectExpr("node", "root", "everyone - copies")
        )
    )


def cluster_by_embedding(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    target_recall: float = 0.95,
    sample_rows: int = 32_768,
    recall_queries: int = 2048,
    cell_rows: int = 32,
    tile_values: int = 1 << 21,
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (its component's smallest id) and `kept`.

    Pairs are linked only if their double-precision cosine similarity is at least `threshold`. Every
    row is indexed. The codebooks are fitted on `sample_rows` vectors and target about `cell_rows`
    vectors per cell. Enough cells are probed to reach `target_recall` both for the true neighbours
    of `recall_queries` held-out vectors, found by brute force over all rows, and for neighbours
    exactly at the threshold. Recall is higher for closer pairs, and exact duplicates are always
    found. A task holds about twice `tile_values` numbers, or four times that in sketch form. Cell
    sizes and link counts are not capped.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked,
    nor are pairs of different lengths. Repeated rows are linked like any exact duplicates. A row
    with a null id can be linked, but never supplies a component id and is not kept. Other columns
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors_df = df.select(
        quoted_col(id_column).alias("id"), quoted_col(vector_column).alias("vector")
    )
    vectors_df = with_columns(
        vectors_df, digest=f"IF({_IS_VALID_VECTOR}, {_DIGEST}, NULL)"
    )
    dedup_aggs = alias_expressions(
        vector="first(vector)", first_id="min(id)", copies="count(*)"
    )
    distinct_df = (
        vectors_df.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
    )
    distinct_df = materialize(
        with_columns(distinct_df, node="monotonically_increasing_id()")
    )

    links_df = _find_similarity_links(
        distinct_df,
        threshold,
        target_recall,
        sample_rows,
        recall_queries,
        cell_rows,
        tile_values,
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("others"))
    nodes_df = distinct_df.drop("vector").join(link_counts_df, "node", "left")
    components_df = assign_component_ids(
        nodes_df, "node", links_df.select("node", "root")
    )
    ids_df = vectors_df.select("id", "digest", xxhash64("id").alias("id_hash"))
    component_id = when(col("digest").isNull(), col("id")).otherwise(
        col("component_id")
    )
    return lookup_join(ids_df, components_df, ["digest"]).select(
        col("id").alias(id_column),
        expr("coalesce(copies - 1, 0) + coalesce(others, 0) AS n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )
