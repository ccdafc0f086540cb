import math
from collections import Counter

import numpy as np
import pytest

from gradeloop.llm.embedding_duplicates import cluster_by_embedding
from gradeloop.llm.multi_index import MultiIndex, normalize_rows
from gradeloop.llm.vector_sketches import Sketches, to_sketches
from tests.llm.texts import collect_sorted, expected_components
from tests.settings import LARGE_SCALE_SETTINGS, configured


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_actual_and_expected_groups(spark, vectors: np.ndarray, **options):
    vectors = vectors.astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return collect_sorted(cluster_by_embedding(df, **options), "vec_id"), adjacency


def test_nearest_cells_are_ordered_by_distance():
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((300, 9)))
    index = MultiIndex.fit(unit_vectors, 49, 0.9)
    centroids = np.array(
        [np.append(a, b) for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    distances = ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        np.column_stack(list(index.nearest_cells(unit_vectors)))
        == distances.argsort(axis=1)
    ).all()


@pytest.mark.parametrize("width", [2, 7, 64, 769])
@pytest.mark.parametrize("spikiness", [1, 5])
def test_sketches_have_no_false_negatives(width, spikiness):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.standard_normal((200, width)) ** spikiness)
    vectors = np.vstack([unit_vectors, make_vectors_at_cosine(unit_vectors, 0.9, rng)])
    sketches = Sketches(to_sketches(vectors, np.ones(400, bool)))
    pairs = np.arange(400).reshape(2, -1, 1)
    assert all(
        sketches.may_link(left, right, math.acos(0.9)) for left, right in zip(*pairs)
    )


def test_sketches_are_compact_and_prune_dissimilar_pairs_only_when_reliable():
    unit_vectors = normalize_rows(np.random.default_rng(4).standard_normal((500, 64)))
    indices = np.arange(500)
    reliable, unreliable = (
        to_sketches(unit_vectors, np.full(500, flag)) for flag in (True, False)
    )
    assert len(reliable[0].as_py()) == 33
    assert (
        Sketches(reliable).may_link(indices, indices, math.acos(0.9)) == np.eye(500)
    ).all()
    assert Sketches(unreliable).may_link(indices, indices, 0).all()


@pytest.mark.parametrize("options", [{}, {"sample_rows": 800, "cell_rows": 1}])
def test_high_recall_and_no_false_positives_near_threshold(spark, options):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((2000, 64)))
    neighbors = [
        make_vectors_at_cosine(base[:600], 0.903, rng),
        make_vectors_at_cosine(base[600:1000], 0.897, rng),
    ]
    actual, adjacency = compute_actual_and_expected_groups(
        spark, np.vstack([base, *neighbors]), **options
    )
    link_counts = np.array([row.n_links for row in actual])
    assert (link_counts <= adjacency.sum(axis=1)).all() and adjacency.sum() == 1200
    assert link_counts.sum() >= 0.9 * adjacency.sum()
    assert sum(not row.kept for row in actual) == link_counts.sum() / 2


def test_counts_each_link_once_with_dense_clusters_duplicates_and_split_tiles(spark):
    rng = np.random.default_rng(2)
    center = normalize_rows(rng.standard_normal((1, 16)))
    near_center = make_vectors_at_cosine(center, 0.88, rng)
    far_center = make_vectors_at_cosine(center, 0.1, rng)
    cluster_specs = [
        (center, 0.995),
        (near_center, 0.995),
        (center, 0.93),
        (far_center, 0.95),
    ]
    parts = [
        make_vectors_at_cosine(np.repeat(centroid, 120, axis=0), cosine, rng)
        for centroid, cosine in cluster_specs
    ]
    parts += [
        rng.standard_normal((200, 16)),
        parts[0][:9],
        np.repeat(parts[3][:1], 50, axis=0),
    ]
    with configured(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "5"}
    ):
        actual, adjacency = compute_actual_and_expected_groups(
            spark, np.vstack(parts), cell_rows=9999, tile_values=1024
        )
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    expected = expected_components(range(len(actual)), zip(*np.nonzero(adjacency)))
    assert {row.vec_id: row.component_id for row in actual} == expected


def test_links_are_independent_of_sharding_and_tiling(spark):
    vectors = np.random.default_rng(6).standard_normal((1500, 8))
    default_rows, adjacency = compute_actual_and_expected_groups(
        spark, vectors, cell_rows=8
    )
    small_tile_rows, _ = compute_actual_and_expected_groups(
        spark, vectors, cell_rows=8, tile_values=64
    )
    assert default_rows == small_tile_rows
    assert sum(row.n_links for row in default_rows) >= 0.9 * adjacency.sum() > 0


@pytest.mark.parametrize("count", [1, 300])
def test_keeps_all_vectors_when_sketches_prune_every_pair(spark, count):
    actual, _ = compute_actual_and_expected_groups(
        spark, np.random.default_rng(5).standard_normal((count, 64))
    )
    assert list(map(tuple, actual)) == [(n, 0, n, True) for n in range(count)]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [-1.0, -1.0]),
        (30, [1.0, 1.0, 0.0]),
        (31, [3.0, 3.0, 0.1]),
        (40, [5.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = [
        *((n, 0, n, True) for n in range(14)),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 0, 40, True),
    ]
    assert Counter(map(tuple, cluster_by_embedding(df).collect())) == Counter(expected)


def test_rejects_non_positive_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_embedding(spark.range(1), threshold=0)
