import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gradeloop.llm.components import connected_components
from gradeloop.llm.gray_index import GrayIndex, link_similar_fingerprints, gray_rank
from gradeloop.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.llm.texts import (
    collect_sorted,
    expected_components,
    make_documents,
    generate_prose,
    sample_texts,
    split_words,
)
from tests.settings import LARGE_SCALE_SETTINGS, configured

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
UNCOALESCED_SETTINGS = LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "5"}


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Return distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(3)
    fingerprints = [0, 1 << 63, (1 << 64) - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        is_unrelated = rng.random() < 0.3
        fingerprints.append(
            rng.getrandbits(64)
            if is_unrelated
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_gray_rank_inverts_gray_code():
    ranks = make_clustered_fingerprints(100)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize("limit", [0, 2, 5])
@pytest.mark.parametrize("count", [3, 17, 3000])
def test_gray_index_search_matches_brute_force(limit, count):
    fingerprints = make_clustered_fingerprints(count)
    fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
    actual = [
        pair
        for hits in GrayIndex(fingerprints).search(fingerprints, limit)
        for pair in zip(*hits)
    ]
    within_limit = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= limit
    assert sorted(actual) == list(zip(*np.nonzero(within_limit)))


def test_similarity_edges_preserve_connectivity_across_blocks(spark):
    fingerprints = make_clustered_fingerprints(2500)
    signed = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    pair_indices = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    )
    expected = expected_components(
        signed, [(signed[a], signed[b]) for a, b in zip(*pair_indices)]
    )
    assert (
        expected_components(
            signed,
            link_similar_fingerprints(fingerprints_df, 2, block_rows=40).collect(),
        )
        == expected
    )


def test_connected_components_handles_chains_and_hubs_across_partitions(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(1000, 1200)),
        (7000, 7000),
    ]
    edges += [
        (hub, hub + n) for hub in (2000, 4000) for n in range(-hub // 20, 300)
    ] * 2
    edges_df = spark.createDataFrame(edges, "a long, b long")
    with configured(spark, UNCOALESCED_SETTINGS):
        actual = connected_components(edges_df, links_at_once=50).collect()
    expected = expected_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(2)
    base_words = generate_prose(rng, 1500).split()
    edited_texts = [
        " ".join([*base_words[:n], f"edit{n}", *base_words[n + 1 :]])
        for n in range(0, 1500, 50)
    ]
    texts = [
        *sample_texts(),
        *edited_texts,
        edited_texts[0].upper(),
        *["a hot copy"] * 40,
    ]
    fingerprints = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    with configured(spark, UNCOALESCED_SETTINGS):
        actual = collect_sorted(
            cluster_near_duplicates(make_documents(spark, texts), block_rows=16)
        )
    assert [row.fingerprint % (1 << 64) for row in actual] == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == expected_components(
        range(len(texts)), edges
    )


def test_deduplication_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (2, "a b c", "x"),
        (2, "a b c", "x"),
        (3, "A  b c", None),
        (None, "a b c", "y"),
        (None, "d e f", "z"),
        (None, "d e f", "z"),
        (None, "g h i", "z"),
        (2, "j k l", "w"),
        (9, None, "v"),
        (10, "", "v"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    deduplicated = sorted(map(tuple, drop_near_duplicates(docs_df).collect()), key=str)
    assert deduplicated == sorted((rows[n] for n in (0, 4, 6, 7, 8)), key=str)


def test_deduplication_shuffles_text_column_once(spark, tiny_dir, capsys):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    with configured(spark, UNCOALESCED_SETTINGS):
        drop_near_duplicates(docs_df).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )
