import hashlib
from collections import Counter
from functools import partial

import numpy as np
import pytest

from gradeloop.operators import sampling
from gradeloop.plans import corpus
from gradeloop.sources.tables import QA_PAIRS
from tests.comparing import collect_rows
from tests.datasets import read_rows


def zeta(exponent: float, num_terms: int = 100_000) -> float:
    tail = (num_terms + 0.5) ** (1 - exponent) / (exponent - 1)
    return (np.arange(1, num_terms + 1) ** -exponent).sum() + tail


@pytest.mark.parametrize("exponent", [1.02, 1.5, 3.0])
def test_zipf_sample_follows_power_law_and_clamps_tail_to_last_row(spark, exponent):
    sample_df = sampling.zipf_sample(spark.range(0, 150, 3), "id", 20_000, exponent)
    counts = Counter(row_no for (row_no,) in collect_rows(sample_df, "row_no"))
    actual_cdf = np.cumsum([counts[row_no] for row_no in range(50)]) / 20_000
    expected_cdf = np.append(
        np.cumsum(np.arange(1, 50) ** -exponent) / zeta(exponent), 1
    )
    assert actual_cdf[-1] == 1 and np.abs(actual_cdf - expected_cdf).max() < 0.012


def test_zipf_sample_returns_rows_at_sampled_positions(spark, odd_dir):
    pairs = read_rows(odd_dir, QA_PAIRS)
    sampled_rows = sorted(collect_rows(corpus.zipf_sample(spark, odd_dir)))
    assert [row[0] for row in sampled_rows] == list(range(1, 501))
    assert all(
        pairs[row_no][:2] == (pair_id, text)
        for _, row_no, pair_id, text in sampled_rows
    )
    actual_cdf = np.cumsum(np.bincount([row[1] for row in sampled_rows]))[:-1] / 500
    expected_cdf = np.cumsum(np.arange(1, len(actual_cdf) + 1) ** -1.5) / zeta(1.5)
    assert np.abs(actual_cdf - expected_cdf).max() < 0.06


def test_samples_depend_on_seed_but_not_partitioning(spark):
    source_df = spark.range(300).selectExpr("id", "CAST(id % 3 AS INT) AS class_id")
    samplers = [
        lambda df, seed: sampling.stratified_sample(df, "id", cap=5, seed=seed),
        lambda df, seed: sampling.uniform_sample(df, "id", 10, seed),
        lambda df, seed: sampling.zipf_sample(df, "id", 30, 1.5, seed),
    ]
    for sampler in samplers:
        baseline = sorted(collect_rows(sampler(source_df, 1)))
        assert sorted(collect_rows(sampler(source_df.repartition(3), 1))) == baseline
        assert sorted(collect_rows(sampler(source_df, 2))) != baseline


def test_uniform_sample_is_exact_when_initial_hash_threshold_is_too_low(spark):
    def hash_row(seed: int, row_id: int) -> str:
        return hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()

    high_hash_seed = next(
        seed for seed in range(99) if min(hash_row(seed, n) for n in range(64)) > "08"
    )
    for seed, size in ((high_hash_seed, 1), (1, 10), (1, 100)):
        expected = sorted(range(64), key=partial(hash_row, seed))[:size]
        sample_df = sampling.uniform_sample(spark.range(64), "id", size, seed)
        assert {row_id for (row_id,) in collect_rows(sample_df)} == set(expected)


def test_stratified_sample_takes_up_to_cap_rows_per_class(spark):
    labels = [0] * 3 + [1] * 3 + [2] + [11] * 3 + [None]
    df = spark.createDataFrame(enumerate(labels), "id int, class_id int")
    sample_df = sampling.stratified_sample(df, "id", cap=2)
    assert sorted(collect_rows(sample_df, "class_id", "draw_no")) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_slice_selects_rows_by_position(spark, odd_dir):
    actual = collect_rows(
        corpus.slice_rows(spark, odd_dir, start=3, limit=4), "pair_id"
    )
    assert sorted(actual) == [row[:1] for row in read_rows(odd_dir, QA_PAIRS)[3:7]]
    with pytest.raises(ValueError, match="negative"):
        corpus.slice_rows(spark, odd_dir, start=-1)
