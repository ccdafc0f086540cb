"""Tests for ordering and join operators: exact results and handling of data skew."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloop.scaling.joins import lookup_join, prefilter_by_keys
from gradeloop.scaling.ordering import (
    add_row_numbers,
    add_running_totals,
    top_n_per_group,
)
from gradeloop.scaling.partitions import rebalance_scan
from tests.comparing import assert_same_rows, collect_rows
from tests.settings import LARGE_SCALE_SETTINGS, configured

longs = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 200)
small_values = st.none() | st.integers(-9, 9)


def make_skewed_df(spark, num_rows: int = 90_000):
    key_expr = "IF(id % 3 = 0, 'hot', string(id % 5000)) AS question"
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "id", key_expr, "md5(string(id)) AS filler"
    )


def largest_task_share(df) -> float:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize("include_own", [True, False])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from("aaab c"), st.integers(0, 2), longs, small_values),
        min_size=60,
        max_size=150,
        unique_by=lambda row: row[2],
    )
)
def test_running_totals_match_reference_implementation(spark, rows, include_own):
    expected = []
    for row in rows:
        window_rows = [r for r in rows if r[0] == row[0] and r[1:3] < row[1:3]] + [
            row
        ] * include_own
        values = [r[3] for r in window_rows if r[3] is not None]
        expected.append(
            (*row, sum(values), max(values, default=None), min(values, default=None))
        )
    df = spark.createDataFrame(rows, "key string, time int, id bigint, value int")
    aggregations = {"total": "sum(value)", "most": "max(value)", "least": "min(value)"}
    result_df = add_running_totals(
        df, ["time", "id"], aggregations, keys=["key"], include_own=include_own
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_rows_are_numbered_without_gaps(spark, count):
    ids = random.Random(3).sample(range(-(2**61), 2**61), count)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    actual = collect_rows(add_row_numbers(df, ["id"], "n", first=-2), "n", "id")
    assert sorted(actual) == list(enumerate(sorted(ids), -2))


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, count):
    df = spark.range(6000, numPartitions=5).selectExpr("id", "id < 5998 AS big")
    actual = collect_rows(
        top_n_per_group(df, ["big"], ["id DESC"], count), "id", "place"
    )
    expected = [(5999, 1), (5998, 2), *((5997 - n, n + 1) for n in range(count))]
    assert_same_rows(actual, expected)


def test_hot_key_with_tied_timestamps_is_split_across_partitions(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        df = make_skewed_df(spark).selectExpr("*", "0L AS time")
        totals_df = add_running_totals(
            df, ["time", "id"], {"visit": "sum(1)"}, keys=["question"]
        )
        assert largest_task_share(totals_df) < 0.12


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 9000).selectExpr(
        "id", "IF(id % 4 = 1, NULL, question) AS question"
    )
    counts_df = df.filter("id < 3000").groupBy("question").count()
    with configured(spark, LARGE_SCALE_SETTINGS):
        actual = collect_rows(lookup_join(df, counts_df, ["question"], how))
    assert_same_rows(actual, collect_rows(df.join(counts_df, "question", how)))


def test_lookup_join_splits_hot_key_without_aqe(spark):
    with configured(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        counts_df = make_skewed_df(spark).groupBy("question").count()
        assert (
            largest_task_share(
                make_skewed_df(spark).join(counts_df, "question", "left")
            )
            > 1 / 3
        )
        assert (
            largest_task_share(
                lookup_join(make_skewed_df(spark), counts_df, ["question"])
            )
            < 0.12
        )


def test_aqe_splits_hot_key_missed_by_sampling(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, LARGE_SCALE_SETTINGS | skew_join_conf):
        df = make_skewed_df(spark)
        joined_df = lookup_join(
            df, df.groupBy("question").count(), ["question"], like=df.limit(0)
        )
        assert largest_task_share(joined_df) < 0.12


def test_prefilters_large_table_by_small_batch_keys(spark):
    large_df = spark.range(5_000_000)
    assert sorted(
        collect_rows(prefilter_by_keys(large_df, spark.range(-1, 2), ["id"]))
    ) == [(0,), (1,)]
    assert prefilter_by_keys(large_df, large_df, ["id"]) is large_df


def test_rebalances_only_large_skewed_scans(spark):
    skewed_df = spark.range(100_000, numPartitions=2).filter("id < 50000")
    assert (
        largest_task_share(rebalance_scan(skewed_df))
        < 1.2 / spark.sparkContext.defaultParallelism + 0.05
    )
    for df in (spark.range(100_000), skewed_df.filter("id < 100"), spark.range(0)):
        assert rebalance_scan(df) is df
