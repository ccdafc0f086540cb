"""Lookup joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from gradeloop.functions.sql import with_columns, quote_identifier, unique_column_name

_SKEW_SAMPLE_FRACTION = 0.02
_MAX_SALTED_KEYS = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return the SQL expression for a 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(keys)})"


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salt buckets for each skewed key, indexed by key hash."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.sample(_SKEW_SAMPLE_FRACTION, seed=0).selectExpr(
        f"{key_hash_sql(keys)} AS key_hash"
    )
    # The rollup's grand total has a null key and sorts first.
    counts_df = sample_df.rollup("key_hash").count().orderBy(desc("count"), "key_hash")
    top_key_counts = dict(counts_df.take(_MAX_SALTED_KEYS + 1))
    total = top_key_counts.pop(None, 0)
    load_factors = {
        key_hash: count * num_partitions / total
        for key_hash, count in top_key_counts.items()
    }
    return {
        key_hash: math.ceil(8 * load)
        for key_hash, load in load_factors.items()
        if load > 0.25
    }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key.

    A small lookup table is broadcast. Otherwise both sides are shuffled and skewed keys are salted:
    their rows in `df` are assigned a salt by hashing the integer columns, such as an id, and only
    the lookup rows for those keys are replicated. Skew detection samples `df`, which evaluates it
    an extra time. If that is expensive, pass a cheap DataFrame with a similar key distribution as
    `like`. Join key types must match on both sides.

    Joining on the salt also forces a new shuffle on both sides, which adaptive query execution
    needs in order to split any partition that is still skewed.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how)
    salt_counts = _compute_salt_counts(df if like is None else like, keys)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    num_salts_sql = (
        f"coalesce(map({map_entries})[{key_hash_sql(keys)}], 1)" if salt_counts else "1"
    )
    salt_col = unique_column_name(df, "salt")
    int_cols = [
        quote_identifier(name)
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint")
    ]
    salted_df = df.withColumn(
        salt_col, expr(f"pmod(hash({', '.join(['0', *int_cols])}), {num_salts_sql})")
    )
    replicated_df = lookup_df.withColumn(
        salt_col, expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def prefilter_by_keys(
    lookup_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows in `lookup_df` whose key occurs in `keys_df`.

    If the key set is small enough to broadcast, as in a micro-batch, a semi join drops unmatched
    rows at the scan to avoid shuffling a large lookup table.
    """
    key_hashes_df = keys_df.selectExpr(f"{key_hash_sql(keys)} AS _wanted")
    if is_broadcastable(lookup_df) or not is_broadcastable(key_hashes_df):
        return lookup_df
    hashed_df = with_columns(lookup_df, _wanted=key_hash_sql(keys))
    return hashed_df.join(key_hashes_df.distinct(), "_wanted", "left_semi").drop(
        "_wanted"
    )


def add_question_exists_flag(
    df: DataFrame, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's question exists in `lookup_df`.

    The join is not salted, so `df` should have few rows per question.
    """
    joined_df = df.join(
        lookup_df.selectExpr("question", f"true AS {flag_col}"), "question", "left"
    )
    return with_columns(joined_df, **{flag_col: f"{flag_col} IS NOT NULL"})
