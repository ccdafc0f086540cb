"""Helpers that adjust a scan's partitioning to suit downstream operations."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

MERGE_BUCKETS = 1024


def rebalance_scan(df: DataFrame, min_rows_per_task: int = 2000) -> DataFrame:
    """Repartition a skewed scan across the cores by its first column, before costly per-row work.

    Only small inputs concentrated in a few partitions are shuffled, such as one Parquet row group
    or a topic with few partitions. Each task gets roughly `min_rows_per_task` rows or more.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    num_tasks = min(num_cores, sum(partition_sizes) // min_rows_per_task)
    is_skewed = (
        max(partition_sizes, default=0) * num_tasks >= 2 * sum(partition_sizes) > 0
    )
    return df.repartition(num_tasks, df.columns[0]) if is_skewed else df


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count at `MERGE_BUCKETS` before aggregating counts to fit a model.

    Each task sends a large partial result to a single merge task, so the task count must not grow
    with the table. The scan itself keeps its full parallelism.
    """
    return (
        df.repartition(MERGE_BUCKETS)
        if df.rdd.getNumPartitions() > MERGE_BUCKETS
        else df
    )


def group_by_merge_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and a bucket of input partitions, as stage one of a two-stage aggregation.

    The final merge task then receives at most `MERGE_BUCKETS` sketches per key.
    """
    return df.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )
