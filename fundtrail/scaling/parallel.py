"""Concurrent job submission and repartitioning to improve cluster utilization."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def run_concurrently(
    spark: SparkSession, jobs: Collection[Callable[[], object]]
) -> list:
    """Run independent Spark jobs concurrently so that one job's small final stage does not leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first failure in submission order.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` only if its non-empty partitions would use at most half the cores. Use before expensive work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(parallelism) if non_empty_partitions <= parallelism // 2 else df
    )
