"""Maintain monthly totals from a stream of transactions."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators.spending import aggregate_by_month
from fundtrail.streaming.runner import RunningStream, start_stream

# Partial aggregation leaves one row per month per task before the shuffle, so state stays small at any input size.
STATE_PARTITIONS = 2


def track_monthly_totals(
    transactions: DataFrame, folder: str, every: str | None = None
) -> RunningStream:
    """Overwrite `<folder>/monthly_totals` after every batch."""
    return start_stream(
        aggregate_by_month(transactions),
        lambda totals_df: totals_df.write.parquet(
            f"{folder}/monthly_totals", mode="overwrite"
        ),
        folder,
        every=every,
        output_mode="complete",
        settings={"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)},
    )


def read_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/monthly_totals")
