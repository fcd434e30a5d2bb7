"""Maintain one current row per award from transactions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fundtrail.operators.status import aggregate_by_award
from fundtrail.schema import AWARD_ID, COHORT, LEDGER_SCHEMA
from fundtrail.sources.keyed import BufferedTable
from fundtrail.sources.store import create_empty_df
from fundtrail.streaming.runner import RunningStream, start_stream

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _compute_award_status(transactions: DataFrame) -> DataFrame:
    totals_df = aggregate_by_award(transactions, count("*").alias("transaction_count"))
    return totals_df.select(
        AWARD_ID,
        "transaction_count",
        COHORT,
        "net_obligations",
        "outlays",
        "unspent",
        "end_date",
    )


def award_table(spark: SparkSession, folder: str) -> BufferedTable:
    return BufferedTable(
        spark,
        folder,
        _compute_award_status(create_empty_df(spark, LEDGER_SCHEMA)).schema,
        AWARD_ID,
    )


def track_awards(
    transactions: DataFrame, folder: str, every: str | None = None
) -> RunningStream:
    """Upsert each batch's changed awards into `award_table`. Once caught up, `<folder>/current` contains every award.

    State is one fixed-size row per award, and the latest value is determined by file order, not arrival order. State
    is never evicted, so it is stored in RocksDB unless the session configures a state store provider.
    """
    return start_stream(
        _compute_award_status(transactions),
        lambda updates_df: award_table(updates_df.sparkSession, folder).upsert(
            updates_df
        ),
        folder,
        settle=lambda: award_table(transactions.sparkSession, folder).merge_pending(),
        every=every,
        output_mode="update",
        settings={
            _STATE_STORE_PROVIDER_KEY: transactions.sparkSession.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        },
    )
