"""Apply source corrections, which arrive as full re-downloads of a fiscal year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType

from fundtrail.operators.downloads import (
    fetched_at,
    get_latest_download_times,
    diff_award_status,
)
from fundtrail.operators.status import aggregate_funded_awards
from fundtrail.schema import (
    AWARD_ID,
    COHORT,
    FETCHED_AT,
    MONEY_TYPE,
    REFETCHED_LEDGER_SCHEMA,
    SEQUENCE,
    TRANSACTIONS,
    YEAR,
    build_schema,
)
from fundtrail.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from fundtrail.sources.store import PartitionedTable, open_year_store
from fundtrail.workspace import materialize

AWARD_STATUS = build_schema(
    {
        AWARD_ID: StringType(),
        COHORT: IntegerType(),
        "net_obligations": DecimalType(28, 2),
        "outlays": MONEY_TYPE,
        "end_date": DateType(),
    }
)


def get_ledger_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the ledger partitioned by fiscal year. `fetched_at` identifies a row's download (null for the initial load)."""
    return open_year_store(spark, folder, TRANSACTIONS, REFETCHED_LEDGER_SCHEMA)


def seed_years(table: PartitionedTable, ledger: DataFrame) -> None:
    """Backfill missing year partitions from `ledger`. Rerunning never overwrites a later download."""
    missing_df = ledger.filter(~col(YEAR).isin(table.partitions()))
    table.replace(missing_df.withColumn(FETCHED_AT, lit(None).cast("timestamp")))


def apply_downloads(table: PartitionedTable, downloads: DataFrame) -> list[int]:
    """Update each year partition to its latest download and return the affected years.

    A newer download overwrites its partition, new rows from the currently stored download are appended, and an
    older download is ignored. This makes out-of-order, partial and duplicate deliveries safe.
    """
    incoming_times = get_latest_download_times(downloads)
    stored_times = get_latest_download_times(table.read(incoming_times))
    to_replace = {
        year: ts
        for year, ts in incoming_times.items()
        if year not in stored_times or ts > stored_times[year]
    }
    to_append = {
        year: ts for year, ts in incoming_times.items() if ts == stored_times.get(year)
    }
    if to_replace:
        table.replace(fetched_at(downloads, to_replace))
    if to_append:
        table.append(
            fetched_at(downloads, to_append).join(
                table.read(to_append), [SEQUENCE, YEAR], "left_anti"
            )
        )
    return sorted(to_replace | to_append)


def get_status_table(
    spark: SparkSession, folder: str, num_buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    """Return the status table, with one row per funded award: cohort, net obligations, outlays and end date."""
    return KeyedTable(spark, folder, AWARD_STATUS, AWARD_ID, num_buckets)


def sync_award_status(table: KeyedTable, ledger: DataFrame) -> DataFrame:
    """Merge inserts, updates and deletes into `table` so it matches a full rebuild from `ledger`, and return the diff.

    Overwriting a year can move an award to another cohort or leave it unfunded, so each award is recomputed from
    its full history rather than from the overwritten years alone.
    """
    table.finish_swap()
    diff_df = materialize(
        diff_award_status(table.read(), aggregate_funded_awards(ledger))
    )
    table.merge(
        diff_df.filter("change != 'unchanged'"), is_deletion="change = 'deleted'"
    )
    return diff_df
