"""Detect and apply changes between repeated downloads of a fiscal year.

`downloads` holds ledger rows with a `fetched_at` timestamp; a fiscal year and timestamp identify one download.
Transactions have no primary key, so a download can only be applied by overwriting its entire fiscal year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from fundtrail.functions.money import coalesce_zero
from fundtrail.scaling.bounded import broadcast_if_small, collect_bounded
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    COHORT,
    FETCHED_AT,
    OUTLAY,
    YEAR,
)
from fundtrail.workspace import materialize

STATUS_COLUMNS = (COHORT, "net_obligations", "outlays", "end_date")


def get_latest_download_times(downloads: DataFrame) -> dict[int, int]:
    """Return the latest download timestamp for each fiscal year, in epoch microseconds."""
    latest_times = (
        downloads.filter(isnotnull(FETCHED_AT))
        .groupBy(YEAR)
        .agg(F.max(unix_micros(FETCHED_AT)))
    )
    return dict(collect_bounded(latest_times, "fiscal years"))


def fetched_at(downloads: DataFrame, times_by_year: dict[int, int]) -> DataFrame:
    """Filter to the given download for each fiscal year. The predicate is pushed down to the scan."""
    predicates = (
        f"({YEAR} = {year} AND {FETCHED_AT} = timestamp_micros({time}))"
        for year, time in times_by_year.items()
    )
    return downloads.filter(" OR ".join(predicates) or "false")


def apply_latest_downloads(ledger: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the ledger with each downloaded fiscal year replaced by its latest download."""
    latest_times = get_latest_download_times(downloads)
    return ledger.filter(~col(YEAR).isin(*latest_times)).unionByName(
        fetched_at(downloads, latest_times).select(*ledger.columns)
    )


def diff_transactions(ledger: DataFrame, downloads: DataFrame) -> DataFrame:
    """Diff each year's latest download against the ledger. A corrected amount appears as a delete and an insert."""
    key_columns = [YEAR, AWARD_ID, ACTION_DATE, AMOUNT]
    latest_times = get_latest_download_times(downloads)
    old_rows = ledger.filter(col(YEAR).isin(*latest_times)).select(
        *key_columns, lit(False).alias("is_new")
    )
    new_rows = fetched_at(downloads, latest_times).select(
        *key_columns, lit(True).alias("is_new")
    )
    return (
        old_rows.union(new_rows)
        .groupBy(*key_columns)
        .agg(
            count_if(~col("is_new")).alias("old_count"),
            count_if("is_new").alias("new_count"),
        )
        .filter("old_count != new_count")
        .withColumn("net_effect", expr("new_count - old_count") * coalesce_zero(AMOUNT))
    )


def get_outlay_snapshots(ledger: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each award's cumulative outlay per fiscal year and download, alongside its previous snapshot.

    The ledger is treated as download 0, with a null `fetched_at`. Snapshots with no predecessor are omitted.
    """
    download_numbers = materialize(
        downloads.select(YEAR, FETCHED_AT)
        .distinct()
        .withColumn(
            "download_no",
            row_number().over(Window.partitionBy(YEAR).orderBy(FETCHED_AT)),
        )
    )
    download_numbers = broadcast_if_small(download_numbers)
    baseline_rows = ledger.join(download_numbers, YEAR, "left_semi").select(
        YEAR, AWARD_ID, OUTLAY, lit(0).alias("download_no")
    )
    download_rows = downloads.select(YEAR, AWARD_ID, OUTLAY, FETCHED_AT).join(
        download_numbers, [YEAR, FETCHED_AT]
    )
    snapshots = (
        baseline_rows.unionByName(download_rows, allowMissingColumns=True)
        .filter(isnotnull(AWARD_ID) & isnotnull(OUTLAY))
        .groupBy(YEAR, AWARD_ID, "download_no", FETCHED_AT)
        .agg(F.max(OUTLAY).alias("outlay"))
    )
    # Pre-aggregation limits each window partition to one row per download, regardless of the award's transaction count.
    award_window = Window.partitionBy(AWARD_ID, YEAR).orderBy("download_no")
    lag_columns = {
        f"previous_{name}": lag(name).over(award_window)
        for name in ("download_no", FETCHED_AT, "outlay")
    }
    return snapshots.withColumns(lag_columns).filter(isnotnull("previous_outlay"))


def outlays_between_downloads(ledger: DataFrame, downloads: DataFrame) -> DataFrame:
    """Infer payments from changes in cumulative outlay between downloads, since the source has no payment dates."""
    changed_snapshots = get_outlay_snapshots(ledger, downloads).filter(
        "outlay != previous_outlay"
    )
    outlay_delta = expr("outlay - previous_outlay").alias("paid_between")
    return changed_snapshots.select(
        YEAR,
        AWARD_ID,
        "download_no",
        "previous_download_no",
        "previous_outlay",
        "outlay",
        outlay_delta,
    )


def diff_award_status(old_awards: DataFrame, new_awards: DataFrame) -> DataFrame:
    """Diff two funded award tables, classifying each award as 'inserted', 'deleted', 'updated' or 'unchanged'."""
    before = old_awards.select(AWARD_ID, struct(*STATUS_COLUMNS).alias("before"))
    after = new_awards.select(AWARD_ID, struct(*STATUS_COLUMNS).alias("after"))
    change_type = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "deleted")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("updated")
    )
    previous_cohort = col("before")[COHORT].alias("previous_fy")
    return before.join(after, AWARD_ID, "full").select(
        AWARD_ID, change_type.alias("change"), previous_cohort, "after.*"
    )
