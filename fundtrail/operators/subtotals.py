"""Two ledger pre-aggregations, each of which serves several reports from a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    signum,
    when,
)

from fundtrail.functions.money import cancelled, committed, is_deobligation, total
from fundtrail.schema import ACTION_DATE, AMOUNT, AWARD_ID, OUTLAY, YEAR

_MERGED_ROWS = "_merged_rows"


def aggregate_daily_ledger(ledger: DataFrame) -> DataFrame:
    """Pre-aggregate the ledger by year, day and amount sign, preserving sums and `count_transactions` results.

    The award ID is reduced to a marker that only records whether it was null.
    """
    has_award = when(isnotnull(AWARD_ID), "").alias(AWARD_ID)
    by_day = ledger.groupBy(YEAR, ACTION_DATE, has_award, signum(AMOUNT).alias("_sign"))
    return by_day.agg(
        F.sum(AMOUNT).alias(AMOUNT),
        F.sum(OUTLAY).alias(OUTLAY),
        count("*").alias(_MERGED_ROWS),
    )


def count_transactions(ledger: DataFrame, where: Column | None = None) -> Column:
    """Count transactions matching `where` in a ledger or the output of `aggregate_daily_ledger`."""
    return total(_MERGED_ROWS if _MERGED_ROWS in ledger.columns else lit(1), where)


def aggregate_by_each_key(ledger: DataFrame, *keys: str) -> DataFrame:
    """Compute totals and exact award counts for each of `keys` separately; `grouped_by` holds a row's grouping key.

    `unique_awards` excludes rows with a null award ID; the other two award counts treat them as a single award.
    """
    grouped_by = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    metrics = {
        "obligations": committed(),
        "deobligations": cancelled(),
        "outlays": total(OUTLAY),
        "deobligation_count": count_if(is_deobligation()),
    }
    awards = ledger.groupingSets([[AWARD_ID, key] for key in keys], AWARD_ID, *keys)
    awards = awards.agg(
        grouped_by.alias("grouped_by"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    return awards.groupBy("grouped_by", *keys).agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.sum(F.expr("obligations + deobligations")).alias("net_obligations"),
        count(AWARD_ID).alias("unique_awards"),
        count("*").alias("total_awards"),
        count_if(col("deobligations") < 0).alias("awards_with_deobligations"),
    )


def aggregate_by_key(key: str, df: DataFrame) -> DataFrame:
    """Return totals for one key by aggregating a ledger or filtering precomputed `aggregate_by_each_key` output."""
    return (
        df.filter(col("grouped_by") == key)
        if "grouped_by" in df.columns
        else aggregate_by_each_key(df, key)
    )
