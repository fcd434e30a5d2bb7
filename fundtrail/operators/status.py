"""Award-level status: first funding date, obligations, outlays and end date."""

from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when, year

from fundtrail.functions.fiscal import has_expired
from fundtrail.functions.money import is_obligation, coalesce_zero, total
from fundtrail.functions.ordering import (
    file_order,
    max_in_latest_year,
    last_non_null,
    newest_first,
)
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    COHORT,
    END_DATE,
    OUTLAY,
    SEQUENCE,
    YEAR,
)


class OutlayRule(StrEnum):
    """Strategy for reducing an award's cumulative outlays to a single value. Reports use different rules."""

    LAST = "last"
    MAX = "max"
    OLDEST = "oldest"
    SUMMED = "summed"


def latest(ledger: DataFrame, column: str) -> Column:
    """Return the last non-null value in file order, or the latest year's maximum if there is no sequence column."""
    return (
        last_non_null(column, file_order())
        if SEQUENCE in ledger.columns
        else max_in_latest_year(column)
    )


def aggregate_award_outlay(ledger: DataFrame, rule: OutlayRule) -> Column:
    """Build the aggregate expression for an award's outlay under `rule`, defaulting to 0 if all values are null."""
    match OutlayRule(rule):
        case OutlayRule.LAST:
            outlay = latest(ledger, OUTLAY)
        case OutlayRule.MAX:
            outlay = F.max(OUTLAY)
        case OutlayRule.OLDEST:
            outlay = last_non_null(OUTLAY, newest_first())
        case OutlayRule.SUMMED:
            outlay = F.sum(OUTLAY)
    return coalesce_zero(outlay)


def aggregate_by_award(
    ledger: DataFrame,
    *extra_aggs: Column,
    rule: OutlayRule = OutlayRule.LAST,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-null award ID using a single aggregation. `ledger` may be a streaming DataFrame.

    The cohort is the earliest fiscal year with a positive amount, or null for an award funded before the data
    begins. `extra_aggs` adds aliased aggregate expressions, and `within` adds grouping columns.
    """
    return (
        ledger.filter(isnotnull(AWARD_ID))
        .groupBy(*within, AWARD_ID)
        .agg(
            F.min(when(is_obligation(), col(YEAR))).alias(COHORT),
            total(AMOUNT).alias("net_obligations"),
            aggregate_award_outlay(ledger, rule).alias("outlays"),
            latest(ledger, END_DATE).alias("end_date"),
            *extra_aggs,
        )
        .withColumn("unspent", expr("net_obligations - outlays"))
    )


def aggregate_funded_awards(
    ledger: DataFrame,
    *extra_aggs: Column,
    rule: OutlayRule = OutlayRule.LAST,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of `aggregate_by_award` with a non-null cohort."""
    return aggregate_by_award(ledger, *extra_aggs, rule=rule, within=within).filter(
        isnotnull(COHORT)
    )


def award_status(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return each funded award with its first funding date and its status ('expired' or 'active') at `as_of`."""
    is_expired = has_expired("end_date", as_of)
    return aggregate_funded_awards(
        ledger, first_funding_date().alias("first_obligation_date")
    ).select(
        AWARD_ID,
        COHORT,
        "first_obligation_date",
        "net_obligations",
        "outlays",
        "end_date",
        when(is_expired, "expired").when(~is_expired, "active").alias("status"),
        year("end_date").alias("expiration_year"),
    )


def first_funding_date() -> Column:
    """Return the earliest action date with a positive amount. For late filings, it can precede the cohort year."""
    return F.min(when(is_obligation(), col(ACTION_DATE)))
