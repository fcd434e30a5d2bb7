"""Cohort analysis of obligations, outlays and unspent balances.

A cohort is the set of awards first funded in one fiscal year. Functions that take `awards` expect the output of
`status.aggregate_funded_awards`, so they can share a single pass over the ledger.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
    year,
)

from fundtrail.functions.fiscal import LIQUIDATION_YEARS, has_expired, lapse_year
from fundtrail.functions.money import percent, total
from fundtrail.functions.ordering import file_order, first_non_null
from fundtrail.operators.status import aggregate_funded_awards, latest
from fundtrail.scaling.bounded import top_n_per_group
from fundtrail.schema import AWARD_ID, COHORT, END_DATE, PROGRAM, RECIPIENT, STATE

WATCHLIST_SIZE = 10


def _class_aggregates(prefix: str, condition: Column, rate_column: str) -> list[Column]:
    obligations = total("net_obligations", where=condition)
    outlays = total("outlays", where=condition)
    return [
        count_if(condition).alias(f"{prefix}_awards"),
        obligations.alias(f"{prefix}_obligations"),
        outlays.alias(f"{prefix}_outlays"),
        percent(outlays, obligations).alias(rate_column),
    ]


def _unspent(prefix: str) -> Column:
    return expr(f"{prefix}_obligations - {prefix}_outlays")


def cohort_outlays(
    awards: DataFrame, as_of: datetime, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate outlays and the unspent shares of expired and active awards per cohort.

    Awards with no end date count toward the totals but are neither expired nor active, so the three percentages may
    sum to less than 100.
    """
    is_expired = has_expired("end_date", as_of)
    cohorts = awards.groupBy(*within, COHORT).agg(
        (as_of.year - col(COHORT)).alias("years_elapsed"),
        *_class_aggregates("total", lit(True), "overall_outlay_rate"),
        *_class_aggregates("expired", is_expired, "expired_outlay_rate"),
        *_class_aggregates("active", ~is_expired, "active_outlay_rate"),
    )
    return cohorts.withColumns(
        {
            "percent_outlayed": col("overall_outlay_rate"),
            "percent_expired_unspent": percent(
                _unspent("expired"), "total_obligations"
            ),
            "percent_active_unspent": percent(_unspent("active"), "total_obligations"),
        }
    )


def cohorts_by_program(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Compute cohort outlays for every program. An award ID that appears in two programs counts as two awards."""
    awards = aggregate_funded_awards(
        ledger.filter(isnotnull(PROGRAM)), within=[PROGRAM]
    )
    return cohort_outlays(awards, as_of, within=[PROGRAM]).select(
        PROGRAM,
        COHORT,
        "total_awards",
        "total_obligations",
        "total_outlays",
        _unspent("expired").alias("expired_unspent"),
        _unspent("active").alias("active_unspent"),
        "percent_outlayed",
    )


def status_chart(awards: DataFrame) -> DataFrame:
    """Split each cohort's obligations into outlayed and not yet outlayed. The two percentages always sum to 100."""
    percent_outlayed = percent("outlayed", "total_obligations")
    cohorts = awards.groupBy(COHORT).agg(
        F.sum("net_obligations").alias("total_obligations"),
        F.sum("outlays").alias("outlayed"),
    )
    return cohorts.withColumns(
        {
            "not_yet_outlayed": expr("total_obligations - outlayed"),
            "percent_outlayed": percent_outlayed,
            "percent_not_yet_outlayed": 100 - percent_outlayed,
        }
    )


def money_expiration(awards: DataFrame) -> DataFrame:
    """Aggregate unspent balances by cohort and the calendar year of the award's end date.

    Overspent awards offset the others in their group; only the group total is floored at 0.
    """
    obligations = F.sum("net_obligations")
    outlays = F.sum("outlays")
    unspent = greatest(obligations - outlays, lit(0))
    return (
        awards.filter(isnotnull("end_date"))
        .groupBy(
            col(COHORT).alias("obligation_fy"),
            year("end_date").alias("expiration_year"),
        )
        .agg(
            unspent.alias("unspent_amount"),
            obligations.alias("total_obligations"),
            outlays.alias("total_outlays"),
            count("*").alias("awards_count"),
            percent(unspent, obligations).alias("percent_unspent"),
        )
    )


def liquidation_balances(awards: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate unspent balances by cohort and lapse year, with their stage at the end of the `as_of` year.

    Only awards with a positive balance are included, so overspent awards do not offset the totals.
    """
    lapse_year_column = col("lapse_year")
    stage = (
        when(lapse_year_column.isNull(), "no_end_date")
        .when(lapse_year_column <= as_of.year, "lapsed")
        .when(lapse_year_column <= as_of.year + LIQUIDATION_YEARS, "liquidating")
        .otherwise("active")
    )
    return (
        awards.filter("unspent > 0")
        .withColumn("lapse_year", lapse_year("end_date"))
        .groupBy(COHORT, "lapse_year")
        .agg(
            stage.alias("stage"),
            count("*").alias("award_count"),
            F.sum("unspent").alias("unspent"),
        )
    )


def expiring_watchlist(
    ledger: DataFrame, as_of: datetime, top_n: int = WATCHLIST_SIZE
) -> DataFrame:
    """Return each state's top awards by unspent balance among those ending in the calendar year after `as_of`."""
    awards = aggregate_funded_awards(
        ledger, *(latest(ledger, name).alias(name) for name in (RECIPIENT, STATE))
    )
    expiring_awards = awards.filter(
        isnotnull(STATE) & (col("unspent") > 0) & (year("end_date") == as_of.year + 1)
    )
    top_awards = top_n_per_group(
        expiring_awards, [STATE], [desc("unspent"), AWARD_ID], top_n
    )
    return top_awards.select(
        STATE, "position", AWARD_ID, RECIPIENT, "end_date", "unspent"
    )


def end_date_extensions(ledger: DataFrame) -> DataFrame:
    """Summarize per cohort how often and by how much an award's last reported end date differs from its first."""
    awards = aggregate_funded_awards(
        ledger, first_non_null(END_DATE, file_order()).alias("first_end_date")
    )
    extension_days = datediff("end_date", "first_end_date")
    return (
        awards.filter(isnotnull("end_date"))
        .groupBy(COHORT)
        .agg(
            count("*").alias("award_count"),
            count_if(extension_days > 0).alias("extended_awards"),
            count_if(extension_days < 0).alias("shortened_awards"),
            avg(when(extension_days > 0, extension_days)).alias("mean_extension_days"),
            total("unspent", where=extension_days > 0).alias("extended_unspent"),
        )
    )
