"""Data quality checks that explain report discrepancies: nulls, duplicates, outlay rules and excluded awards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    negative,
    octet_length,
    sha2,
    unhex,
    when,
)

from fundtrail.functions import quoted
from fundtrail.functions.fiscal import fiscal_year_of
from fundtrail.functions.money import committed, is_obligation, coalesce_zero, total
from fundtrail.functions.ordering import max_in_latest_year
from fundtrail.operators.status import (
    OutlayRule,
    aggregate_award_outlay,
    aggregate_by_award,
    aggregate_funded_awards,
)
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    COHORT,
    END_DATE,
    OUTLAY,
    RECIPIENT,
    SEQUENCE,
    START_DATE,
    STATE,
    YEAR,
)


def _build_failure_conditions() -> dict[str, Column]:
    return {
        "no_award_id": isnull(AWARD_ID),
        "no_action_date": isnull(ACTION_DATE),
        "no_amount": isnull(AMOUNT),
        "no_outlay": isnull(OUTLAY),
        "no_end_date": isnull(END_DATE),
        "no_recipient": isnull(RECIPIENT),
        "no_state": isnull(STATE),
        "outside_fiscal_year": fiscal_year_of(ACTION_DATE) != col(YEAR),
        "ends_before_start": col(END_DATE) < col(START_DATE),
    }


def build_quality_report(ledger: DataFrame) -> DataFrame:
    """Return the count and total absolute amount of failing rows per fiscal year and check.

    Rows are pre-aggregated by their combination of failures, so each amount is summed once rather than once per check.
    """
    failure_conditions = _build_failure_conditions()
    patterns = ledger.groupBy(
        YEAR, *(condition.alias(name) for name, condition in failure_conditions.items())
    ).agg(count("*").alias("row_count"), F.sum(F.abs(AMOUNT)).alias("amount"))
    failed = col("failed")
    return (
        patterns.unpivot(
            [YEAR, "row_count", "amount"],
            list(failure_conditions),
            "check_name",
            "failed",
        )
        .groupBy(YEAR, "check_name")
        .agg(
            F.sum("row_count").alias("checked_rows"),
            total("row_count", where=failed).alias("failed_rows"),
            total("amount", where=failed).alias("failed_amount"),
        )
    )


def repeated_transactions(ledger: DataFrame) -> DataFrame:
    """Find groups of duplicate rows, ignoring the load sequence, and the excess amount they add.

    Columns omitted from the output are shuffled as a single SHA-256 digest of their length-prefixed values.
    """
    output_columns = (YEAR, AWARD_ID, ACTION_DATE, AMOUNT)
    values = (
        col(quoted(name)).cast("string")
        for name in ledger.columns
        if name not in (SEQUENCE, *output_columns)
    )
    hash_input = concat_ws(
        ",", *(concat_ws(":", octet_length(value), value) for value in values)
    )
    groups = ledger.groupBy(*output_columns, unhex(sha2(hash_input, 256)))
    groups = groups.agg(
        F.min(SEQUENCE).alias("first_txn_seq"), count("*").alias("copies")
    )
    excess = (col("copies") - 1) * coalesce_zero(AMOUNT)
    return groups.filter("copies > 1").select(
        "first_txn_seq", *output_columns, "copies", excess.alias("excess_amount")
    )


def build_coverage_reconciliation(ledger: DataFrame) -> DataFrame:
    """Break down yearly totals by the first reason rows are excluded from the cohort or expiration report."""
    award_years = ledger.groupBy(AWARD_ID, YEAR).agg(
        count("*").alias("row_count"),
        F.sum(AMOUNT).alias("net"),
        count_if(is_obligation()).alias("fundings"),
        count(END_DATE).alias("end_dates"),
    )
    # Pre-aggregation limits each window partition to one row per year, regardless of transaction count.
    award_window = Window.partitionBy(AWARD_ID)
    coverage = (
        when(isnull(AWARD_ID), "no_award_id")
        .when(F.sum("fundings").over(award_window) == 0, "not_funded_in_data")
        .when(F.sum("end_dates").over(award_window) == 0, "no_end_date")
        .otherwise("covered")
    )
    return (
        award_years.withColumn("coverage", coverage)
        .groupBy(YEAR, "coverage")
        .agg(
            F.sum("row_count").alias("row_count"),
            count(AWARD_ID).alias("unique_awards"),
            total("net").alias("net_obligations"),
        )
    )


def find_overspent_awards(ledger: DataFrame) -> DataFrame:
    """Find awards whose outlays exceed net obligations in the award browser, with the most likely cause."""
    awards = aggregate_by_award(
        ledger, committed().alias("gross_obligations"), rule=OutlayRule.OLDEST
    )
    gross = col("gross_obligations")
    cause = (
        when(gross == 0, "not_funded_in_data")
        .when(col("outlays") <= gross, "deobligated_below_outlays")
        .otherwise("outlays_exceed_funding")
    )
    return awards.filter("unspent < 0").select(
        AWARD_ID,
        gross,
        "net_obligations",
        "outlays",
        negative("unspent").alias("overspent"),
        cause.alias("cause"),
    )


def outlay_rule_comparison(ledger: DataFrame) -> DataFrame:
    """Compare each cohort's outlays under every `OutlayRule` and count awards where LAST, MAX and OLDEST differ."""
    rules = (OutlayRule.SUMMED, OutlayRule.LAST, OutlayRule.MAX, OutlayRule.OLDEST)
    outlay_aggs = {
        f"{rule}_outlays": aggregate_award_outlay(ledger, rule) for rule in rules
    }
    awards = aggregate_funded_awards(
        ledger, *(expr.alias(name) for name, expr in outlay_aggs.items())
    )
    return awards.groupBy(COHORT).agg(
        count("*").alias("award_count"),
        *(F.sum(name).alias(name) for name in outlay_aggs),
        count_if(least("last_outlays", "oldest_outlays") < col("max_outlays")).alias(
            "disagreeing_awards"
        ),
    )


def reconcile_summaries(ledger: DataFrame, summaries: DataFrame) -> DataFrame:
    """Reconcile the total obligation in each award's latest summary against the sum of its transactions."""
    ledger_totals = (
        ledger.filter(isnotnull(AWARD_ID))
        .groupBy(AWARD_ID)
        .agg(total(AMOUNT).alias("ledger_net"))
    )
    latest_total = max_in_latest_year(
        coalesce("total_obligated_amount", "award_amount")
    )
    summary_totals = (
        summaries.filter(isnotnull(AWARD_ID))
        .groupBy(AWARD_ID)
        .agg(latest_total.alias("summary_total"), count("*").alias("summary_rows"))
    )
    difference = col("summary_total") - col("ledger_net")
    outcome = (
        when(isnull("summary_rows"), "ledger_only")
        .when(isnull("ledger_net"), "summary_only")
        .when(isnull("summary_total"), "no_summary_total")
        .when(difference == 0, "match")
        .otherwise("differs")
    )
    return ledger_totals.join(summary_totals, AWARD_ID, "full").select(
        AWARD_ID,
        "ledger_net",
        "summary_total",
        difference.alias("difference"),
        outcome.alias("outcome"),
    )
