"""Aggregate deobligations (cancelled obligations) by fiscal year, month and award age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, month, when

from fundtrail.functions.money import cancelled, committed, is_deobligation, percent
from fundtrail.operators.spending import unique_awards
from fundtrail.operators.subtotals import aggregate_by_key
from fundtrail.schema import ACTION_DATE, AMOUNT, AWARD_ID, COHORT, YEAR


def by_year(ledger: DataFrame) -> DataFrame:
    """Compute the deobligation rate and percentage of awards affected for each fiscal year with deobligations.

    The deobligated amount is reported as a positive number. Rows with a null award ID count as a single award.
    """
    return (
        aggregate_by_key(YEAR, ledger)
        .filter("deobligation_count > 0")
        .select(
            YEAR,
            F.abs("deobligations").alias("total_deobligation_amount"),
            col("obligations").alias("total_obligation_amount"),
            percent(F.abs("deobligations"), "obligations").alias("deobligation_rate"),
            "deobligation_count",
            "awards_with_deobligations",
            "total_awards",
            percent("awards_with_deobligations", "total_awards").alias(
                "percent_awards_deobligated"
            ),
        )
    )


def by_month(ledger: DataFrame) -> DataFrame:
    """Aggregate deobligations with an action date by stored fiscal year and calendar month. Amounts stay negative."""
    return (
        ledger.filter(is_deobligation() & isnotnull(ACTION_DATE))
        .groupBy(YEAR, month(ACTION_DATE).alias("calendar_month"))
        .agg(
            F.sum(AMOUNT).alias("deobligations"),
            count("*").alias("deobligation_count"),
            unique_awards(),
        )
    )


def by_award_age(ledger: DataFrame) -> DataFrame:
    """Aggregate obligations and deobligations by cohort and award age, with the cumulative deobligation rate.

    Age is in years since first funding, and is negative for rows stored under an earlier fiscal year.
    """
    # Pre-aggregation limits each window partition to one row per year, regardless of the award's transaction count.
    cohort = F.min(when(col("obligations") > 0, col(YEAR))).over(
        Window.partitionBy(AWARD_ID)
    )
    totals_by_age = (
        ledger.filter(isnotnull(AWARD_ID))
        .groupBy(AWARD_ID, YEAR)
        .agg(committed().alias("obligations"), cancelled().alias("deobligations"))
        .withColumn(COHORT, cohort)
        .filter(isnotnull(COHORT))
        .groupBy(COHORT, (col(YEAR) - col(COHORT)).alias("age"))
        .agg(
            F.sum("obligations").alias("obligations"),
            F.sum("deobligations").alias("deobligations"),
            count_if(col("deobligations") < 0).alias("awards_with_deobligations"),
        )
    )
    cumulative_window = Window.partitionBy(COHORT).orderBy("age")
    rate = percent(
        F.abs(F.sum("deobligations").over(cumulative_window)),
        F.sum("obligations").over(cumulative_window),
    )
    return totals_by_age.withColumn("cumulative_deobligation_rate", rate)
