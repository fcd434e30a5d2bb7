"""Monthly and year-to-date obligations and outlays within a fiscal year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from fundtrail.functions.fiscal import fiscal_month_name, fiscal_month_of
from fundtrail.functions.money import rounded_percent, total
from fundtrail.schema import ACTION_DATE, AMOUNT, AWARD_ID, OUTLAY, YEAR


def aggregate_by_fiscal_month(ledger: DataFrame) -> DataFrame:
    """Sum net obligations and row-level outlays by stored fiscal year and fiscal month.

    Undated rows are excluded. Late-arriving rows count toward their stored year, regardless of action date.
    """
    return (
        ledger.filter(isnotnull(ACTION_DATE))
        .groupBy(YEAR, fiscal_month_of(ACTION_DATE).alias("fiscal_month_num"))
        .agg(
            total(AMOUNT).alias("monthly_obligations"),
            total(OUTLAY).alias("monthly_outlays"),
            count(AWARD_ID).alias("transaction_count"),
        )
        .select(
            YEAR,
            "fiscal_month_num",
            fiscal_month_name("fiscal_month_num").alias("fiscal_month_name"),
            "monthly_obligations",
            "monthly_outlays",
            "transaction_count",
        )
    )


def compute_year_to_date(ledger: DataFrame) -> DataFrame:
    """Compute fiscal year-to-date totals by month, with the cumulative outlay rate rounded to one decimal."""
    ytd_window = Window.partitionBy(YEAR).orderBy("fiscal_month_num")
    rate = rounded_percent(
        "cumulative_outlays", "cumulative_obligations", half_even=True
    )
    return (
        aggregate_by_fiscal_month(ledger)
        .drop("transaction_count")
        .withColumns(
            {
                "cumulative_obligations": F.sum("monthly_obligations").over(ytd_window),
                "cumulative_outlays": F.sum("monthly_outlays").over(ytd_window),
            }
        )
        .withColumn(
            "outlay_rate", when(col("cumulative_obligations") > 0, rate).otherwise(0)
        )
    )


def outlay_progression(ytd_totals: DataFrame) -> DataFrame:
    """Compute each month's unweighted mean outlay rate across years from the output of `compute_year_to_date`."""
    return ytd_totals.groupBy(
        "fiscal_month_num", col("fiscal_month_name").alias("month")
    ).agg(
        (F.sum("outlay_rate").cast("double") / count("*")).alias("avg_outlay_rate"),
        F.sum("monthly_obligations").alias("total_obligations"),
    )
