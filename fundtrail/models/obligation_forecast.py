"""Forecast each program's new obligations by month for the next fiscal year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    posexplode,
    try_divide,
)

from fundtrail.functions.fiscal import fiscal_month_of
from fundtrail.functions.money import is_obligation
from fundtrail.schema import ACTION_DATE, AMOUNT, PROGRAM, YEAR


def monthly_obligations(ledger: DataFrame) -> DataFrame:
    """Forecast obligations from a per-program least-squares fit with monthly intercepts and one yearly slope.

    Months without obligations count as 0, so every program has a full grid of n years by 12 fiscal months and the fit
    has a closed-form solution that needs only sums:

        slope    = sum((year - mean year) * amount) / (n * (n^2 - 1))
        forecast = max(monthly mean + slope * (n + 1) / 2, 0)
    """
    history_df = ledger.filter(
        is_obligation() & isnotnull(PROGRAM) & isnotnull(ACTION_DATE)
    )
    span = history_df.agg(
        expr(f"struct(bigint(min({YEAR})) AS first, bigint(max({YEAR})) AS last)")
    ).scalar()
    monthly_df = history_df.groupBy(
        PROGRAM, YEAR, fiscal_month_of(ACTION_DATE).alias("month")
    ).agg(F.sum(AMOUNT).alias("amount"))
    totals_df = monthly_df.groupBy(PROGRAM).agg(
        F.sum("amount").alias("total"),
        F.sum(col("amount") * col(YEAR)).alias("year_weighted_total"),
        array(
            *(expr(f"sum(if(month = {month}, amount, 0))") for month in range(1, 13))
        ).alias("month_totals"),
    )
    n_years = expr("double(span.last - span.first + 1)")
    centered_total = expr(
        "double(2 * year_weighted_total - (span.first + span.last) * total) / 2"
    )
    slope = coalesce(
        try_divide(centered_total, n_years * (n_years * n_years - 1)), lit(0.0)
    )
    forecast = col("month_total").cast("double") / n_years + slope * (n_years + 1) / 2
    return totals_df.select(
        "*",
        span.alias("span"),
        posexplode("month_totals").alias("place", "month_total"),
    ).select(
        PROGRAM,
        (col("place") + 1).alias("fiscal_month_num"),
        (col("span.last") + 1).alias(YEAR),
        slope.alias("yearly_slope"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    )
