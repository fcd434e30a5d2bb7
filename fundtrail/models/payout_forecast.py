"""Forecast how much of each cohort's unspent balance will be paid, be cancelled or lapse.

The model is a period life table with two competing risks. Each unspent dollar is subject to annual payment and
cancellation hazard rates, and the remainder lapses when the award's liquidation window closes. As a cohort ages, it
takes on the current rates of older cohorts.

Payment rates are estimated from outlay growth between downloads, the only timestamped evidence of payments. Without a
second download, they are inferred from the cohort's age and share paid to date. Cancellation rates compare the latest
fiscal year's cancellations with the remaining balance. Payments have also reduced that balance, so these rates are
biased upward.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    isnull,
    lit,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

from fundtrail.functions.fiscal import LIQUIDATION_YEARS, lapse_year
from fundtrail.functions.money import is_deobligation, total
from fundtrail.operators.downloads import get_outlay_snapshots, apply_latest_downloads
from fundtrail.operators.status import aggregate_funded_awards
from fundtrail.schema import ACTION_DATE, AMOUNT, AWARD_ID, COHORT, FETCHED_AT, YEAR
from fundtrail.workspace import materialize

_SECONDS_PER_DAY = 24 * 60 * 60
_SECONDS_PER_YEAR = 365.25 * _SECONDS_PER_DAY


def forecast_payouts(
    ledger: DataFrame,
    downloads: DataFrame,
    as_of: datetime,
    *,
    requests: DataFrame | None = None,
    min_years: int = LIQUIDATION_YEARS,
) -> DataFrame:
    """Split `opening_unspent` into `paid`, `cancelled`, `lapsed` and `closing_unspent` per cohort and forecast year.

    Balances come from each year's latest download up to `as_of` and include only awards with a positive balance. Each
    cohort is projected until its last award lapses, and for at least `min_years`. Balances whose liquidation window has
    already closed lapse in the first year. Balances without an end date never lapse; they are reported as
    `closing_without_end_date` and make up the entire closing balance in the final year.

    The ledger has no download timestamp, so the earliest possible time is used as a proxy: the later of its last
    action and the first of the download `requests`.
    """
    downloads = downloads.filter(
        F.col(FETCHED_AT) <= (as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC))
    )
    latest_year, last_action_day = ledger.agg(
        F.max(YEAR), unix_date(F.max(ACTION_DATE))
    ).first()
    first_request_ts = (
        None
        if requests is None
        else requests.agg(unix_seconds(F.min("requested_at"))).first()[0]
    )
    ledger_ts = max((last_action_day or 0) * _SECONDS_PER_DAY, first_request_ts or 0)
    recently_cancelled = -total(
        AMOUNT, where=is_deobligation() & (F.col(YEAR) == latest_year)
    )
    current_ledger = apply_latest_downloads(ledger, downloads)
    awards = materialize(
        aggregate_funded_awards(
            current_ledger, recently_cancelled.alias("recently_cancelled")
        )
    )
    payments = _aggregate_observed_payments(
        get_outlay_snapshots(ledger, downloads), awards, ledger_ts
    )
    awards = awards.withColumn(
        "years_left", when(F.col("unspent") > 0, lapse_year("end_date") - as_of.year)
    )
    balances = (
        awards.filter("unspent > 0")
        .groupBy(COHORT, "years_left")
        .agg(expr("double(sum(unspent)) AS balance"))
    )
    survival_curve = _build_survival_curve(
        materialize(_estimate_cohort_rates(awards, payments, as_of)), min_years
    )
    return _project_runoff(balances.join(survival_curve, COHORT), as_of)


def _aggregate_observed_payments(
    snapshots: DataFrame, awards: DataFrame, ledger_ts: int
) -> DataFrame:
    """Aggregate payments between downloads and exposure (unspent dollar-years) per cohort.

    An award that appears in several downloaded years repeats the same payments in each, so only its latest is used.
    """
    latest_year = F.max(YEAR).over(Window.partitionBy(AWARD_ID))
    snapshots = snapshots.withColumn("counts", F.col(YEAR) == latest_year).filter(
        "counts"
    )
    previous_ts = coalesce(unix_seconds(f"previous_{FETCHED_AT}"), lit(ledger_ts))
    elapsed_years = (unix_seconds(FETCHED_AT) - previous_ts) / _SECONDS_PER_YEAR
    opening, closing = (
        expr(f"double(greatest(net_obligations - {col}, 0))")
        for col in ("previous_outlay", "outlay")
    )
    return (
        snapshots.join(awards, AWARD_ID)
        .filter((elapsed_years > 0) & (opening > 0))
        .groupBy(COHORT)
        .agg(
            F.sum(opening - closing).alias("paid"),
            F.sum((opening + closing) / 2 * elapsed_years).alias("exposure"),
        )
    )


def _estimate_cohort_rates(
    awards: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the current annual `pay_rate` and `cancel_rate`, plus `years_left`, for cohorts with unspent funds."""
    cohorts_df = awards.groupBy(COHORT).agg(
        expr("double(sum(greatest(unspent, 0))) AS unspent"),
        expr("double(sum(greatest(net_obligations, unspent, 0))) AS committed"),
        expr("double(sum(recently_cancelled)) AS cancelled"),
        F.max("years_left").alias("years_left"),
    )
    age = greatest(as_of.year - F.col(COHORT), lit(0)) + 0.5
    pay_rate = coalesce(
        try_divide("paid", "exposure"), expr("ln(committed / unspent)") / age
    )
    return (
        cohorts_df.filter("unspent > 0")
        .join(payments, COHORT, "left")
        .select(
            COHORT,
            "years_left",
            greatest(pay_rate, lit(0.0)).alias("pay_rate"),
            expr("log1p(cancelled / unspent)").alias("cancel_rate"),
        )
    )


def _build_survival_curve(rates: DataFrame, min_years: int) -> DataFrame:
    """Return the rates per cohort and 1-based yearly `step`, and the share of today's balance left at its start."""
    steps_df = rates.selectExpr(
        COHORT, f"explode(sequence(1, greatest(years_left, {min_years:d}, 1))) AS step"
    )
    # Apply an older cohort's rates at the step where this cohort reaches that age, and forward-fill any gaps.
    peers_df = rates.withColumnRenamed(COHORT, "peer")
    window = f"OVER (PARTITION BY {COHORT} ORDER BY step)"
    return (
        steps_df.join(
            peers_df, F.col("peer") == F.col(COHORT) - F.col("step") + 1, "left"
        )
        .selectExpr(
            COHORT,
            "step",
            *(
                f"last({name}, true) {window} AS {name}"
                for name in ("pay_rate", "cancel_rate")
            ),
        )
        .withColumn("rate", expr("pay_rate + cancel_rate"))
        .withColumn("surviving", expr(f"exp(rate - sum(rate) {window})"))
    )


def _project_runoff(yearly_balances: DataFrame, as_of: datetime) -> DataFrame:
    flows_df = yearly_balances.selectExpr(
        "*",
        "if(step > greatest(coalesce(years_left, step), 1), 0, balance * surviving) AS opening",
        "if(step > years_left, 0, -opening * expm1(-rate)) AS leaving",
        "if(step >= years_left, opening - leaving, 0) AS lapsing",
    )
    return flows_df.groupBy(
        COHORT, (F.col("step") + as_of.year).alias("forecast_year")
    ).agg(
        F.sum("opening").alias("opening_unspent"),
        total(expr("try_divide(leaving * pay_rate, rate)")).alias("paid"),
        total(expr("try_divide(leaving * cancel_rate, rate)")).alias("cancelled"),
        F.sum("lapsing").alias("lapsed"),
        F.sum(expr("opening - leaving - lapsing")).alias("closing_unspent"),
        total(expr("opening - leaving"), where=isnull("years_left")).alias(
            "closing_without_end_date"
        ),
    )
