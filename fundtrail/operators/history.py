"""Analyze balance changes and time to payout across a series of full ledger snapshots.

In `ledgers`, rows with the same `fetched_at` form one download covering all fiscal years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    struct,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from fundtrail.functions.money import coalesce_zero, total
from fundtrail.operators.status import (
    first_funding_date,
    aggregate_funded_awards,
    latest,
)
from fundtrail.scaling.bounded import broadcast_if_small
from fundtrail.scaling.slices import SortOrder, number_rows
from fundtrail.schema import AWARD_ID, COHORT, FETCHED_AT, OUTLAY, PROGRAM
from fundtrail.workspace import materialize

DAYS_PER_YEAR = 365
_SECONDS_PER_DAY = 24 * 60 * 60


def compute_balance_rollforward(ledgers: DataFrame) -> DataFrame:
    """Roll the unspent balance forward from `opening` to `closing` for each download and cohort.

    Increases and decreases in an award's net obligations are reported as `committed` and `cancelled`, and those in its
    outlays as `paid` and `corrected`. If an award disappears or changes cohort, its balance is reported as `withdrawn`
    and it restarts from zero wherever it next appears.
    """
    fetch_time = unix_micros(FETCHED_AT).alias("time")
    fetch_times = materialize(ledgers.select(fetch_time).distinct())
    download_count = fetch_times.count()
    download_numbers = number_rows(
        fetch_times, SortOrder(("time",)), download_count
    ).withColumnRenamed("position", "download_no")
    awards = aggregate_funded_awards(ledgers, within=[FETCHED_AT]).select(
        "*", fetch_time
    )
    awards = awards.join(broadcast_if_small(download_numbers, download_count), "time")

    # Pre-aggregation limits each window partition to one row per download, regardless of the award's transaction count.
    award_window = Window.partitionBy(AWARD_ID, COHORT).orderBy("download_no")
    download_no = col("download_no")

    def compute_delta(name: str) -> Column:
        return col(name) - coalesce_zero(
            when(
                lag(download_no).over(award_window) == download_no - 1,
                lag(name).over(award_window),
            )
        )

    in_next_download = lead(download_no).over(award_window).eqNullSafe(download_no + 1)
    awards = awards.withColumns(
        {
            "net": compute_delta("net_obligations"),
            "outlay": compute_delta("outlays"),
            "goes_on": in_next_download,
        }
    )
    # Emit each row twice: as this download's closing balance and as the next download's opening balance.
    entries = awards.withColumn("opens", explode(lit([False, True])))
    is_opening = col("opens")

    def sum_deltas(name: str, sign: int) -> Column:
        return sign * total(name, where=~is_opening & (sign * col(name) > 0))

    rollforward = entries.groupBy(
        (download_no + is_opening.cast("int")).alias("download_no"), COHORT
    ).agg(
        total("unspent", where=is_opening).alias("opening"),
        sum_deltas("net", 1).alias("committed"),
        sum_deltas("net", -1).alias("cancelled"),
        sum_deltas("outlay", 1).alias("paid"),
        sum_deltas("outlay", -1).alias("corrected"),
        total("unspent", where=is_opening & ~col("goes_on")).alias("withdrawn"),
        total("unspent", where=~is_opening).alias("closing"),
    )
    return rollforward.filter(download_no <= download_count)


def time_to_full_payout(ledgers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of awards fully spent, by program and award age in years.

    An award's event time is its age in the first download that shows it fully spent; otherwise it is right-censored
    at its last download. Only snapshots with positive net obligations, a non-null outlay and a funding date are used.
    """
    extra_aggregates = first_funding_date().alias("funded_on"), latest(
        ledgers, PROGRAM
    ).alias(PROGRAM)
    snapshots = aggregate_funded_awards(
        ledgers, *extra_aggregates, count(OUTLAY).alias("known"), within=[FETCHED_AT]
    )
    snapshots = snapshots.filter(
        "net_obligations > 0 AND known > 0 AND funded_on IS NOT NULL"
    )
    fetch_time = unix_micros(FETCHED_AT)
    is_spent = col("unspent") <= 0
    age_days = floor(unix_seconds(FETCHED_AT) / _SECONDS_PER_DAY) - unix_date(
        "funded_on"
    )
    age_years = greatest(floor(age_days / DAYS_PER_YEAR), lit(0))
    observation = struct(PROGRAM, age_years.alias("age"), is_spent.alias("spent"))
    outcome = coalesce(
        min_by(observation, when(is_spent, fetch_time)), max_by(observation, fetch_time)
    )
    awards = (
        snapshots.groupBy(AWARD_ID).agg(outcome.alias("reading")).select("reading.*")
    )

    event_table = awards.groupBy(PROGRAM, "age").agg(
        count_if("spent").alias("spent_awards"),
        count_if(~col("spent")).alias("open_awards"),
    )
    program_window = Window.partitionBy(PROGRAM)
    at_risk = F.sum(expr("spent_awards + open_awards")).over(
        program_window.orderBy(desc("age"))
    )
    survival_probability = product(expr("1 - spent_awards / at_risk")).over(
        program_window.orderBy("age")
    )
    event_table = event_table.select(
        PROGRAM, "age", at_risk.alias("at_risk"), "spent_awards", "open_awards"
    )
    return event_table.withColumn("share_fully_spent", 1 - survival_probability)
