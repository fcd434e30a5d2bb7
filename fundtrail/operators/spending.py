"""Obligation, deobligation and outlay totals: overall and by month, state, recipient, year and program.

The outlay column is cumulative for the whole award. These reports sum it across rows, so an award is counted
once per transaction; `cohorts` and `awards` count each award once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    grouping_id,
    inline,
    isnotnull,
    negative,
    posexplode,
    sort_array,
    struct,
)

from fundtrail.functions.display import format_years
from fundtrail.functions.fiscal import format_month
from fundtrail.functions.money import (
    cancelled,
    committed,
    is_not_zero,
    obligation_aggregates,
    percent,
    rounded_percent,
    total,
)
from fundtrail.functions.ordering import file_order, first_non_null
from fundtrail.operators.subtotals import count_transactions, aggregate_by_key
from fundtrail.schema import (
    ACTION_DATE,
    AGENCY,
    AMOUNT,
    AWARD_ID,
    OUTLAY,
    PROGRAM,
    RECIPIENT,
    STATE,
    YEAR,
)

TOP_RECIPIENTS = 20
_RECIPIENT_COLUMNS = (
    RECIPIENT,
    "obligations",
    "deobligations",
    "net_obligations",
    "state",
    "unique_awards",
    "outlays",
)


def unique_awards() -> Column:
    """Return the exact count of distinct non-null award IDs."""
    return count_distinct(AWARD_ID).alias("unique_awards")


def fiscal_years(ledger: DataFrame) -> DataFrame:
    """Return a single row with the distinct years as the sorted array `fiscal_years`."""
    return (
        ledger.select(YEAR)
        .distinct()
        .agg(sort_array(collect_list(YEAR)).alias("fiscal_years"))
    )


def summary(ledger: DataFrame, award_count: Column | None = None) -> DataFrame:
    """Return a single row of summary metrics. Rows with an amount of exactly 0 do not count as transactions.

    Also accepts the output of `subtotals.aggregate_daily_ledger` if `award_count` is provided.
    """
    return ledger.agg(
        count_transactions(ledger, is_not_zero()).alias("total_transactions"),
        unique_awards() if award_count is None else award_count.alias("unique_awards"),
        format_years(fiscal_years(ledger).scalar()).alias("fiscal_years"),
        F.min(ACTION_DATE).alias("date_start"),
        F.max(ACTION_DATE).alias("date_end"),
        committed().alias("total_obligated"),
        cancelled().alias("total_deobligated"),
        total(AMOUNT).alias("net_obligations"),
        total(OUTLAY).alias("total_outlays"),
    ).withColumn("outlay_rate", percent("total_outlays", "net_obligations"))


def aggregate_by_month(ledger: DataFrame) -> DataFrame:
    """Aggregate a batch, streaming or daily ledger by calendar month. Undated rows form a separate group."""
    return ledger.groupBy(format_month(ACTION_DATE).alias("month")).agg(
        *obligation_aggregates(),
        count_transactions(ledger, isnotnull(AWARD_ID)).alias("transaction_count"),
        total(OUTLAY).alias("outlays"),
    )


def aggregate_by_year_and_month(ledger: DataFrame) -> DataFrame:
    """Sum obligations and deobligations by stored fiscal year and calendar month.

    A month with late-arriving rows appears under multiple years.
    """
    return (
        ledger.filter(isnotnull(ACTION_DATE))
        .groupBy(YEAR, format_month(ACTION_DATE).alias("month"))
        .agg(*obligation_aggregates(), count(AWARD_ID).alias("transaction_count"))
        .drop("net_obligations")
    )


def by_state(ledger: DataFrame) -> DataFrame:
    """Aggregate by recipient state, excluding states with zero net obligations."""
    states = aggregate_by_key(STATE, ledger.filter(isnotnull(STATE))).filter(
        "net_obligations != 0"
    )
    return states.select(
        STATE,
        "obligations",
        "deobligations",
        "net_obligations",
        "unique_awards",
        "outlays",
    )


def aggregate_by_recipient(ledger: DataFrame) -> DataFrame:
    """Aggregate by recipient name, including each recipient's first reported state.

    Selecting a string forces a sort-based aggregation, so the state is selected from distinct (name, state) pairs.
    """
    named_rows = ledger.filter(isnotnull(RECIPIENT))
    first_occurrences = named_rows.groupBy(RECIPIENT, STATE).agg(
        F.min(file_order()).alias("place")
    )
    states = first_occurrences.groupBy(RECIPIENT).agg(
        first_non_null(STATE, col("place")).alias("state")
    )
    return (
        _compute_recipient_totals(named_rows)
        .join(states, RECIPIENT)
        .select(*_RECIPIENT_COLUMNS)
    )


def _compute_recipient_totals(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    return ledger.groupBy(RECIPIENT).agg(
        *obligation_aggregates(),
        *extra_aggs,
        unique_awards(),
        total(OUTLAY).alias("outlays"),
    )


def top_recipients(ledger: DataFrame, size: int = TOP_RECIPIENTS) -> DataFrame:
    """Return the top `aggregate_by_recipient` rows by net obligations, ranked from 1 with ties broken by name.

    A simple sum selects the top recipients first, so the distinct award count runs on only `size` recipients.
    """
    net_totals = (
        ledger.filter(isnotnull(RECIPIENT))
        .groupBy(RECIPIENT)
        .agg(total(AMOUNT).alias("net"))
    )
    top_names = broadcast(
        net_totals.orderBy(desc("net"), RECIPIENT).limit(size).select(RECIPIENT)
    )
    state = first_non_null(STATE, file_order()).alias("state")
    top = _compute_recipient_totals(
        ledger.join(top_names, RECIPIENT, "left_semi"), state
    )
    # At most `size` rows remain. The name is the first field of each row struct, so it breaks ties.
    ranked = sort_array(
        collect_list(
            struct(negative("net_obligations"), struct(*top.columns).alias("row"))
        )
    )
    numbered = top.agg(ranked["row"].alias("rows")).select(
        posexplode("rows").alias("place", "row")
    )
    return numbered.select((col("place") + 1).alias("position"), "row.*")


def year_comparison(ledger: DataFrame) -> DataFrame:
    """Compare award counts, net obligations, outlays and outlay rate by fiscal year; empty for fewer than two years.

    The rate is rounded to one decimal. It is negative when net obligations are negative and null when they are 0.
    """
    years = aggregate_by_key(YEAR, ledger).select(
        YEAR, "unique_awards", "net_obligations", "outlays"
    )
    years = years.withColumnsRenamed(
        {"net_obligations": "total_obligations", "outlays": "total_outlays"}
    )
    comparison = (
        years.agg(collect_list(struct("*")).alias("years"))
        .filter("size(years) > 1")
        .select(inline("years"))
    )
    return comparison.withColumn(
        "outlay_rate",
        rounded_percent("total_outlays", "total_obligations", half_even=True),
    )


def compute_state_year_over_year(ledger: DataFrame) -> DataFrame:
    """Compute net obligations, share of the yearly total and year-over-year change per state and fiscal year."""
    state_totals = (
        ledger.filter(isnotnull(STATE))
        .groupBy(STATE, YEAR)
        .agg(total(AMOUNT).alias("net_obligations"))
    )
    net = col("net_obligations")
    previous_net = F.max(net).over(
        Window.partitionBy(STATE).orderBy(YEAR).rangeBetween(-1, -1)
    )
    return state_totals.withColumns(
        {
            "percent_of_year": percent(net, F.sum(net).over(Window.partitionBy(YEAR))),
            "previous_net": previous_net,
        }
    ).withColumn(
        "percent_change",
        percent(net - col("previous_net"), "previous_net", otherwise=None),
    )


def compute_agency_program_subtotals(ledger: DataFrame) -> DataFrame:
    """Roll up obligations and exact award counts by agency, program and year.

    `depth` is the number of grouping columns, which distinguishes a subtotal from a group with a null key.
    """
    levels = (AGENCY, PROGRAM, YEAR)
    depth = len(levels) - bit_count(grouping_id())
    subtotals = ledger.rollup(*levels).agg(
        depth.alias("depth"), *obligation_aggregates(), unique_awards()
    )
    return subtotals.select(
        "depth",
        *levels,
        "obligations",
        "deobligations",
        "net_obligations",
        "unique_awards",
    )
