"""Transaction-level operators that filter, enrich or number ledger rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    every,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    month,
    monthname,
    row_number,
    sequence,
    size,
    when,
    year,
)

from fundtrail.functions.fiscal import fiscal_month_of, fiscal_year_of, format_month
from fundtrail.functions.money import is_obligation, coalesce_zero, transaction_type
from fundtrail.functions.ordering import last_non_null, oldest_first
from fundtrail.scaling.bounded import broadcast_if_small
from fundtrail.scaling.hot_keys import with_group_aggregates
from fundtrail.scaling.slices import SLICE, SortOrder, Slicing, number_rows
from fundtrail.schema import (
    ACTION_DATE,
    AGENCY,
    AMOUNT,
    AWARD_ID,
    AWARD_TYPE,
    CITY,
    DESCRIPTION,
    END_DATE,
    OFFICE,
    OUTLAY,
    PROGRAM,
    RECIPIENT,
    SEQUENCE,
    STATE,
    YEAR,
)

NEWEST_FIRST = SortOrder((ACTION_DATE, YEAR, SEQUENCE), descending=(ACTION_DATE,))

_AWARD_HISTORY_ORDER = SortOrder((AWARD_ID, "_undated", ACTION_DATE, YEAR, SEQUENCE))

# Maps each filter list in a download request to the ledger column it filters.
_REQUEST_FILTER_COLUMNS = {
    "agencies": AGENCY,
    "program_numbers": PROGRAM,
    "award_types": AWARD_TYPE,
}

# Longer value lists prune too little data to be worth pushing down to the scan; the join still applies them.
MAX_PUSHDOWN_VALUES = 1_000


def with_fiscal_calendar(ledger: DataFrame) -> DataFrame:
    """Add each row's calendar and fiscal date parts and its transaction type.

    `fiscal_month` is, despite its name, the calendar month; `fiscal_month_num` counts from October.
    """
    return ledger.withColumns(
        {
            "month": format_month(ACTION_DATE),
            "calendar_year": year(ACTION_DATE),
            "fiscal_month": month(ACTION_DATE),
            "fiscal_month_num": fiscal_month_of(ACTION_DATE),
            "fiscal_month_name": monthname(ACTION_DATE),
            "date_fiscal_year": fiscal_year_of(ACTION_DATE),
            "transaction_type": transaction_type(),
        }
    )


def build_transaction_details(
    ledger: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return each transaction's display columns, sorted and numbered newest first with undated rows last."""
    display_columns = [
        AWARD_ID,
        RECIPIENT,
        STATE,
        CITY,
        ACTION_DATE,
        AMOUNT,
        DESCRIPTION,
        OFFICE,
        YEAR,
        OUTLAY,
    ]
    numbered = number_rows(
        ledger.select(SEQUENCE, *display_columns), NEWEST_FIRST, row_count
    )
    return numbered.select(
        SEQUENCE,
        "position",
        *display_columns,
        transaction_type().alias("transaction_type"),
    )


def select_award_ids(ledger: DataFrame, condition: Column) -> DataFrame:
    """Return the distinct award IDs, including null, of rows matching `condition`."""
    return ledger.filter(condition).select(AWARD_ID).distinct()


def filter_to_funded_awards(ledger: DataFrame) -> DataFrame:
    """Keep all rows of awards with at least one positive amount. Rows with a null ID count as a single award."""
    return (
        with_group_aggregates(ledger, AWARD_ID, _funded=F.max(is_obligation()))
        .filter("_funded")
        .drop("_funded")
    )


def select_extract(
    ledger: DataFrame,
    start: date,
    end: date,
    *,
    agencies: Sequence[str] = (),
    programs: Sequence[str] = (),
    award_types: Sequence[str] = (),
) -> DataFrame:
    """Select rows dated `start` through `end` that match every non-empty list. Filters are pushed down to the scan."""
    selected = ledger.filter(
        col(ACTION_DATE).between(start.isoformat(), end.isoformat())
    )
    for column, allowed_values in (
        (AGENCY, agencies),
        (PROGRAM, programs),
        (AWARD_TYPE, award_types),
    ):
        if allowed_values:
            selected = selected.filter(col(column).isin(*allowed_values))
    return selected


def select_for_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply `select_extract` to a table of requests in one pass, returning `request_id` and the ledger columns.

    The ledger is prefiltered by the union of all requests. Each request is then exploded into one row per calendar
    year it spans, which gives the date range join an equi-join key.
    """
    ledger = _prefilter_for_requests(ledger, requests)
    spanned_years = explode(sequence(year("start_date"), year("end_date")))
    request_years = requests.select(
        "request_id",
        "start_date",
        "end_date",
        *_REQUEST_FILTER_COLUMNS,
        spanned_years.alias("_year"),
    )
    join_conditions = [
        year(ACTION_DATE) == col("_year"),
        col(ACTION_DATE).between(col("start_date"), col("end_date")),
        *(
            (coalesce_zero(array_size(filter_column)) == 0)
            | array_contains(filter_column, col(ledger_column))
            for filter_column, ledger_column in _REQUEST_FILTER_COLUMNS.items()
        ),
    ]
    return ledger.join(broadcast_if_small(request_years), join_conditions).select(
        "request_id", ledger["*"]
    )


def _prefilter_for_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply `select_extract` with the overall date range and the union of each filter list set by every request."""

    def union_filter_values(filter_column: str) -> Column:
        values = (
            requests.select(explode(filter_column).alias("value"))
            .dropna()
            .distinct()
            .limit(MAX_PUSHDOWN_VALUES + 1)
        )
        union = values.agg(collect_list("value")).scalar()
        return when(
            every(coalesce_zero(array_size(filter_column)) > 0)
            & (size(union) <= MAX_PUSHDOWN_VALUES),
            union,
        )

    start, end, *filter_lists = requests.agg(
        F.min("start_date"),
        F.max("end_date"),
        *map(union_filter_values, _REQUEST_FILTER_COLUMNS),
    ).first()
    if start is None or end is None:
        return ledger.limit(0)
    agencies, programs, award_types = (
        allowed_values or () for allowed_values in filter_lists
    )
    return select_extract(
        ledger,
        start,
        end,
        agencies=agencies,
        programs=programs,
        award_types=award_types,
    )


def compute_running_balance(ledger: DataFrame) -> DataFrame:
    """Compute each award's running net obligations and effective end date, in date order with undated rows last.

    To handle skew, very large awards are range-partitioned across several slices, each of which starts from the
    values carried over from the preceding slices.
    """
    actions = ledger.filter(isnotnull(AWARD_ID)).select(
        SEQUENCE,
        YEAR,
        AWARD_ID,
        ACTION_DATE,
        AMOUNT,
        END_DATE,
        isnull(ACTION_DATE).alias("_undated"),
    )
    slicing = Slicing.of(actions, _AWARD_HISTORY_ORDER)
    history_window = Window.partitionBy(SLICE, AWARD_ID).orderBy(
        *_AWARD_HISTORY_ORDER.columns[1:]
    )
    running_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_balances = slicing.spread(slicing.label(actions)).withColumns(
        {
            "_number": row_number().over(history_window),
            "_net": F.sum(AMOUNT).over(running_window),
            "_end": last(END_DATE, ignorenulls=True).over(running_window),
            "_previous": lag(ACTION_DATE).over(history_window),
        }
    )
    # Undated rows sort last, so a dated row with a null lag must be the award's first row in its slice.
    previous_date = coalesce("_previous", "_carried_date")
    return slice_balances.join(
        broadcast(_compute_slice_carryover(actions, slicing)), [SLICE, AWARD_ID], "left"
    ).select(
        SEQUENCE,
        AWARD_ID,
        (coalesce_zero("_carried_actions") + col("_number")).alias("action_no"),
        (coalesce_zero("_carried_net") + coalesce_zero("_net")).alias("net_to_date"),
        coalesce("_end", "_carried_end").alias("end_date_to_date"),
        datediff(ACTION_DATE, previous_date).alias("days_since_previous"),
    )


def _compute_slice_carryover(actions: DataFrame, slicing: Slicing) -> DataFrame:
    """Compute the carryover from preceding slices for awards on a slice boundary (at most two rows per slice)."""
    one_row = actions.sparkSession.range(1, numPartitions=1)
    boundary_awards = one_row.select(
        explode(slicing.cut_keys()[AWARD_ID]).alias(AWARD_ID)
    )
    slice_totals = (
        slicing.label(actions.join(broadcast(boundary_awards), AWARD_ID, "left_semi"))
        .groupBy(AWARD_ID, SLICE)
        .agg(
            count("*").alias("actions"),
            F.sum(AMOUNT).alias("net"),
            last_non_null(END_DATE, oldest_first()).alias("end"),
            F.max(ACTION_DATE).alias("date"),
        )
    )
    preceding_window = (
        Window.partitionBy(AWARD_ID)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_totals.select(
        SLICE,
        AWARD_ID,
        F.sum("actions").over(preceding_window).alias("_carried_actions"),
        F.sum("net").over(preceding_window).alias("_carried_net"),
        last("end", ignorenulls=True).over(preceding_window).alias("_carried_end"),
        F.max("date").over(preceding_window).alias("_carried_date"),
    )
