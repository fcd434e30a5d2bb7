"""Fiscal calendar helpers. A fiscal year runs from 1 October to 30 September and is named for the year it ends in."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    expr,
    lit,
    month,
    monthname,
    substring_index,
    year,
)

from fundtrail.functions import ColumnOrName, as_column

# Month label for rows with a null date.
UNDATED_MONTH = "NaT"

# Obligated funds remain payable for this many years after the award ends.
LIQUIDATION_YEARS = 5


def fiscal_year_of(date_col: ColumnOrName) -> Column:
    return year(add_months(date_col, 3))


def fiscal_month_of(date_col: ColumnOrName) -> Column:
    """Return the fiscal month number, from 1 (October) to 12 (September)."""
    return month(add_months(date_col, 3))


def fiscal_month_name(fiscal_month: ColumnOrName) -> Column:
    """Return the abbreviated name of a fiscal month, from 'Oct' (1) to 'Sep' (12)."""
    return monthname(add_months(expr("DATE '2000-09-01'"), as_column(fiscal_month)))


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date as 'YYYY-MM', or return `UNDATED_MONTH` if it is null."""
    return coalesce(
        substring_index(as_column(date_col).cast("string"), "-", 2), lit(UNDATED_MONTH)
    )


def has_expired(end_date: ColumnOrName, as_of: datetime) -> Column:
    """Return whether `as_of` is after the start of `end_date`, or null if `end_date` is null.

    For example, an award ending today is already expired at noon.
    """
    cutoff_date = (as_of - timedelta.resolution).date()
    return as_column(end_date) <= lit(cutoff_date.isoformat()).cast("date")


def lapse_year(end_date: ColumnOrName) -> Column:
    """Return the calendar year in which an award's unspent funds stop being payable."""
    return year(end_date) + LIQUIDATION_YEARS
