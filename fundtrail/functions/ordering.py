"""Composite sort keys, and aggregates that select values by them.

Values such as the last non-null end date use an aggregate instead of a window, so a skewed award with a third of all
rows is partially aggregated before the shuffle. Sort keys are packed into decimals wide enough for any year and
sequence number; unlike a struct, a decimal lets Spark use hash aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, max_by, min_by, struct, when

from fundtrail.functions import ColumnOrName, as_column
from fundtrail.schema import ACTION_DATE, SEQUENCE, YEAR

_FILE_ORDER = f"{YEAR} * {10**20}BD + {SEQUENCE}"
_NULL_DATE_SORT_KEY = 90_000_000


def file_order() -> Column:
    """Return a sort key on fiscal year, then load position. This is not chronological order."""
    return expr(_FILE_ORDER)


def newest_first() -> Column:
    """Return a sort key on action date descending, nulls last, with ties broken by file order."""
    return expr(
        f"coalesce(-unix_date({ACTION_DATE}), {_NULL_DATE_SORT_KEY}) * {10**30}BD + {_FILE_ORDER}"
    )


def oldest_first() -> Column:
    """Return a sort key on action date ascending, nulls last, with ties broken by file order."""
    return expr(
        f"coalesce(unix_date({ACTION_DATE}), {_NULL_DATE_SORT_KEY}) * {10**30}BD + {_FILE_ORDER}"
    )


def first_non_null(value: ColumnOrName, sort_key: Column) -> Column:
    """Return the group's first non-null `value`, ordered by `sort_key`."""
    return min_by(value, when(isnotnull(value), sort_key))


def last_non_null(value: ColumnOrName, sort_key: Column) -> Column:
    """Return the group's last non-null `value`, ordered by `sort_key`."""
    return max_by(value, when(isnotnull(value), sort_key))


def max_in_latest_year(value: ColumnOrName) -> Column:
    """Return the maximum `value` in the latest fiscal year that has a non-null value.

    Used as the last known value for unordered rows.
    """
    return last_non_null(value, struct(YEAR, as_column(value)))
