"""Display formatting for numbers and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    format_number,
    format_string,
    lit,
    transform,
    when,
)

from fundtrail.functions import ColumnOrName, as_column
from fundtrail.functions.money import rounded_percent


def _minus_sign(value: ColumnOrName) -> Column:
    return when(as_column(value) < 0, "-").otherwise("")


def format_dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars, e.g. '$1,235' or '-$1,235'. Ties round away from zero."""
    return concat(
        _minus_sign(amount), lit("$"), format_number(F.round(F.abs(amount)), 0)
    )


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio as a percentage with one decimal place, e.g. '1250.5%'.

    Returns '0.0%' unless `denominator` is positive. Ties round away from zero.
    """
    abs_percent = rounded_percent(F.abs(numerator), denominator, half_even=False)
    label = concat(_minus_sign(numerator), abs_percent.cast("string"), lit("%"))
    return when(as_column(denominator) > 0, label).otherwise("0.0%")


def format_years(years: ColumnOrName) -> Column:
    """Format an array of years as '2022, 2023'."""
    return array_join(as_column(years).cast("array<string>"), ", ")


def format_fiscal_years(years: ColumnOrName) -> Column:
    """Format an array of years as 'FY2022, FY2023'."""
    return format_years(transform(years, lambda year: format_string("FY%d", year)))
