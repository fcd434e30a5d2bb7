"""Aggregates and percentages for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, try_divide, when

from fundtrail.functions import ColumnOrName, as_column
from fundtrail.schema import AMOUNT


def is_obligation() -> Column:
    """Return whether the transaction obligates funds (positive amount)."""
    return col(AMOUNT) > 0


def is_deobligation() -> Column:
    """Return whether the transaction cancels previously obligated funds (negative amount)."""
    return col(AMOUNT) < 0


def is_not_zero() -> Column:
    """Return whether the amount is nonzero or null. Nulls are included because the actual amount may be nonzero."""
    return ~col(AMOUNT).eqNullSafe(0)


def transaction_type() -> Column:
    """Classify a transaction as 'Obligation', 'Deobligation' or 'Zero'. Null amounts map to 'Zero'."""
    return (
        when(is_obligation(), "Obligation")
        .when(is_deobligation(), "Deobligation")
        .otherwise("Zero")
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null if there are none."""
    return coalesce_zero(
        F.sum(value if where is None else when(where, as_column(value)))
    )


def committed() -> Column:
    """Sum the obligations (positive amounts)."""
    return total(AMOUNT, where=is_obligation())


def cancelled() -> Column:
    """Sum the deobligations (negative amounts), preserving the sign."""
    return total(AMOUNT, where=is_deobligation())


def obligation_aggregates() -> list[Column]:
    """The aggregates `obligations`, `deobligations` and their sum `net_obligations`."""
    obligations = committed()
    deobligations = cancelled()
    net = obligations + deobligations
    return [
        obligations.alias("obligations"),
        deobligations.alias("deobligations"),
        net.alias("net_obligations"),
    ]


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, otherwise: float | None = 0.0
) -> Column:
    """Return an unrounded, uncapped percentage as a double if `denominator` is positive, else `otherwise`."""
    numerator = as_column(numerator).cast("double")
    denominator = as_column(denominator).cast("double")
    return when(denominator > 0, numerator / denominator * 100).otherwise(otherwise)


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, *, half_even: bool
) -> Column:
    """Return the ratio of two decimals as a percentage with one decimal place, or null if `denominator` is 0.

    Ties round to even if `half_even` is set, otherwise away from zero. Rounding uses the division remainder because
    a limited-precision quotient cannot distinguish an exact tie from a near tie.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    dividend = F.abs(numerator) * 1000
    divisor = F.abs(denominator)
    tenths = floor(try_divide(dividend, divisor))
    remainder = dividend - tenths * divisor
    if half_even:
        rounds_up = (remainder * 2 > divisor) | (
            (remainder * 2 == divisor) & (tenths % 2 == 1)
        )
    else:
        rounds_up = remainder * 2 >= divisor
    signed_tenth = when((numerator < 0) != (denominator < 0), expr("-0.1BD")).otherwise(
        expr("0.1BD")
    )
    return ((tenths + rounds_up.cast("int")) * signed_tenth).cast("decimal(38,1)")
