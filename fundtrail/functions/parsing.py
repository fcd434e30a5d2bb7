"""Parse the provider's string fields into typed columns. Invalid values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, regexp_replace, when

from fundtrail.functions import ColumnOrName, as_column
from fundtrail.schema import MONEY_TYPE

# Strings that represent null in an extract.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_US_DATE_PATTERN = r"(\d\d)/(\d\d)/((?!0000)\d{4})"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def is_missing(text: ColumnOrName) -> Column:
    return isnull(text) | as_column(text).isin(*NULL_MARKERS)


def parse_text(text: ColumnOrName) -> Column:
    """Replace null markers with null, leaving other strings unchanged."""
    text = as_column(text)
    return when(~text.isin(*NULL_MARKERS), text)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in YYYY-MM-DD, YYYY-MM-DD HH:MM:SS or MM/DD/YYYY format, ignoring surrounding spaces."""
    text = as_column(text)
    iso_text = when(
        _matches_pattern(text, f"{_ISO_DATE_PATTERN}(?: {_TIME_PATTERN})?"), text
    ).when(
        _matches_pattern(text, _US_DATE_PATTERN),
        regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"),
    )
    return iso_text.try_cast("date")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text).try_cast("date")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal with optional sign and exponent, rounded to cents. '$5' and '1,234.50' become null."""
    text = as_column(text)
    # Treat tiny values as 0: rounding 1e-999999999 as a decimal would first expand all of its zeros.
    scientific_text = when(F.abs(text.try_cast("double")) < 0.001, "0").otherwise(text)
    numeric_text = when(_matches_pattern(text, _DECIMAL_PATTERN), text).when(
        _matches_pattern(text, _DECIMAL_PATTERN + _EXPONENT_PATTERN), scientific_text
    )
    return numeric_text.try_cast(MONEY_TYPE.simpleString())
