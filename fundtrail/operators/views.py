"""Award browser view settings and the filter conditions and sort keys built from them."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    contains,
    expr,
    lit,
    lower,
)

from fundtrail.functions.display import format_years
from fundtrail.operators.awards import display_columns
from fundtrail.schema import AWARD_ID, CITY, RECIPIENT, STATE

BASIC_STYLE = "basic"
GRID_STYLE = "grid"
ALL_ROWS = -1
DEFAULT_PAGE_SIZE = 25

TEXT_SORT_COLUMNS = (RECIPIENT, CITY, STATE, AWARD_ID, "fiscal_years")
NUMBER_SORT_COLUMNS = ("obligations", "outlays", "unspent", "outlay_rate")

_BASIC_SEARCH_COLUMNS = {
    "_recipient_text": RECIPIENT,
    "_city_text": CITY,
    "_award_text": AWARD_ID,
}

# Grid columns in display order. A quoted phrase can span adjacent cells.
_GRID_TEXT_COLUMNS = (RECIPIENT, CITY, STATE, AWARD_ID)
_GRID_NUMBER_COLUMNS = (
    "obligated",
    "outlayed",
    "unspent",
    "outlay_percent",
    "fiscal_years",
)
_NUMBER_CHARACTERS = "0123456789$,.%- "
_GRID_SEARCH_COLUMNS = {
    "_names_text": _GRID_TEXT_COLUMNS,
    "_row_text": _GRID_TEXT_COLUMNS + _GRID_NUMBER_COLUMNS,
}


def parse_search_terms(query: str) -> list[str]:
    """Split a grid search into its words and double-quoted phrases."""
    return [term.replace('"', "") for term in re.findall(r'"[^"]+"|[^ ]+', query)]


def with_search_columns(awards: DataFrame) -> DataFrame:
    """Add lowercase search columns so they can be computed once and shared across views."""
    cells = {name: coalesce(text, lit("")) for name, text in display_columns().items()}
    grid_texts = {
        name: concat_ws("  ", *map(cells.get, columns))
        for name, columns in _GRID_SEARCH_COLUMNS.items()
    }
    return awards.withColumns(
        {
            name: lower(text)
            for name, text in (_BASIC_SEARCH_COLUMNS | grid_texts).items()
        }
    )


@dataclass(frozen=True)
class View:
    """Search, filter, sort and pagination settings for the award table. Null or empty filters are ignored.

    A 'basic' view matches the whole search text against recipient, city or award ID, and can filter on
    `spend_status` ('unspent' or 'fullyspent'). A 'grid' view requires every word and quoted phrase to appear in the
    displayed columns, including formatted amounts. Searches are literal and case-insensitive.
    """

    view_id: int = 0
    page_style: str = BASIC_STYLE
    search_text: str | None = None
    states: Sequence[str] | None = None
    fiscal_years: Sequence[int] | None = None
    spend_status: str | None = None
    sort_column: str = "unspent"
    sort_descending: bool = True
    page_number: int = 1
    page_size: int = DEFAULT_PAGE_SIZE

    def filter(self, awards: DataFrame) -> DataFrame:
        """Return all awards matching this view, without sorting or pagination."""
        return (
            with_search_columns(awards)
            .filter(self.condition())
            .drop(*_BASIC_SEARCH_COLUMNS, *_GRID_SEARCH_COLUMNS)
        )

    def condition(self) -> Column:
        """Build this view's filter condition. Requires the columns added by `with_search_columns`."""
        conditions = []
        if self.states:
            conditions.append(col(STATE).isin(*self.states))
        if self.fiscal_years:
            conditions.append(
                arrays_overlap(
                    "fiscal_years", lit(list(self.fiscal_years)).cast("array<int>")
                )
            )
        if self.page_style == BASIC_STYLE and self.spend_status in (
            "unspent",
            "fullyspent",
        ):
            conditions.append(
                expr(
                    "unspent > 0" if self.spend_status == "unspent" else "unspent <= 0"
                )
            )
        if self.search_text and self.page_style == BASIC_STYLE:
            matches = (
                _contains(name, self.search_text) for name in _BASIC_SEARCH_COLUMNS
            )
            conditions.append(reduce(operator.or_, matches))
        elif self.search_text:
            conditions.extend(
                _build_grid_conditions(parse_search_terms(self.search_text))
            )
        return reduce(operator.and_, conditions, lit(True))

    @property
    def sorted_by(self) -> str:
        """The sort column, falling back to `unspent` for unknown names."""
        return (
            self.sort_column
            if self.sort_column in TEXT_SORT_COLUMNS + NUMBER_SORT_COLUMNS
            else "unspent"
        )

    @property
    def page(self) -> tuple[int, int]:
        """The page number and size. A grid showing all rows uses a single, effectively unbounded page."""
        if self.page_style == GRID_STYLE and self.page_size == ALL_ROWS:
            return 1, 2**62
        return self.page_number, self.page_size


def build_sort_key(column: str) -> Column:
    """Build the award browser's sort key: numbers rounded to six decimals, or lowercase text with null as '0'."""
    if column in NUMBER_SORT_COLUMNS:
        return col(column).cast("decimal(38,6)")
    text = format_years(column) if column == "fiscal_years" else col(column)
    return lower(coalesce(text, lit("0")))


def _build_grid_conditions(terms: Sequence[str]) -> list[Column]:
    """Build one condition per grid search term.

    Terms ending in a letter cannot match numeric cells, so they are checked first to short-circuit number formatting.
    """
    text_terms = [term for term in terms if term[-1:] not in _NUMBER_CHARACTERS]
    row_terms = [term for term in terms if term not in text_terms]
    return [_contains("_names_text", term) for term in text_terms] + [
        _contains("_row_text", term) for term in row_terms
    ]


def _contains(column: str, term: str) -> Column:
    return contains(column, lower(lit(term)))
