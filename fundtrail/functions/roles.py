"""Resolve column roles by name pattern to handle schema drift between the provider's downloads."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get

from fundtrail.functions import ColumnOrName


class Role:
    """Column name patterns in priority order. Resolves to the first column with the highest-priority match.

    A role can be resolved against a Python list of names (`pick`) or an array column of headers (`pick_in`), so its
    patterns must use regex syntax supported by both Python and Java.
    """

    def __init__(self, *patterns: str):
        self.patterns = patterns

    @classmethod
    def named(cls, *names: str) -> "Role":
        """Create a role that matches these exact column names, in priority order."""
        return cls(*(rf"\A{re.escape(name)}(?![\s\S])" for name in names))

    def pick(self, names: Iterable[str]) -> str | None:
        names = list(names)
        matches = (
            name
            for pattern in self.patterns
            for name in names
            if re.search(pattern, name, re.ASCII)
        )
        return next(matches, None)

    def fits(self, name: str) -> bool:
        return self.pick([name]) is not None

    def pick_in(self, names: ColumnOrName) -> Column:
        return coalesce(
            *(
                get(_filter_matching_names(names, pattern), 0)
                for pattern in self.patterns
            )
        )

    def all_in(self, names: ColumnOrName) -> Column:
        """Return all matching names, in column order."""
        return _filter_matching_names(
            names, "|".join(f"(?:{pattern})" for pattern in self.patterns)
        )


def _filter_matching_names(names: ColumnOrName, pattern: str) -> Column:
    return F.filter(names, lambda name: name.rlike(pattern))


def _any_word_pattern(*words: str) -> str:
    return f"(?i:{'|'.join(words)})"


def _all_words_pattern(*words: str) -> str:
    return r"\A" + "".join(f"(?=(?is:.*{word}))" for word in words)


# The provider's column names for obligated amounts, in priority order.
COMMITMENT_COLUMNS = (
    "federal_action_obligation",
    "total_obligated_amount",
    "award_amount",
)

# Keywords that identify each role. They match anywhere in a column name, except with `Role.named`.
PROGRAM = Role(_any_word_pattern("cfda", "program_number"))
OBLIGATION = Role("federal_action_obligation", _any_word_pattern("obligat"))
COMMITMENT = Role.named(*COMMITMENT_COLUMNS)
PROFILED_OBLIGATION = Role.named("federal_action_obligation", "total_obligation")
RANKING_AMOUNT = Role.named(
    "federal_action_obligation", "total_obligation", "award_amount"
)
TOTAL_OUTLAY = Role(_all_words_pattern("outlay", "total"))
OUTLAY = Role(_all_words_pattern("outlay", "total"), _any_word_pattern("outlay"))
AWARD = Role(_all_words_pattern("award", "id"))
RECIPIENT = Role(_all_words_pattern("recipient", "name"))
STATE = Role(_all_words_pattern("state", "code"))
DATE_LIKE = Role(_any_word_pattern("date"))
AMOUNT = Role(_any_word_pattern("amount", "obligation", "outlay", "value"))

# Prefixes of words that end in "date" but do not refer to dates.
_NON_DATE_PREFIXES = ("accommo", "candi", "consoli", "liqui", "man", "up", "vali")

# Casting a column to date nulls out non-date values, so this role requires "date" at the start or end of a word:
# action_date, ActionDate, enddate and datesigned match; consolidated_flag and candidate do not.
DATE = Role(
    r"(?i:(?<![a-z])date)",
    r"Dates?(?![a-z])",
    rf"(?i:{''.join(f'(?<!{prefix})' for prefix in _NON_DATE_PREFIXES)}dates?(?![a-z]))",
)
