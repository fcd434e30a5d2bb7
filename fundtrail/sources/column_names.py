"""Resolve name collisions between source columns stored in the same Spark table."""

from collections.abc import Iterable
from itertools import chain, count

from fundtrail.functions.roles import COMMITMENT_COLUMNS
from fundtrail.schema import LEDGER_SCHEMA, SEQUENCE, YEAR

# Names reserved for columns added during loading.
_RESERVED_COLUMNS = frozenset(
    ["", SEQUENCE, YEAR, "request_id", "file_id", "file_name", "record_no", "row_no"]
)

# Names that reports depend on. A source column must match exactly to use one.
_KNOWN_COLUMNS = (
    frozenset([*LEDGER_SCHEMA.names, *COMMITMENT_COLUMNS]) - _RESERVED_COLUMNS
)


def disambiguate_column_names(source_columns: Iterable[str]) -> dict[str, str]:
    """Map source columns to unique names, adding a numeric suffix on collision. Like Spark, this ignores case."""
    used = set(_RESERVED_COLUMNS | _KNOWN_COLUMNS)
    mapping = {}
    for name in source_columns:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        mapping[name] = (
            name
            if name in _KNOWN_COLUMNS
            else next(c for c in candidates if c.lower() not in used)
        )
        used.add(mapping[name].lower())
    return mapping
