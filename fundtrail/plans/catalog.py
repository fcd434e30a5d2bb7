"""Shared utilities for named queries: output type casting, query discovery and SQL rendering."""

import re
from collections.abc import Callable
from functools import wraps
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegerType

Query = Callable[..., DataFrame]

_OUTPUT_TYPE_CASTS = {DecimalType: "double", IntegerType: "bigint"}


def cast_output_types(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and integer columns to bigint, as charting tools expect."""
    casts = {
        field.name: _OUTPUT_TYPE_CASTS.get(type(field.dataType)) for field in df.schema
    }
    return df.selectExpr(
        *(
            f"cast({name} AS {dtype}) AS {name}" if dtype else name
            for name, dtype in casts.items()
        )
    )


def query(build: Query) -> Query:
    """Mark a function as a named query and apply `cast_output_types` to its result."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        return cast_output_types(build(*args, **kwargs))

    wrapper.is_query = True
    return wrapper


def discover_queries() -> dict[str, Query]:
    """Return all named queries in this package, keyed by name."""
    package = import_module(__package__)
    modules = (
        import_module(f"{__package__}.{module_info.name}")
        for module_info in iter_modules(package.__path__)
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if hasattr(value, "is_query")
    }


def list_sql_queries() -> list[str]:
    """List the queries with a statement in `sql/`, skipping underscore-prefixed files, which are SQL fragments."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return sorted(
        file.name.removesuffix(".sql")
        for file in files
        if not file.name.startswith("_")
    )


def render_sql(name: str) -> str:
    """Render the DuckDB SQL in `sql/<name>.sql`, replacing each `{{other}}` with that file's SQL as a subquery."""
    template = (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
