"""Convert raw string records to a typed ledger and profile the values lost in conversion."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    negative,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from fundtrail.functions import quoted, roles
from fundtrail.functions.fiscal import fiscal_year_of
from fundtrail.functions.money import total
from fundtrail.functions.ordering import first_non_null
from fundtrail.functions.parsing import is_missing, parse_amount, parse_date, parse_text
from fundtrail.scaling.bounded import top_n_per_group
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    LEDGER_SCHEMA,
    OUTLAY,
    PROGRAM,
    SEQUENCE,
    YEAR,
)

logger = logging.getLogger(__name__)

# Placeholder used to count rows that have no program code.
MISSING_PROGRAM_CODE = "nan"
TOP_PROGRAM_CODES = 20


def _get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _infer_date_and_amount_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    string_columns = _get_string_columns(df)
    date_columns = [name for name in string_columns if roles.DATE.fits(name)]
    return date_columns, [
        name
        for name in string_columns
        if roles.AMOUNT.fits(name) and name not in date_columns
    ]


def in_programs(df: DataFrame, programs: Sequence[str]) -> Column:
    """Build an exact-match filter on program code. All rows pass if `programs` is empty or the column is absent."""
    program_column = roles.PROGRAM.pick(df.columns)
    return (
        col(quoted(program_column)).isin(*programs)
        if program_column and programs
        else lit(True)
    )


def parse_dates_and_amounts(
    df: DataFrame,
    dates: Sequence[str] | None = None,
    amounts: Sequence[str] | None = None,
) -> DataFrame:
    """Parse date and amount columns, inferred by name unless given. Invalid values become null; no rows are dropped."""
    inferred_dates, inferred_amounts = _infer_date_and_amount_columns(df)
    parsers = dict.fromkeys(
        inferred_amounts if amounts is None else amounts, parse_amount
    )
    parsers |= dict.fromkeys(inferred_dates if dates is None else dates, parse_date)
    return df.withColumns(
        {name: parse(quoted(name)) for name, parse in parsers.items()}
    )


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace missing-value placeholders in string columns with nulls."""
    return df.withColumns(
        {name: parse_text(quoted(name)) for name in _get_string_columns(df)}
    )


def clean(df: DataFrame, programs: Sequence[str]) -> DataFrame:
    """Filter records to `programs` and parse their values, logging row counts before and after the filter."""
    program_filter = in_programs(df, programs)
    input_count, filtered_count = df.agg(count("*"), count_if(program_filter)).first()
    logger.info(
        "%d records before the program filter, %d after", input_count, filtered_count
    )
    return normalize_nulls(parse_dates_and_amounts(df.filter(program_filter)))


def with_fiscal_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Add the fiscal year column, using the requested `year` if given or deriving it from the action date."""
    return df.withColumn(
        YEAR, fiscal_year_of(ACTION_DATE) if year is None else lit(year)
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any `schema` columns missing from `df` as typed nulls."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            f.name: lit(None).cast(f.dataType)
            for f in schema
            if f.name not in existing_columns
        }
    )


@dataclass(frozen=True)
class ConformResult:
    """A download conformed to the ledger schema. `sources` maps ledger columns to their source columns."""

    ledger: DataFrame
    sources: dict[str, str]


def conform(df: DataFrame, overrides: Mapping[str, str] | None = None) -> ConformResult:
    """Conform typed rows from either download kind to the ledger schema, inferring the amount columns by name.

    `overrides` maps ledger columns to explicit source columns. Missing columns are filled with nulls, except for the
    fiscal year, which is derived from the action date, and the sequence column, which is omitted.
    """
    non_date_columns = [name for name in df.columns if not roles.DATE.fits(name)]
    sources = {
        AMOUNT: roles.OBLIGATION.pick(non_date_columns),
        OUTLAY: roles.OUTLAY.pick(non_date_columns),
    }
    sources |= {
        name: name for name in LEDGER_SCHEMA.names if name in df.columns
    } | dict(overrides or {})
    sources = {name: source for name, source in sources.items() if source}

    mapped_columns = (
        col(quoted(source)).try_cast(LEDGER_SCHEMA[name].dataType).alias(name)
        for name, source in sources.items()
    )
    ledger = add_missing_columns(df.select(*mapped_columns), LEDGER_SCHEMA).select(
        *LEDGER_SCHEMA.names
    )
    ledger = ledger if YEAR in sources else with_fiscal_year(ledger)
    return ConformResult(
        ledger if SEQUENCE in sources else ledger.drop(SEQUENCE), sources
    )


def profile_conversion_loss(df: DataFrame) -> DataFrame:
    """Per fiscal year and date or amount column: how many values are missing, valid, or lost by typing."""
    date_columns, amount_columns = _infer_date_and_amount_columns(df)
    text = col("text")
    is_valid = when(
        col("column_name").isin(*date_columns), parse_date(text).isNotNull()
    ).otherwise(parse_amount(text).isNotNull())
    outcome = col("outcome")
    outcome_counts = (
        df.unpivot(
            YEAR,
            [quoted(name) for name in date_columns + amount_columns],
            "column_name",
            "text",
        )
        .withColumn(
            "outcome",
            when(is_missing(text), "missing")
            .when(is_valid, "valid")
            .otherwise("invalid"),
        )
        .groupBy(
            YEAR,
            "column_name",
            outcome,
            when(outcome == "invalid", text).alias("invalid_text"),
        )
        .agg(count("*").alias("tally"))
    )
    return outcome_counts.groupBy(YEAR, "column_name").agg(
        *(
            total("tally", where=outcome == name).alias(f"{name}_count")
            for name in ("missing", "valid", "invalid")
        ),
        first_non_null("invalid_text", struct(negative("tally"), "invalid_text")).alias(
            "commonest_invalid"
        ),
    )


def get_top_programs(
    df: DataFrame, substring: str = "", top_n: int = TOP_PROGRAM_CODES
) -> DataFrame:
    """Return each year's most frequent program codes, then filter by `substring`. Helps debug empty filter results."""
    program_column = roles.PROGRAM.pick(df.columns)
    if program_column is None:
        raise ValueError(f"No program column among {df.columns}")
    program_code = coalesce(
        parse_text(quoted(program_column)), lit(MISSING_PROGRAM_CODE)
    ).alias(PROGRAM)
    counts = df.groupBy(YEAR, program_code).agg(count("*").alias("record_count"))
    return get_top_codes(counts, [YEAR], PROGRAM, top_n).filter(
        col(PROGRAM).contains(substring)
    )


def get_top_codes(
    counts: DataFrame,
    group_columns: Sequence[str],
    code_column: str,
    top_n: int = TOP_PROGRAM_CODES,
) -> DataFrame:
    """Return each group's top codes by `record_count` with their `code_rank`, breaking ties by ascending code."""
    return top_n_per_group(
        counts,
        group_columns,
        [desc("record_count"), code_column],
        top_n,
        rank="code_rank",
    )
