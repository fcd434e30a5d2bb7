"""Data profiling for quick post-load checks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from fundtrail.functions import quoted, roles
from fundtrail.functions.money import percent, total
from fundtrail.functions.parsing import parse_date
from fundtrail.operators.spending import unique_awards
from fundtrail.scaling.bounded import top_n_per_group
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    MONEY_TYPE,
    RECIPIENT,
    STATE,
    YEAR,
)

TOP_LIST_SIZE = 10
RECIPIENT_LABEL_LENGTH = 50


class ProfileColumns(NamedTuple):
    """Source columns used for profiling. A column name is None if the download has no column for that role."""

    award: str | None = AWARD_ID
    recipient: str | None = RECIPIENT
    state: str | None = STATE
    obligation: str | None = AMOUNT
    # Rankings may also use an award's face value, which is not an obligation and is excluded from obligation totals.
    ranking: str | None = AMOUNT
    # Defaults to all DateType columns.
    dates: Sequence[str] | None = None

    @classmethod
    def by_role(cls, header_to_column: Mapping[str, str]) -> "ProfileColumns":
        """Infer the profile columns by role from a mapping of header names to DataFrame column names."""
        single_column_roles = (
            roles.AWARD,
            roles.RECIPIENT,
            roles.STATE,
            roles.PROFILED_OBLIGATION,
            roles.RANKING_AMOUNT,
        )
        date_columns = [
            column
            for header, column in header_to_column.items()
            if roles.DATE_LIKE.fits(header)
        ]
        return cls(
            *(
                header_to_column.get(role.pick(header_to_column))
                for role in single_column_roles
            ),
            date_columns
        )


def profile(
    df: DataFrame,
    by: Sequence[str] = (YEAR,),
    columns: ProfileColumns = ProfileColumns(),
) -> DataFrame:
    """Compute row, column and award counts, net obligations and the range of the first populated date column.

    A metric is null if its source column is absent.
    """
    typed_dates = {
        field.name: col(quoted(field.name))
        for field in df.schema
        if isinstance(field.dataType, DateType)
    }
    date_columns = typed_dates if columns.dates is None else columns.dates
    date_exprs = {
        name: typed_dates.get(name, parse_date(_column(name).cast("string")))
        for name in date_columns
    }
    ranges = [
        when(count(expr) > 0, struct(lit(name), F.min(expr), F.max(expr)))
        for name, expr in date_exprs.items()
    ]
    date_range = _coalesce_as_type(
        ranges, "struct<date_column: string, date_start: date, date_end: date>"
    )
    profiled = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        when(
            lit(bool(columns.obligation)),
            total(_column(columns.obligation, MONEY_TYPE)),
        ).alias("total_obligations"),
        when(lit(bool(columns.award)), count_distinct(_column(columns.award))).alias(
            "unique_awards"
        ),
        date_range.alias("date_range"),
    )
    return profiled.select("*", "date_range.*").drop("date_range")


def _column(name: str | None, type_if_absent: DataType = StringType()) -> Column:
    return col(quoted(name)) if name else lit(None).cast(type_if_absent)


def profile_fiscal_years(ledger: DataFrame) -> DataFrame:
    """Compute row and award counts, net obligations and the action date range per fiscal year."""
    return ledger.groupBy(YEAR).agg(
        count("*").alias("row_count"),
        unique_awards(),
        total(AMOUNT).alias("net_obligations"),
        F.min(ACTION_DATE).alias("first_action_date"),
        F.max(ACTION_DATE).alias("last_action_date"),
    )


def rank_top_recipients_and_states(
    df: DataFrame,
    by: Sequence[str] = (YEAR,),
    size: int = TOP_LIST_SIZE,
    columns: ProfileColumns = ProfileColumns(),
) -> DataFrame:
    """Return the top 'recipient' and 'state' lists by net obligations. Recipient names are truncated after ranking.

    A list is empty if its grouping column or the amount column is absent.
    """
    group_columns = (
        _column(getattr(columns, name)).cast("string").alias(name)
        for name in ("recipient", "state")
    )
    ranking_input = df.filter(lit(bool(columns.ranking))).select(
        *by, _column(columns.ranking, MONEY_TYPE).alias(AMOUNT), *group_columns
    )
    totals = (
        ranking_input.unpivot(
            [*by, AMOUNT], ["recipient", "state"], "list_name", "name"
        )
        .filter(isnotnull("name"))
        .groupBy(*by, "list_name", "name")
        .agg(total(AMOUNT).alias("total"))
    )
    label = when(
        col("list_name") == "recipient", substring("name", 1, RECIPIENT_LABEL_LENGTH)
    )
    top_rows = top_n_per_group(
        totals, [*by, "list_name"], [desc("total"), "name"], size
    )
    return top_rows.select(
        *by,
        "list_name",
        "position",
        label.otherwise(col("name")).alias("label"),
        "total"
    )


def compute_closing_totals(df: DataFrame) -> DataFrame:
    """Compute a download's yearly totals and outlay rates, inferring the amount columns by name.

    `total` comes from the first obligation column with a positive sum in that year, since the provider has renamed
    the column over time. The rate uses the table's first obligation column for all years, and is null unless that
    column's sum is positive.
    """
    sums = {
        name: total(name) for name in roles.COMMITMENT_COLUMNS if name in df.columns
    }
    positive_sums = [
        when(value > 0, struct(value, lit(name))) for name, value in sums.items()
    ]
    first_positive_sum = _coalesce_as_type(
        positive_sums, "struct<total: decimal(38,2), name: string>"
    )

    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    obligation_column = roles.COMMITMENT.pick(numeric_columns)
    outlay_column = roles.TOTAL_OUTLAY.pick(numeric_columns)
    obligated = outlayed = lit(None).cast(MONEY_TYPE)
    if obligation_column and outlay_column:
        has_rate = sums[obligation_column] > 0
        obligated = when(has_rate, sums[obligation_column])
        outlayed = when(has_rate, total(quoted(outlay_column)))
    return df.groupBy(YEAR).agg(
        count("*").alias("row_count"),
        first_positive_sum["total"].alias("total"),
        first_positive_sum["name"].alias("total_column"),
        obligated.alias("obligated"),
        outlayed.alias("outlayed"),
        percent(outlayed, obligated, otherwise=None).alias("outlay_rate"),
    )


def _coalesce_as_type(candidates: Sequence[Column], data_type: str) -> Column:
    return coalesce(
        *(candidate.cast(data_type) for candidate in [*candidates, lit(None)])
    )
