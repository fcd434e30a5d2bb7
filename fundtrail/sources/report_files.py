"""Read and write the dashboard report: one JSON Lines folder per section, each with an explicit schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when
from pyspark.sql.types import DoubleType, StructType

from fundtrail.schema import AMOUNT, OUTLAY
from fundtrail.sources.folders import list_entries
from fundtrail.sources.store import DataNotLoadedError


class Section(NamedTuple):
    """A report section. `order` sorts a small section into a single file; without it, partitioning is preserved."""

    schema: str
    order: tuple[str, ...] = ()


_SUM_TYPE = "decimal(38,2)"
_MONEY_FLOWS_DDL = (
    f"obligations {_SUM_TYPE}, deobligations {_SUM_TYPE}, net_obligations {_SUM_TYPE}"
)

SECTIONS = {
    "summary": Section(
        f"""total_transactions bigint, unique_awards bigint, fiscal_years string, date_start date, date_end date,
        total_obligated {_SUM_TYPE}, total_deobligated {_SUM_TYPE}, net_obligations {_SUM_TYPE}, total_outlays {_SUM_TYPE},
        outlay_rate double"""
    ),
    "monthly_data": Section(
        f"month string, {_MONEY_FLOWS_DDL}, transaction_count bigint, outlays {_SUM_TYPE}",
        ("month",),
    ),
    "state_data": Section(
        f"recipient_state_code string, {_MONEY_FLOWS_DDL}, unique_awards bigint, outlays {_SUM_TYPE}",
        ("recipient_state_code",),
    ),
    "top_recipients": Section(
        f"position int, recipient_name string, {_MONEY_FLOWS_DDL}, state string, unique_awards bigint, outlays {_SUM_TYPE}",
        ("position",),
    ),
    "year_comparison": Section(
        f"fiscal_year int, unique_awards bigint, total_obligations {_SUM_TYPE}, total_outlays {_SUM_TYPE}, outlay_rate double",
        ("fiscal_year",),
    ),
    "cyclical_data": Section(
        f"""fiscal_year int, fiscal_month_num int, fiscal_month_name string, monthly_obligations {_SUM_TYPE},
        monthly_outlays {_SUM_TYPE}, cumulative_obligations {_SUM_TYPE}, cumulative_outlays {_SUM_TYPE}, outlay_rate double""",
        ("fiscal_year", "fiscal_month_num"),
    ),
    "outlay_by_obligation_year": Section(
        f"""initial_obligation_fy int, years_elapsed int,
        total_awards bigint, total_obligations {_SUM_TYPE}, total_outlays {_SUM_TYPE}, overall_outlay_rate double,
        expired_awards bigint, expired_obligations {_SUM_TYPE}, expired_outlays {_SUM_TYPE}, expired_outlay_rate double,
        active_awards bigint, active_obligations {_SUM_TYPE}, active_outlays {_SUM_TYPE}, active_outlay_rate double,
        percent_outlayed double, percent_expired_unspent double, percent_active_unspent double""",
        ("initial_obligation_fy",),
    ),
    "money_expiration": Section(
        f"""obligation_fy int, expiration_year int, unspent_amount {_SUM_TYPE}, total_obligations {_SUM_TYPE},
        total_outlays {_SUM_TYPE}, awards_count bigint, percent_unspent double""",
        ("obligation_fy", "expiration_year"),
    ),
    "deobligation_analysis": Section(
        f"""fiscal_year int, total_deobligation_amount {_SUM_TYPE}, total_obligation_amount {_SUM_TYPE},
        deobligation_rate double, deobligation_count bigint, awards_with_deobligations bigint, total_awards bigint,
        percent_awards_deobligated double""",
        ("fiscal_year",),
    ),
    "outlay_progression": Section(
        f"fiscal_month_num int, month string, avg_outlay_rate double, total_obligations {_SUM_TYPE}",
        ("fiscal_month_num",),
    ),
    "transactions": Section(
        f"""txn_seq bigint, position bigint, award_id_fain string, recipient_name string, recipient_state_code string,
        recipient_city_name string, action_date date, {AMOUNT} decimal(18,2), award_description string,
        awarding_sub_agency_name string, fiscal_year int, {OUTLAY} decimal(18,2), transaction_type string"""
    ),
    "metadata": Section(
        """generated_at string, as_of string, source string, fiscal_years array<int>, fiscal_years_string string,
        obligation_column string, outlay_column string"""
    ),
}


def get_section_schema(name: str) -> StructType:
    return StructType.fromDDL(SECTIONS[name].schema)


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them. Spark orders NaN above infinity."""
    return when(F.abs(column) < float("inf"), col(column))


def write_section(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> None:
    """Write one section as strict JSON with explicit nulls, overwriting any previous output."""
    schema = get_section_schema(name)
    sort_columns = SECTIONS[name].order
    rate_columns = {
        field.name: finite_or_null(field.name)
        for field in schema
        if field.dataType == DoubleType()
    }
    df = df.to(schema).withColumns(rate_columns)
    if sort_columns:
        df = df.coalesce(1).sortWithinPartitions(*sort_columns)
    df.write.json(
        f"{folder}/{name}",
        mode="overwrite",
        compression=compression,
        ignoreNullFields=False,
    )


def read_section(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SECTIONS[name].schema).json(
        f"{folder}/{name}", mode="FAILFAST"
    )


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise `DataNotLoadedError` if the report is missing, still being written, or left incomplete by a failed run."""
    if (
        not list_entries(spark, f"{folder}/metadata")
        or read_section(spark, folder, "metadata").isEmpty()
    ):
        raise DataNotLoadedError(
            f"There is no complete report in {folder}; write it again"
        )


def write_overview(spark: SparkSession, folder: str) -> None:
    """Combine all sections except transactions into one JSON document under `<folder>/overview`, for a web page."""
    require_complete(spark, folder)

    def build_section_column(name: str) -> Column:
        sort_columns = SECTIONS[name].order
        records_df = read_section(spark, folder, name).select(
            *sort_columns, struct("*").alias("record")
        )
        if sort_columns:
            records_df = records_df.agg(
                sort_array(collect_list(struct(*sort_columns, "record")))["record"]
            )
        return records_df.scalar().alias(name)

    overview_df = spark.range(1, numPartitions=1).select(
        *(build_section_column(name) for name in SECTIONS if name != "transactions")
    )
    overview_df.write.json(
        f"{folder}/overview", mode="overwrite", ignoreNullFields=False
    )
