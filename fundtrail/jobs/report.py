"""Write the dashboard report: eleven result sections and their metadata."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from fundtrail.functions.display import format_fiscal_years
from fundtrail.functions.money import total
from fundtrail.operators import (
    cohorts,
    deobligations,
    seasonality,
    spending,
    subtotals,
    transactions,
)
from fundtrail.operators.cleaning import ConformResult, conform
from fundtrail.operators.status import (
    OutlayRule,
    aggregate_award_outlay,
    aggregate_by_award,
)
from fundtrail.scaling.parallel import run_concurrently
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    COHORT,
    END_DATE,
    OUTLAY,
    RECIPIENT,
    SEQUENCE,
    STATE,
    YEAR,
)
from fundtrail.sources.extract_store import with_load_order
from fundtrail.sources.report_files import (
    read_section,
    require_complete,
    get_section_schema,
    write_section,
)
from fundtrail.sources.store import DataNotLoadedError, create_empty_df
from fundtrail.workspace import materialize

logger = logging.getLogger(__name__)

DEFAULT_SOURCE = "Grant spending ledger"

# A section is written empty if the input is missing any of its required columns.
REQUIRED_COLUMNS = {
    "transactions": {AMOUNT},
    "outlay_by_obligation_year": {AMOUNT, OUTLAY, AWARD_ID},
    "money_expiration": {AMOUNT, OUTLAY, END_DATE},
    "top_recipients": {AMOUNT, RECIPIENT},
    "summary": set(),
    "monthly_data": {AMOUNT, ACTION_DATE},
    "state_data": {AMOUNT, STATE},
    "year_comparison": set(),
    "cyclical_data": {AMOUNT, ACTION_DATE},
    "outlay_progression": {AMOUNT, ACTION_DATE},
    "deobligation_analysis": {AMOUNT},
}

# The column or SQL expression that `control_totals` sums for each section.
CONTROL_TOTAL_COLUMNS = {
    "summary": "net_obligations",
    "monthly_data": "obligations",
    "state_data": "outlays",
    "top_recipients": "net_obligations",
    "year_comparison": "unique_awards",
    "cyclical_data": "cumulative_obligations",
    "outlay_by_obligation_year": "expired_outlays",
    "money_expiration": "unspent_amount",
    "deobligation_analysis": "total_deobligation_amount",
    "outlay_progression": "avg_outlay_rate",
    "transactions": AMOUNT,
    "metadata": "size(fiscal_years)",
}


def build_report(
    spark: SparkSession,
    store_path: str,
    report_folder: str,
    as_of: datetime,
    *,
    years: Sequence[int] = (),
    source: str = DEFAULT_SOURCE,
    compression: str | None = None,
) -> None:
    """Write the report from the Parquet table at `store_path`, such as `<store>/transactions` or `<store>/awards`.

    If the selected years have no rows, raise `DataNotLoadedError` and leave the previous report intact.
    """
    df = read_stored_years(spark, store_path, years)
    write_report(df, report_folder, as_of, source=source, compression=compression)


def read_stored_years(
    spark: SparkSession, store_path: str, years: Sequence[int] = ()
) -> DataFrame:
    """Read the given fiscal years (all by default) with schema merging, adding the load order when available."""
    try:
        df = spark.read.parquet(store_path, mergeSchema=True)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise DataNotLoadedError(
                f"No fiscal year is stored in {store_path}; load some extracts first"
            ) from error
        raise
    df = df.filter(col(YEAR).isin(*years)) if years else df
    if df.isEmpty():
        years_suffix = f" out of {sorted(years)}" if years else ""
        raise DataNotLoadedError(
            f"No fiscal year{years_suffix} has any row in {store_path}"
        )
    return with_load_order(df) if "record_no" in df.columns else df


def write_report(
    df: DataFrame,
    folder: str,
    as_of: datetime,
    *,
    source: str = DEFAULT_SOURCE,
    compression: str | None = None,
) -> None:
    """Write every section from typed transaction or award rows, overwriting the previous report.

    Sections run concurrently because the final stage of each is too small to saturate a cluster. The metadata is
    cleared first and written only after all sections succeed, so missing metadata marks an incomplete report.
    `compression`, such as 'gzip', applies to the transactions, the only large section.
    """
    spark = df.sparkSession
    conformed = conform(df)
    logger.info(
        "Obligations: %s; outlays: %s",
        conformed.sources.get(AMOUNT),
        conformed.sources.get(OUTLAY),
    )
    ledger = conformed.ledger
    aggregates = _SharedAggregates(
        days=subtotals.aggregate_daily_ledger(ledger).persist(),
        totals=subtotals.aggregate_by_each_key(ledger, YEAR, STATE).persist(),
        awards=aggregate_by_award(
            ledger, aggregate_award_outlay(ledger, OutlayRule.MAX).alias("max_outlays")
        ).persist(),
    )
    try:
        write_section(
            create_empty_df(spark, get_section_schema("metadata")), folder, "metadata"
        )
        builders = _get_section_builders(ledger, aggregates, as_of)

        def build_and_write_section(name: str) -> None:
            if missing_columns := sorted(
                REQUIRED_COLUMNS[name] - conformed.sources.keys()
            ):
                logger.info(
                    "Section %s stays empty for want of %s",
                    name,
                    ", ".join(missing_columns),
                )
            section_df = (
                create_empty_df(spark, get_section_schema(name))
                if missing_columns
                else builders[name]()
            )
            write_section(
                section_df,
                folder,
                name,
                compression if name == "transactions" else None,
            )

        run_concurrently(
            spark, [partial(build_and_write_section, name) for name in REQUIRED_COLUMNS]
        )
        write_section(
            _build_metadata(conformed, aggregates.days, as_of, source),
            folder,
            "metadata",
        )
    finally:
        for aggregate in aggregates:
            aggregate.unpersist()


class _SharedAggregates(NamedTuple):
    """Aggregates reused by nine of the sections and the metadata. Each takes one scan of the ledger."""

    days: DataFrame
    totals: DataFrame
    awards: DataFrame


def _get_section_builders(
    ledger: DataFrame, aggregates: _SharedAggregates, as_of: datetime
) -> dict[str, Callable[[], DataFrame]]:
    # If there is no sequence column, assign an arbitrary order and materialize it so it stays stable.
    has_sequence = SEQUENCE in ledger.columns
    sequenced_df = (
        ledger
        if has_sequence
        else materialize(ledger.withColumn(SEQUENCE, monotonically_increasing_id()))
    )
    daily_df, totals_df, awards_df = aggregates
    funded_df = awards_df.filter(isnotnull(COHORT))
    return {
        "summary": lambda: spending.summary(
            daily_df, awards_df.agg(count("*")).scalar()
        ),
        "monthly_data": lambda: spending.aggregate_by_month(daily_df),
        "state_data": lambda: spending.by_state(totals_df),
        "top_recipients": lambda: spending.top_recipients(sequenced_df),
        "year_comparison": lambda: spending.year_comparison(totals_df),
        "cyclical_data": lambda: seasonality.compute_year_to_date(daily_df),
        "outlay_by_obligation_year": lambda: cohorts.cohort_outlays(funded_df, as_of),
        "money_expiration": lambda: cohorts.money_expiration(
            funded_df.withColumn("outlays", col("max_outlays"))
        ),
        "deobligation_analysis": lambda: deobligations.by_year(totals_df),
        "outlay_progression": lambda: seasonality.outlay_progression(
            seasonality.compute_year_to_date(daily_df)
        ),
        "transactions": lambda: transactions.build_transaction_details(
            sequenced_df,
            daily_df.agg(subtotals.count_transactions(daily_df)).first()[0],
        ),
    }


def _build_metadata(
    conformed: ConformResult, daily_df: DataFrame, as_of: datetime, source: str
) -> DataFrame:
    metadata = {
        "generated_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "as_of": as_of.isoformat(),
        "source": source,
        "obligation_column": conformed.sources.get(AMOUNT),
        "outlay_column": conformed.sources.get(OUTLAY),
    }
    years_df = spending.fiscal_years(daily_df).withColumn(
        "fiscal_years_string", format_fiscal_years("fiscal_years")
    )
    return years_df.withColumns(
        {name: lit(value).cast("string") for name, value in metadata.items()}
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read a written report and return the record count and control total of each section."""
    require_complete(spark, folder)
    section_dfs = [
        read_section(spark, folder, name).selectExpr(
            f"'{name}'", "1", f"cast({expr} AS decimal(38,12))"
        )
        for name, expr in CONTROL_TOTAL_COLUMNS.items()
    ]
    all_sections_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(CONTROL_TOTAL_COLUMNS))).alias("section"),
        lit(0).alias("records"),
        lit(None).alias("value"),
    )
    return (
        reduce(DataFrame.union, section_dfs, all_sections_df)
        .groupBy("section")
        .agg(
            F.sum("records").alias("record_count"),
            total("value").alias("control_total"),
        )
    )
