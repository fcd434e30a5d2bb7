"""Queries that build, search, filter, sort and paginate the award table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtrail.functions.display import format_years
from fundtrail.jobs.exports import export_listing
from fundtrail.operators import awards, pages, transactions
from fundtrail.operators.views import BASIC_STYLE, GRID_STYLE, View
from fundtrail.plans.catalog import query
from fundtrail.schema import AWARD_ID, CITY, RECIPIENT, STATE
from fundtrail.sources.report_files import read_section, write_section
from fundtrail.sources.tables import read_ledger, read_table
from fundtrail.workspace import new_scratch_path

_DESCRIPTION_COLUMNS = (RECIPIENT, CITY, STATE)
_IDENTITY_COLUMNS = (AWARD_ID, *_DESCRIPTION_COLUMNS)
_BALANCE_COLUMNS = ("obligations", "outlays", "unspent")
_EXPLORER_COLUMNS = (
    *_IDENTITY_COLUMNS,
    *_BALANCE_COLUMNS,
    "outlay_rate",
    "fiscal_years",
)
_GRID_COLUMNS = (
    *_IDENTITY_COLUMNS,
    "obligated",
    "outlayed",
    "unspent",
    "outlay_percent",
    "fiscal_years",
)


def _awards(spark: SparkSession, folder: str) -> DataFrame:
    return awards.rollup(read_ledger(spark, folder), _DESCRIPTION_COLUMNS)


def _load_awards_via_report(spark: SparkSession, folder: str) -> DataFrame:
    report_folder = new_scratch_path(spark, "report")
    write_section(
        transactions.build_transaction_details(read_ledger(spark, folder)),
        report_folder,
        "transactions",
    )
    return awards.rollup(
        read_section(spark, report_folder, "transactions"), _DESCRIPTION_COLUMNS
    ).select(*_EXPLORER_COLUMNS)


def _load_views(spark: SparkSession, folder: str, *styles: str) -> Iterator[View]:
    return pages.iter_saved_views(
        read_table(spark, folder, "explorer_views").filter(
            col("page_style").isin(*styles)
        )
    )


def _with_years_as_text(df: DataFrame) -> DataFrame:
    return df.withColumn("fiscal_years", format_years("fiscal_years"))


@query
def award_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per award with its recipient, fiscal years, obligations, outlays and unspent balance."""
    return _with_years_as_text(awards.rollup(read_ledger(spark, folder)))


@query
def awards_per_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the awards with any activity in each fiscal year."""
    return awards.count_by_fiscal_year(read_ledger(spark, folder))


@query
def explorer_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted facet values for the award explorer's state and year filters."""
    return awards.get_facets(awards.rollup(read_ledger(spark, folder), [STATE]))


@query
def search_awards(spark: SparkSession, folder: str, term: str = "Dairy") -> DataFrame:
    """Return awards whose recipient, city or ID contains the search term."""
    return (
        View(search_text=term)
        .filter(_awards(spark, folder))
        .select(*_IDENTITY_COLUMNS, *_BALANCE_COLUMNS)
    )


@query
def filter_awards(
    spark: SparkSession,
    folder: str,
    states: Sequence[str] = ("IA", "MN", "NE"),
    years: Sequence[int] = (2023, 2024),
) -> DataFrame:
    """Return awards with an unspent balance in the given states and fiscal years."""
    filtered_df = View(
        states=states, fiscal_years=years, spend_status="unspent"
    ).filter(_awards(spark, folder))
    return _with_years_as_text(
        filtered_df.select(*_IDENTITY_COLUMNS, "fiscal_years", *_BALANCE_COLUMNS)
    )


@query
def search_all_columns(
    spark: SparkSession, folder: str, text: str = '"Farms LLC" 2023 $2'
) -> DataFrame:
    """Return awards where every search word and quoted phrase appears somewhere in the displayed columns."""
    return awards.listing(
        View(page_style=GRID_STYLE, search_text=text).filter(_awards(spark, folder)),
        _GRID_COLUMNS,
    )


@query
def award_listing_export(
    spark: SparkSession, folder: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Export the award table as CSV with display formatting and return the exported rows."""
    return export_listing(
        _awards(spark, folder), new_scratch_path(spark, "listing"), columns
    )


@query
def paginate_all_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each award a page and position, ordered by unspent balance descending."""
    return pages.paginate(
        awards.rollup(read_ledger(spark, folder), [RECIPIENT]).select(
            AWARD_ID, RECIPIENT, "unspent"
        )
    )


@query
def award_explorer_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page for each saved basic view, built from the JSON report's transactions."""
    return _with_years_as_text(
        pages.pages(
            _load_awards_via_report(spark, folder),
            _load_views(spark, folder, BASIC_STYLE),
        )
    )


@query
def award_grid_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the formatted page for each saved grid view, built from the JSON report's transactions."""
    pages_df = pages.pages(
        _load_awards_via_report(spark, folder), _load_views(spark, folder, GRID_STYLE)
    )
    return awards.listing(pages_df, _GRID_COLUMNS, keep=("view_id", "position"))


@query
def explorer_page_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match count, page count and displayed row range for each saved view."""
    return pages.get_page_info(
        _awards(spark, folder), _load_views(spark, folder, BASIC_STYLE, GRID_STYLE)
    )
