"""Load the available yearly Parquet files into one typed ledger."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    count,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    struct,
)

from fundtrail.functions.money import total
from fundtrail.scaling.bounded import broadcast_if_small, collect_bounded
from fundtrail.scaling.slices import SortOrder, number_rows
from fundtrail.schema import AWARDS
from fundtrail.sources import year_files
from fundtrail.sources.store import DataNotLoadedError, open_year_store
from fundtrail.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def load_ledger(
    files: DataFrame,
    kind: str = AWARDS,
    columns: Sequence[str] = (),
    inventory_path: str | None = None,
) -> DataFrame:
    """Read all files of one kind, selecting `columns` or, by default, the union of their columns.

    Per-file row counts (null for unreadable files) are written as JSON to `inventory_path`, which must not exist
    yet, and the years found are logged. Raises `DataNotLoadedError` if no file name matches the expected pattern.
    """
    spark = files.sparkSession
    splits = year_files.split_by_row_group(year_files.filter_by_kind(files, kind))
    path = inventory_path or new_scratch_path(spark, "inventory")
    inventory = year_files.inventory(splits)
    inventory.write.json(path, ignoreNullFields=False)
    inventory = spark.read.json(path, inventory.schema)
    year_stats = _log_years(inventory, path)
    if not year_stats:
        raise DataNotLoadedError(f"No file is named like ..._fy<year>_{kind}.parquet")
    if n_unreadable := sum(stats.unreadable for stats in year_stats):
        unreadable_files = inventory.filter(isnull("row_count")).select("file_name")
        splits = splits.join(
            broadcast_if_small(unreadable_files, n_unreadable), "file_name", "left_anti"
        )
    return year_files.read_rows(
        splits,
        columns or _get_ordered_columns(inventory.filter(isnotnull("row_count"))),
    )


def import_years(files: DataFrame, store_folder: str, kind: str = AWARDS) -> None:
    """Overwrite the year partitions found in `files`, preserving row order by file name, then row number."""
    df = load_ledger(files, kind).withColumnRenamed("row_no", "record_no")
    file_names = year_files.filter_by_kind(files, kind).select("file_name")
    file_ids = number_rows(file_names, SortOrder(("file_name",))).withColumnRenamed(
        "position", "file_id"
    )
    open_year_store(files.sparkSession, store_folder, kind).replace(
        df.join(broadcast_if_small(file_ids), "file_name")
    )


def _log_years(inventory: DataFrame, path: str) -> list[Row]:
    """Log and return file and row counts for each fiscal year found in the file names."""
    counts = (
        count("row_count"),
        total("row_count"),
        count_if(isnull("row_count")).alias("unreadable"),
    )
    year_stats = inventory.groupBy("named_year").agg(
        *counts, count_if(array_size("untypable") > 0)
    )
    year_stats = sorted(collect_bounded(year_stats, "fiscal years"))
    for year, n_readable, n_rows, n_unreadable, n_uncastable in year_stats:
        logger.info(
            "FY%d: %d rows in %d files, listed in %s", year, n_rows, n_readable, path
        )
        if n_unreadable:
            logger.warning(
                "FY%d: skipped %d unreadable files, listed in %s",
                year,
                n_unreadable,
                path,
            )
        if n_uncastable:
            message = "FY%d: %d files have nested values in a date or amount column, which become null; see %s"
            logger.warning(message, year, n_uncastable, path)
    return year_stats


def _get_ordered_columns(inventory: DataFrame) -> list[str]:
    file_columns = inventory.select(
        "file_name", posexplode("columns").alias("place", "name")
    )
    first_seen = file_columns.groupBy("name").agg(
        F.min(struct("file_name", "place")).alias("first_seen")
    )
    return [
        name
        for _, name in sorted(
            collect_bounded(first_seen.select("first_seen", "name"), "column names")
        )
    ]
