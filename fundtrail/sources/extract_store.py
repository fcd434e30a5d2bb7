"""Storage for loaded extracts.

<folder>/<kind>/fiscal_year=<year>/      rows from the year's latest download, with all source columns
<folder>/handled_files/run_no=<n>/       the journal: one row per file processed by run n
<folder>/rejected_codes/run_no=<n>/      program codes from the files of years that run n left empty
<folder>/waiting_files/request_id=<r>/   files that a stream received before their request finished
"""

from collections.abc import Sequence
from functools import reduce
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from fundtrail.functions import quoted
from fundtrail.functions.money import coalesce_zero
from fundtrail.scaling.bounded import broadcast_if_small, collect_bounded
from fundtrail.scaling.slices import SortOrder, number_rows
from fundtrail.schema import (
    AWARD_ID,
    EXTRACT_FILES_SCHEMA,
    KINDS,
    LEDGER_SCHEMA,
    SEQUENCE,
    YEAR,
    build_schema,
)
from fundtrail.sources.column_names import disambiguate_column_names
from fundtrail.sources.store import PartitionedTable, open_year_store
from fundtrail.workspace import materialize

JOURNAL_SCHEMA = build_schema(
    {
        "file_id": LongType(),
        "file_name": StringType(),
        "request_id": LongType(),
        "kind": StringType(),
        YEAR: IntegerType(),
        "format": StringType(),
        "problem": StringType(),
        "records": LongType(),
        "columns": ArrayType(StringType()),
        "programs": ArrayType(StringType()),
        "run_no": IntegerType(),
    }
)

REJECTED_CODES_SCHEMA = build_schema(
    {
        name: JOURNAL_SCHEMA[name].dataType
        for name in ("file_id", "request_id", "kind", YEAR, "records", "run_no")
    }
    | {"program_code": StringType()}
)

# Lineage columns stored with every row. Within a year, rows are ordered by file_id and record_no.
LINEAGE_TYPES = {
    "request_id": LongType(),
    "file_id": LongType(),
    "record_no": LongType(),
    YEAR: IntegerType(),
}


class ExtractStore:
    """Tables for both download kinds and their journal, under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.journal = PartitionedTable(
            spark, f"{folder}/handled_files", "run_no", JOURNAL_SCHEMA
        )
        self.rejected_codes = PartitionedTable(
            spark, f"{folder}/rejected_codes", "run_no", REJECTED_CODES_SCHEMA
        )
        self.waiting_files = PartitionedTable(
            spark, f"{folder}/waiting_files", "request_id", EXTRACT_FILES_SCHEMA
        )

    def years(self, kind: str) -> PartitionedTable:
        return open_year_store(self.spark, self.folder, kind)

    def read_columns(self, kind: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read the lineage columns and the given ledger columns. Columns missing from the source are null."""
        schema = build_schema(
            LINEAGE_TYPES | {name: LEDGER_SCHEMA[name].dataType for name in columns}
        )
        return open_year_store(self.spark, self.folder, kind, schema).read()

    def read_as_delivered(self, kind: str) -> DataFrame:
        """Read all rows with their source files' columns. Columns are ordered by year, file and header position."""
        lineage_df = self.read_columns(kind)
        columns = self.delivered_names(kind, lineage_df).values()
        return (
            self.years(kind).read().select(*LINEAGE_TYPES, *map(quoted, columns))
            if columns
            else lineage_df
        )

    def delivered_names(self, kind: str, df: DataFrame) -> dict[str, str]:
        """Return the source-to-stored column mapping for the files that contributed rows to `df`."""
        source_files = df.select("file_id", lit(True).alias("gave_rows")).distinct()
        processed_files = (
            self.journal.read()
            .filter(col("kind") == kind)
            .join(source_files, "file_id", "left")
        )
        return build_column_mapping(processed_files, col("gave_rows"))

    def contents(self) -> DataFrame:
        """Summarize each kind and year: the latest request and its file, record, stored row and award counts."""
        counts = (
            self._of_all_kinds([AWARD_ID])
            .groupBy("kind", YEAR)
            .agg(
                count("*").alias("rows_stored"),
                count_distinct(AWARD_ID).alias("unique_awards"),
            )
        )
        summary = get_latest_requests(self.journal.read()).join(
            counts, ["kind", YEAR], "left"
        )
        return summary.withColumns(
            {name: coalesce_zero(name) for name in ("rows_stored", "unique_awards")}
        )

    def filled_years(self, years: Sequence[int] | None = None) -> list[tuple[str, int]]:
        """List the (kind, year) pairs that have rows, without reading any data columns."""
        df = (
            self._of_all_kinds()
            if years is None
            else self._of_all_kinds().filter(col(YEAR).isin(years))
        )
        return sorted(
            map(
                tuple,
                collect_bounded(df.select("kind", YEAR).distinct(), "fiscal years"),
            )
        )

    def _of_all_kinds(self, columns: Sequence[str] = ()) -> DataFrame:
        dfs = (
            self.read_columns(kind, columns).withColumn("kind", lit(kind))
            for kind in KINDS
        )
        return reduce(DataFrame.unionByName, dfs)


def get_latest_requests(journal: DataFrame) -> DataFrame:
    """Return the highest request ID with records for each kind and year, with its `files` and `records_read` counts.

    `first_run_no` and `last_run_no` are the first and last runs that read records for that request.
    """
    run_with_records = when(col("records") > 0, col("run_no"))
    requests = journal.groupBy("kind", YEAR, "request_id").agg(
        count("*").alias("files"),
        F.sum("records").alias("records_read"),
        F.min(run_with_records).alias("first_run_no"),
        F.max(run_with_records).alias("last_run_no"),
    )
    latest = F.max(
        struct("request_id", "files", "records_read", "first_run_no", "last_run_no")
    ).alias("newest")
    return (
        requests.filter("records_read > 0")
        .groupBy("kind", YEAR)
        .agg(latest)
        .select("kind", YEAR, "newest.*")
    )


def build_column_mapping(journal: DataFrame, file_filter: Column) -> dict[str, str]:
    """Map the selected files' header names to stored column names, ordered by year, file and header position.

    Names are assigned in first-seen order across the kind's entire journal, so they are stable between runs.
    Names from other files are only considered if they could collide with a selected name.
    """
    headers = journal.select(
        "run_no", YEAR, "file_id", file_filter.alias("wanted"), posexplode("columns")
    )
    columns_df = headers.groupBy(col("col").alias("name")).agg(
        expr("min((run_no, file_id, pos)) AS first_met"),
        expr(f"min(({YEAR}, file_id, pos)) FILTER (WHERE wanted) AS place"),
    )
    base_name_window = Window.partitionBy(
        regexp_replace(lower("name"), r"(_\d+)+\z", "")
    )
    columns_df = columns_df.withColumn(
        "matters", count("place").over(base_name_window) > 0
    )
    candidates = collect_bounded(columns_df.filter("matters"), "column names")
    mapping = disambiguate_column_names(
        row.name for row in sorted(candidates, key=attrgetter("first_met"))
    )
    selected = sorted((row for row in candidates if row.place), key=attrgetter("place"))
    return {row.name: mapping[row.name] for row in selected}


def with_load_order(df: DataFrame) -> DataFrame:
    """Add the ledger sequence number, ordered by `file_id` and then `record_no`.

    The two are packed into one long to avoid a shuffle. File IDs are renumbered first if their range would overflow it.
    """
    min_id, max_id, stride = (
        df.agg(F.min("file_id"), F.max("file_id"), F.max("record_no"))
        .na.fill(0)
        .first()
    )
    if (max_id - min_id + 1) * stride < 2**63:
        return df.withColumn(
            SEQUENCE, (col("file_id") - min_id) * stride + col("record_no")
        )
    files = materialize(
        number_rows(
            materialize(df.select("file_id").distinct()), SortOrder(("file_id",))
        )
    )
    offsets = files.select("file_id", ((col("position") - 1) * stride).alias(SEQUENCE))
    return df.join(broadcast_if_small(offsets), "file_id").withColumn(
        SEQUENCE, col(SEQUENCE) + col("record_no")
    )
