"""Ingest extracts into the yearly store: decode, filter by program, cast types, add lineage and overwrite partitions.

Initial runs, resumed runs and streaming micro-batches share the same load. It skips files already in the store's
journal, writes the journal last and uses idempotent writes, so an interruption never loses or duplicates data.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    first,
    isnull,
    lit,
    when,
)

from fundtrail.functions import roles
from fundtrail.functions.money import coalesce_zero, total
from fundtrail.jobs import load_log
from fundtrail.operators.cleaning import MISSING_PROGRAM_CODE, parse_dates_and_amounts
from fundtrail.scaling.bounded import broadcast_if_small, collect_bounded
from fundtrail.scaling.parallel import run_concurrently
from fundtrail.schema import KINDS, YEAR
from fundtrail.sources.extract_store import (
    JOURNAL_SCHEMA,
    LINEAGE_TYPES,
    ExtractStore,
    get_latest_requests,
    build_column_mapping,
)
from fundtrail.sources.extracts import decode_records, inspect_files
from fundtrail.sources.payloads import get_payload_column
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestFilter:
    """The programs, kinds and fiscal years to ingest. An empty `programs` or `years` selects all."""

    programs: Sequence[str] = ()
    kinds: Sequence[str] = KINDS
    years: Sequence[int] = ()

    def __post_init__(self):
        if isinstance(self.programs, str):
            raise TypeError(
                f"Give programs as a list of codes, such as [{self.programs!r}]"
            )
        if unknown_kinds := set(self.kinds) - set(KINDS):
            raise ValueError(
                f"Unknown kinds {sorted(unknown_kinds)}; choose from {KINDS}"
            )

    def of(self, requests: DataFrame) -> DataFrame:
        """Filter requests to the selected kinds and years, regardless of status."""
        filtered_df = requests.filter(col("kind").isin(*self.kinds))
        return (
            filtered_df.filter(col(YEAR).isin(*self.years))
            if self.years
            else filtered_df
        )


def has_status(status: str) -> Column:
    """Match the request status case-insensitively, since the provider's casing is inconsistent."""
    return col("status").rlike(rf"(?i)\A{status}\z")


def ingest(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    ingest_filter: IngestFilter,
) -> ExtractStore:
    """Ingest the `extract_files` and `download_requests` tables from `input_folder`, then log the store's contents."""
    store = ExtractStore(spark, store_folder)
    requests = read_table(spark, input_folder, "download_requests")
    load_extracts(
        read_table(spark, input_folder, "extract_files"), requests, store, ingest_filter
    )
    log_years(store, requests, ingest_filter)
    return store


def load_extracts(
    files: DataFrame,
    requests: DataFrame,
    store: ExtractStore,
    ingest_filter: IngestFilter,
) -> int:
    """Load unprocessed files from finished requests and return the run number.

    Each year is populated from its non-empty request with the highest id, even if none of that request's records pass
    the program filter. Files are inspected first to identify that request, and only its files are converted.
    """
    programs = sorted(set(ingest_filter.programs))
    run_no = max(store.journal.partitions(), default=0) + 1
    processed_files = store.journal.read()
    finished_requests = (
        ingest_filter.of(requests)
        .filter(has_status("finished"))
        .select("request_id", "kind", YEAR)
    )
    arrivals = (
        files
        if run_no == 1
        else _filter_unprocessed_files(files, processed_files, programs)
    )
    arrivals = arrivals.join(broadcast_if_small(finished_requests), "request_id")

    audit_columns = {
        "programs": lit(programs).cast("array<string>"),
        "run_no": lit(run_no),
    }
    inspected = materialize(
        inspect_files(arrivals)
        .withColumns(audit_columns)
        .select(*JOURNAL_SCHEMA.names, "outline")
    )
    new_entries = inspected.drop("outline")
    journal = processed_files.unionByName(new_entries)
    lookups = partial(_get_non_empty_files, arrivals, inspected), partial(
        _get_changed_years, journal, run_no
    )
    non_empty_files, changed_years = run_concurrently(store.spark, lookups)
    run = _IngestRun(store, run_no, programs, non_empty_files, journal)

    steps = [
        partial(
            run.store_years, kind, [year for year in changed_years if year.kind == kind]
        )
        for kind in KINDS
    ]
    steps.append(partial(load_log.log_unreadable, new_entries, store))
    if programs:
        steps.append(
            partial(
                load_log.log_unfiltered,
                new_entries.filter(_matches_request_ids(changed_years)),
            )
        )
    run_concurrently(store.spark, steps)
    run.explain_empty(changed_years)
    store.journal.replace(new_entries, [run_no])
    return run_no


def _get_changed_years(journal: DataFrame, run_no: int) -> list[Row]:
    return collect_bounded(
        get_latest_requests(journal).filter(col("last_run_no") == run_no),
        "fiscal years",
    )


def _matches_request_ids(years: Sequence[Row]) -> Column:
    return col("request_id").isin([year.request_id for year in years])


def _get_non_empty_files(arrivals: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return the files that contain records, joined with the `outline` metadata from inspection."""
    outlines = inspected.filter("records > 0").select("file_id", "outline")
    (estimated_size,) = outlines.agg(
        count("*") + total(array_size("outline.cuts") + array_size("outline.columns"))
    ).first()
    return arrivals.join(broadcast_if_small(outlines, estimated_size), "file_id")


def _filter_unprocessed_files(
    files: DataFrame, processed_files: DataFrame, programs: list[str]
) -> DataFrame:
    file_count, stored_programs = processed_files.agg(
        count("*"), first("programs")
    ).first()
    if file_count and stored_programs != programs:
        raise ValueError(
            f"This store holds the programs {stored_programs}; load {programs} into another folder"
        )
    return files.join(
        broadcast_if_small(processed_files.select("file_id"), file_count),
        "file_id",
        "left_anti",
    )


@dataclass(frozen=True)
class _IngestRun:
    """A single ingest run. `arrivals` holds its input files, which are already included in `journal`."""

    store: ExtractStore
    number: int
    programs: Sequence[str]
    arrivals: DataFrame
    journal: DataFrame

    def store_years(self, kind: str, years: Sequence[Row]) -> None:
        """Overwrite year partitions whose latest request is new, and append to those whose request has new files."""
        if not years:
            return
        column_mapping = build_column_mapping(
            self.journal.filter(col("kind") == kind), _matches_request_ids(years)
        )
        if overwrite_years := [
            year for year in years if year.first_run_no == self.number
        ]:
            self.store.years(kind).replace(
                self._rows(overwrite_years, column_mapping),
                [year[YEAR] for year in overwrite_years],
            )
        if append_years := [year for year in years if year.first_run_no < self.number]:
            self.store.years(kind).append(
                self._not_yet_stored(
                    self._rows(append_years, column_mapping), kind, append_years
                )
            )

    def explain_empty(self, years: Sequence[Row]) -> None:
        """Persist and log the rejected program codes for any of `years` that now have no rows."""
        non_empty_years = self.store.filled_years([year[YEAR] for year in years])
        if empty_years := [
            year for year in years if (year.kind, year[YEAR]) not in non_empty_years
        ]:
            records = decode_records(
                self._files(empty_years, "kind"), {"program": roles.PROGRAM}
            )
            program_code = coalesce("program", lit(MISSING_PROGRAM_CODE)).alias(
                "program_code"
            )
            counts = records.groupBy(
                "file_id", "request_id", "kind", YEAR, program_code
            ).agg(count("*").alias("records"))
            self.store.rejected_codes.replace(
                counts.withColumn("run_no", lit(self.number))
            )
            load_log.log_empty_years(
                self.store.rejected_codes.read().filter(
                    _matches_request_ids(empty_years)
                )
            )

    def _files(self, years: Sequence[Row], *extra_columns: str) -> DataFrame:
        files = self.arrivals.filter(_matches_request_ids(years))
        return files.select(
            "request_id",
            "file_id",
            YEAR,
            *extra_columns,
            "outline",
            get_payload_column(files.columns),
        )

    def _rows(self, years: Sequence[Row], column_mapping: dict[str, str]) -> DataFrame:
        """Decode, filter and cast the records for `years`. Files without a program column are not filtered."""
        fields = {
            f"field_{index}": header for index, header in enumerate(column_mapping)
        }
        records = decode_records(
            self._files(years), fields | {"program": roles.PROGRAM}
        )
        if self.programs:
            records = records.filter(
                isnull("program_column") | col("program").isin(*self.programs)
            )
        return parse_dates_and_amounts(
            records.select(*LINEAGE_TYPES, *fields).toDF(
                *LINEAGE_TYPES, *column_mapping.values()
            )
        )

    def _not_yet_stored(
        self, df: DataFrame, kind: str, years: Sequence[Row]
    ) -> DataFrame:
        """Exclude rows that an interrupted run wrote without committing their files to the journal."""
        year_filter = col(YEAR).isin([year[YEAR] for year in years])
        new_files = self.journal.filter(
            _matches_request_ids(years) & (col("run_no") == self.number)
        ).select("file_id")
        new_files = broadcast_if_small(new_files, sum(year.files for year in years))
        existing_df = (
            self.store.read_columns(kind)
            .filter(year_filter)
            .join(new_files, "file_id", "left_semi")
        )
        return (
            df.join(existing_df, ["file_id", "record_no"], "left_anti")
            if existing_df.count()
            else df
        )


def get_request_outcomes(
    store: ExtractStore, requests: DataFrame, run_no: int
) -> DataFrame:
    """Classify each request as 'stored', 'superseded', 'failed' or 'waiting' (no records yet).

    `earlier_files` counts the request's files processed before run `run_no`, and `later_files` counts the rest.
    """
    journal = store.journal.read()
    request_stats = journal.groupBy("request_id").agg(
        count_if(col("run_no") < run_no).alias("earlier_files"),
        count_if(col("run_no") >= run_no).alias("later_files"),
        F.sum("records").alias("records"),
    )
    has_records = coalesce_zero("records") > 0
    latest_request_id = F.max(when(has_records, col("request_id"))).over(
        Window.partitionBy("kind", YEAR)
    )
    outcome = (
        when(has_status("failed"), "failed")
        .when(~has_records, "waiting")
        .when(col("request_id") < latest_request_id, "superseded")
        .otherwise("stored")
    )
    count_columns = (
        coalesce_zero(name).alias(name)
        for name in ("earlier_files", "later_files", "records")
    )
    joined_df = requests.join(request_stats, "request_id", "left")
    return joined_df.select(
        "request_id", "kind", YEAR, outcome.alias("outcome"), *count_columns
    )


def log_years(
    store: ExtractStore, requests: DataFrame, ingest_filter: IngestFilter
) -> None:
    """Log each requested year as failed, or as processed with row counts before and after the program filter."""
    requested_years = ingest_filter.of(requests).select("kind", YEAR).distinct()
    store_summary = store.contents().select(
        "kind", YEAR, "request_id", "records_read", "rows_stored"
    )
    year_stats = collect_bounded(
        requested_years.join(store_summary, ["kind", YEAR], "left"), "fiscal years"
    )
    for kind, year, request_id, records_read, rows_stored in sorted(year_stats):
        if request_id is None:
            logger.warning(
                "FY%d %s failed: no finished request has delivered a record", year, kind
            )
        else:
            message = "FY%d %s processed from request %d: %d records before the program filter, %d after"
            logger.log(
                logging.INFO if rows_stored else logging.WARNING,
                message,
                year,
                kind,
                request_id,
                records_read,
                rows_stored,
            )
