"""Ingest extracts as they arrive, in any order, keeping the store equivalent to a batch load of all files seen so far."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.jobs.ingest import IngestFilter, has_status, load_extracts
from fundtrail.scaling.bounded import broadcast_if_small
from fundtrail.sources.extract_store import ExtractStore
from fundtrail.sources.landing import infer_requests, stream_landed_files
from fundtrail.sources.tables import read_table, stream_table
from fundtrail.streaming.runner import RunningStream, start_stream
from fundtrail.workspace import materialize


def ingest_as_ready(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    selection: IngestFilter,
    every: str | None = None,
) -> RunningStream:
    """Stream the `extract_files` table into the store, reloading `download_requests` for every batch.

    A file that arrives before its request is marked finished is buffered in the store. Once the request finishes, the
    file is loaded with the next batch or when the stream has caught up.
    """

    def process_batch(batch_df: DataFrame) -> None:
        store = ExtractStore(batch_df.sparkSession, store_folder)
        # Use one snapshot to decide which files to buffer and which to load, so that none is missed.
        requests_df = materialize(
            read_table(store.spark, input_folder, "download_requests")
        )
        pending_df = _find_pending_files(store, requests_df, selection)
        finished_df = broadcast_if_small(
            requests_df.filter(has_status("finished")).select("request_id")
        )
        if not (
            deferred_df := batch_df.join(finished_df, "request_id", "left_anti")
        ).isEmpty():
            store.waiting_files.append(deferred_df)
        load_extracts(
            batch_df if pending_df is None else batch_df.unionByName(pending_df),
            requests_df,
            store,
            selection,
        )

    def load_pending_files() -> None:
        store = ExtractStore(spark, store_folder)
        requests_df = read_table(spark, input_folder, "download_requests")
        if (
            pending_df := _find_pending_files(store, requests_df, selection)
        ) is not None:
            load_extracts(pending_df, requests_df, store, selection)

    files_df = stream_table(spark, input_folder, "extract_files")
    return start_stream(
        files_df, process_batch, store_folder, settle=load_pending_files, every=every
    )


def _find_pending_files(
    store: ExtractStore, requests_df: DataFrame, selection: IngestFilter
) -> DataFrame | None:
    """Return the buffered files of finished requests that still have an unprocessed file, or None if there are none."""
    unprocessed_df = store.waiting_files.read().join(
        store.journal.read(), "file_id", "left_anti"
    )
    ready_df = (
        selection.of(requests_df)
        .filter(has_status("finished"))
        .join(unprocessed_df, "request_id", "left_semi")
    )
    request_ids = {
        request_id for (request_id,) in ready_df.select("request_id").toLocalIterator()
    }
    return store.waiting_files.read(request_ids) if request_ids else None


def ingest_landed_as_ready(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    selection: IngestFilter,
    every: str | None = None,
) -> RunningStream:
    """Stream full-year extracts from a landing folder into the store, as described in `sources.landing`."""

    def process_batch(batch_df: DataFrame) -> None:
        load_extracts(
            batch_df,
            infer_requests(batch_df),
            ExtractStore(batch_df.sparkSession, store_folder),
            selection,
        )

    return start_stream(
        stream_landed_files(spark, landing_folder),
        process_batch,
        store_folder,
        every=every,
    )
