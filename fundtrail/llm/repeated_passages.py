"""Remove passages that already occur earlier in the corpus, using super-k-mer partitioning.

A window's minimizer is the smallest hash among its short word n-grams, so identical windows always share a minimizer
and adjacent windows usually do. Each run of windows that share one (a super-k-mer) is shuffled to the minimizer's
bucket as a single packed string. Each encoded word is therefore shuffled about three times instead of once per window,
and all duplicates of a window land in the same bucket, where they are sorted and compared word by word.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    desc,
    sort_array,
)

from fundtrail.llm import arrays, word_codes
from fundtrail.llm.frames import (
    join_as_struct,
    iter_chunks,
    deduplicate_by_id,
    text_of,
    unique_column_name,
    with_arrow_columns,
)
from fundtrail.llm.words import TokenizedTexts, rolling_hashes, pack_ngrams
from fundtrail.workspace import materialize

MINIMIZER_WORDS = 4
BUCKET_BYTES = 2 * 2**20
# A sample of documents determines the codebook, bucket count and hot minimizers. It never affects the results.
PROBE_FRACTION = 0.02
MIN_PROBED_RUNS = 4
MAX_HOT_MINIMIZERS = 500_000

_RUN_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("first", "<i4"), ("n_windows", "<i4"), ("n_bytes", "<i4")]
)


class WindowRuns(NamedTuple):
    """Locations and packed words of runs of consecutive windows. An empty string marks a known duplicate."""

    places: np.ndarray
    strings: pa.Array


class PartitionPlan(NamedTuple):
    """Partitioning settings shared by all tasks. `hot` lists minimizers that would each fill at least half a bucket."""

    n_buckets: int
    hot: Broadcast
    codebook: Broadcast


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    bucket_bytes: int = BUCKET_BYTES,
    probe_share: float = PROBE_FRACTION,
) -> DataFrame:
    """Add `n_words`, `n_removed`, `kept_text` and `removed_spans` to each document.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of `window` consecutive
    words that also occur earlier: in a document with a lower `doc_id`, or at an earlier offset in the same document.
    `kept_text` is the remaining words joined by single spaces, and `removed_spans` holds the removed ranges as word
    offsets, end exclusive.

    Null and empty texts have no words, texts shorter than a window lose none, and long texts are searched in full. Rows
    are deduplicated by id, keeping the greatest text. Rows with a null id cannot be ordered, so they are excluded from
    matching and keep all their words. Empty input gives empty output. `docs` is scanned more than once, so it should be
    materialized. Existing columns with the same name as an output column are overwritten.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")
    ).dropna()
    routing = _plan_partitions(texts, window, bucket_bytes, probe_share)
    serialized_runs = texts.mapInArrow(
        partial(_partition_runs, window, routing),
        "bucket long, places binary, strings binary",
    )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_repeats_in_bucket(window, bucket_bytes, batches)

    repeats = serialized_runs.groupBy("bucket").applyInArrow(
        find_repeats, "doc_id long, first long, end long"
    )
    # A document's runs are disjoint, so adjacent runs can be merged by dropping their shared boundaries.
    firsts = collect_list("first")
    ends = collect_list("end")
    merged = sort_array(array_except(firsts, ends)), sort_array(
        array_except(ends, firsts)
    )
    repeats = materialize(
        repeats.groupBy("doc_id").agg(
            merged[0].alias("firsts"), merged[1].alias("ends")
        )
    )

    repeats_col = unique_column_name(docs, "repeats")
    joined = join_as_struct(
        docs,
        col("doc_id"),
        repeats,
        repeats_col,
        repeats.agg(F.sum(F.size("firsts"))).first()[0] or 0,
    )
    output_schema = "n_words long, n_removed long, kept_text string, removed_spans array<struct<first: long, end: long>>"
    input_cols = text_of(), col(repeats_col)["firsts"], col(repeats_col)["ends"]
    return with_arrow_columns(
        joined, partial(_remove_windows, window), output_schema, *input_cols
    ).drop(repeats_col)


def _plan_partitions(
    texts: DataFrame, window: int, bucket_bytes: int, probe_share: float
) -> PartitionPlan:
    spark = texts.sparkSession
    sample = materialize(texts.sample(probe_share, seed=0))
    codebook = spark.sparkContext.broadcast(word_codes.fit_codebook(sample))

    def measure_run_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in iter_chunks(batch.columns for batch in batches):
            runs, minimizers = _build_super_kmers(
                doc_ids, chunk, window, np.zeros(0, np.uint64), codebook.value
            )
            sizes = pc.binary_length(_strip_duplicate_runs(runs).strings)
            yield pa.record_batch(
                {"minimiser": minimizers.view(np.int64), "size": sizes}
            ).filter(pc.greater(sizes, 0))

    run_sizes = sample.mapInArrow(measure_run_sizes, "minimiser long, size long")
    key_stats = materialize(
        run_sizes.groupBy("minimiser").agg(
            F.sum("size").alias("size"), count("*").alias("n_runs")
        )
    )
    sample_bytes = key_stats.agg(F.sum("size")).first()[0] or 0
    # Use several buckets per task to reduce skew from hash partitioning.
    min_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(min_buckets, math.ceil(sample_bytes / probe_share / bucket_bytes))
    hot_key_stats = key_stats.filter(
        (col("size") > sample_bytes / n_buckets / 2)
        & (col("n_runs") >= MIN_PROBED_RUNS)
    )
    hot_minimizers = (
        hot_key_stats.orderBy(desc("size"))
        .limit(MAX_HOT_MINIMIZERS)
        .toArrow()["minimiser"]
        .to_numpy()
    )
    return PartitionPlan(
        n_buckets,
        spark.sparkContext.broadcast(hot_minimizers.view(np.uint64)),
        codebook,
    )


def _build_super_kmers(
    doc_ids: pa.Array,
    texts: pa.Array,
    window: int,
    hot_minimizers: np.ndarray,
    codebook: pa.Array,
) -> tuple[WindowRuns, np.ndarray]:
    """Group consecutive windows with the same partition key into runs, and return the runs and their keys.

    A window's key is its minimizer. If the minimizer is hot, the hash of the full window is used to avoid skew.
    """
    words = TokenizedTexts(texts)
    ngram_size = min(MINIMIZER_WORDS, window)
    starts = words.window_starts(window)
    partition_keys = _sliding_minimum(
        rolling_hashes(words.hashes, ngram_size), window - ngram_size + 1
    )[starts]
    hot_indices = np.flatnonzero(
        pc.is_in(partition_keys, pa.array(hot_minimizers)).to_numpy(
            zero_copy_only=False
        )
    )
    if len(hot_indices):
        partition_keys[hot_indices] = rolling_hashes(words.hashes, window)[
            starts[hot_indices]
        ]

    run_starts = np.flatnonzero(
        arrays.run_start_mask(partition_keys)
        | arrays.run_start_mask(words.owners[starts])
    )
    firsts = starts[run_starts]
    n_windows = np.diff(run_starts, append=len(starts))
    doc_indices = words.owners[firsts]
    data, offsets = word_codes.packed(words, codebook)
    byte_starts = offsets[firsts]
    byte_ends = offsets[firsts + n_windows + window - 1]
    fields = (
        doc_ids.to_numpy()[doc_indices],
        firsts - words.bounds[doc_indices],
        n_windows,
        byte_ends - byte_starts,
    )
    runs = WindowRuns(
        np.rec.fromarrays(fields, dtype=_RUN_LOCATION_DTYPE),
        arrays.slice_bytes(data, byte_starts, byte_ends),
    )
    return runs, partition_keys[run_starts]


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the forward sliding minimum over `size` values in place, doubling the window width at each step."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values[:-step] = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _flag_duplicates(
    values: pa.Array, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the values that already occur earlier in the corpus."""
    value_ids, _ = arrays.dictionary_encode(values)
    order = np.lexsort((positions, doc_ids, value_ids))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~arrays.run_start_mask(value_ids[order])
    return is_duplicate


def _strip_duplicate_runs(runs: WindowRuns) -> WindowRuns:
    """Clear the packed words of each run that duplicates an earlier one, since all its windows are repeats."""
    is_duplicate = _flag_duplicates(
        runs.strings, runs.places["doc_id"], runs.places["first"]
    )
    locations = np.array(runs.places)
    locations["n_bytes"][is_duplicate] = 0
    return WindowRuns(
        locations,
        pc.if_else(is_duplicate, pa.scalar(b"", runs.strings.type), runs.strings),
    )


def _partition_runs(
    window: int, routing: PartitionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign runs to buckets and serialize them into one row per document chunk and bucket.

    A large corpus has more buckets than a chunk has runs, so both sides of the shuffle must avoid per-row work.
    """
    for doc_ids, texts in iter_chunks(batch.columns for batch in batches):
        runs, partition_keys = _build_super_kmers(
            doc_ids, texts, window, routing.hot.value, routing.codebook.value
        )
        locations, strings = _strip_duplicate_runs(runs)
        # Known duplicates need no further comparison, so partition them by document id.
        partition_keys = np.where(
            locations["n_bytes"] > 0,
            partition_keys,
            locations["doc_id"].astype(np.uint64),
        )
        buckets = (
            arrays.mix_hashes(partition_keys) % np.uint64(routing.n_buckets)
        ).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        data, byte_offsets = arrays.flatten_bytes(strings.take(order))
        bucket_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(buckets[order])), len(order)
        )
        yield pa.record_batch(
            {
                "bucket": buckets[order[bucket_offsets[:-1]]],
                "places": arrays.build_binary_array(
                    locations[order].view(np.uint8),
                    bucket_offsets * _RUN_LOCATION_DTYPE.itemsize,
                ),
                "strings": arrays.build_binary_array(
                    data, byte_offsets[bucket_offsets]
                ),
            }
        )


def _deserialize_runs(locations: pa.Array, strings: pa.Array) -> WindowRuns:
    """Deserialize rows produced by `_partition_runs` into a single `WindowRuns`."""
    locations = arrays.flatten_bytes(locations)[0].view(_RUN_LOCATION_DTYPE)
    return WindowRuns(
        locations,
        arrays.build_binary_array(
            arrays.flatten_bytes(strings)[0],
            arrays.sizes_to_offsets(locations["n_bytes"]),
        ),
    )


def _find_repeats_in_bucket(
    window: int, bucket_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, deduplicating incrementally so that only distinct runs stay in memory."""
    buffered, remaining_bytes = [], 2 * bucket_bytes
    for locations, strings in iter_chunks(
        ((batch["places"], batch["strings"]) for batch in batches), bucket_bytes
    ):
        buffered.append(_deserialize_runs(locations, strings))
        remaining_bytes -= locations.nbytes + strings.nbytes
        if remaining_bytes < 0:
            duplicates, distinct = _resolve_duplicate_runs(buffered)
            yield duplicates
            buffered = [distinct]
            remaining_bytes = max(bucket_bytes, distinct.strings.nbytes)
    duplicates, distinct = _resolve_duplicate_runs(buffered)
    yield duplicates
    yield _find_repeated_windows(distinct, window)


def _resolve_duplicate_runs(
    chunks: list[WindowRuns],
) -> tuple[pa.RecordBatch, WindowRuns]:
    runs = WindowRuns(
        np.concatenate([chunk.places for chunk in chunks]),
        pa.concat_arrays([chunk.strings for chunk in chunks]),
    )
    locations, strings = _strip_duplicate_runs(runs)
    is_distinct = locations["n_bytes"] > 0
    duplicates = locations[~is_distinct]
    duplicate_batch = _to_record_batch(
        duplicates["doc_id"], duplicates["first"], duplicates["n_windows"]
    )
    return duplicate_batch, WindowRuns(
        locations[is_distinct], strings.filter(is_distinct)
    )


def _find_repeated_windows(runs: WindowRuns, window: int) -> pa.RecordBatch:
    """Find repeated windows: sort by hash to discard unique windows, then compare the rest by their exact words."""
    word_ids, offsets = word_codes.dictionary_encode_words(runs.strings)
    starts = arrays.concat_ranges(offsets[:-1], runs.places["n_windows"])
    hashes = rolling_hashes(arrays.mix_hashes(word_ids.astype(np.uint64)), window)[
        starts
    ]
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(~arrays.run_start_mask(hashes[order]))
    starts = starts[
        arrays.sorted_distinct(order[np.concatenate([hash_matches - 1, hash_matches])])
    ]

    run_indices = offsets.searchsorted(starts, "right") - 1
    doc_ids = runs.places["doc_id"][run_indices]
    positions = runs.places["first"][run_indices] + starts - offsets[run_indices]
    is_repeat = _flag_duplicates(
        pack_ngrams(word_ids, starts, window), doc_ids, positions
    )
    doc_ids = doc_ids[is_repeat]
    positions = positions[is_repeat]
    run_starts = np.flatnonzero(
        arrays.run_start_mask(doc_ids)
        | arrays.run_start_mask(positions - np.arange(len(positions)))
    )
    return _to_record_batch(
        doc_ids[run_starts],
        positions[run_starts],
        np.diff(run_starts, append=len(positions)),
    )


def _to_record_batch(
    doc_ids: np.ndarray, firsts: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    firsts = firsts.astype(np.int64)
    return pa.record_batch(
        {"doc_id": doc_ids.astype(np.int64), "first": firsts, "end": firsts + n_windows}
    )


def _remove_windows(
    window: int, texts: pa.Array, firsts: pa.Array, ends: pa.Array
) -> tuple:
    """Remove the words of every window that starts within one of the half-open ranges given by `firsts` and `ends`."""
    words = TokenizedTexts(texts)
    (firsts, run_offsets), (ends, _) = arrays.flatten_lists(
        firsts
    ), arrays.flatten_lists(ends)
    doc_indices = arrays.offsets_to_row_indices(run_offsets)
    ends = ends + window - 1
    is_removed = arrays.covered(
        len(words), words.bounds[doc_indices] + firsts, words.bounds[doc_indices] + ends
    )
    n_removed = arrays.row_sums(is_removed, words.bounds)
    data, word_offsets = arrays.flatten_bytes(
        arrays.build_binary_array(*words.spaced()).filter(~is_removed)
    )
    kept_texts = arrays.build_binary_array(
        data, word_offsets[arrays.sizes_to_offsets(words.counts - n_removed)]
    ).cast(pa.large_string())

    is_span_start = arrays.run_start_mask(doc_indices) | (firsts > np.roll(ends, 1))
    spans = pa.StructArray.from_arrays(
        [firsts[is_span_start], ends[np.roll(is_span_start, -1)]], ["first", "end"]
    )
    span_offsets = arrays.sizes_to_offsets(arrays.row_sums(is_span_start, run_offsets))
    return (
        words.counts,
        n_removed,
        pc.ascii_rtrim(kept_texts, " "),
        arrays.build_list_array(spans, span_offsets),
    )
