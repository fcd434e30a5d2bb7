"""Shared Spark helpers for the text operators: adding result columns, joining by id, and bounded sampling."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundtrail.llm import arrays
from fundtrail.scaling.bounded import broadcast_if_small
from fundtrail.workspace import materialize

# Bytes of text a task processes at a time, unless a single document is larger. Working arrays use about 50x as much.
CHUNK_BYTES = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_of(column: str = "text") -> Column:
    """Normalize a text column for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct of all input columns, so a filter cannot overwrite any of them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _row_bytes(column: pa.Array) -> pa.Array:
    if pa.types.is_list(column.type):
        return pc.multiply(pc.list_value_length(column).cast(pa.int64()), 4)
    return (
        pa.repeat(8, len(column))
        if pa.types.is_primitive(column.type)
        else pc.binary_length(column)
    )


def iter_chunks(
    batches: Iterable[Sequence[pa.Array]], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Split a task's column batches into chunks of bounded byte size."""
    for columns in batches:
        row_sizes = sum(
            _row_bytes(column).fill_null(0).cast(pa.int64()).to_numpy()
            for column in columns
        )
        for row_slice in arrays.iter_bounded_slices(row_sizes, chunk_bytes):
            yield [column[row_slice] for column in columns]
    # Python workers outlive their tasks, so an idle worker would otherwise retain the memory of its largest chunk.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    fields: str,
    *input_cols: Column | str
) -> DataFrame:
    """Add the columns in `fields` with an Arrow UDF. `compute` maps a chunk of `input_cols` to one array per field.

    Spark's default batches hold tens of megabytes of documents, with several copies across the JVM and Python. The
    batch size is therefore set to fit one chunk, unless the session already configures it.
    """
    conf = df.sparkSession.conf
    schema = StructType.fromDDL(fields)
    conf.set(
        _BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(CHUNK_BYTES * 7 // 8))
    )
    struct_type = to_arrow_type(schema)

    def cast_to_field(values: Sequence, field: pa.Field) -> pa.Array:
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    def compute_in_chunks(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            batch if isinstance(batch, tuple) else [batch] for batch in batches
        ):
            yield pa.StructArray.from_arrays(
                list(map(cast_to_field, compute(*chunk), struct_type)),
                fields=list(struct_type),
            )

    # Mark the UDF nondeterministic so Spark does not run it twice when a filter and the output both use its result.
    udf = arrow_udf(compute_in_chunks, schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    df = df.withColumn(result_col, udf(*input_cols))
    return df.withColumns({name: col(result_col)[name] for name in schema.names}).drop(
        result_col
    )


def join_as_struct(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    struct_col: str,
    size: int | None = None,
) -> DataFrame:
    """Left join `join_key` to the first column of `lookup_df`, adding the match as `struct_col` (null if unmatched).

    A small lookup table is broadcast to avoid shuffling the texts. `size` overrides its row count for wide rows.
    """
    lookup_structs = broadcast_if_small(
        lookup_df.select(struct(*lookup_df.columns).alias(struct_col)), size
    )
    return df.join(
        lookup_structs, join_key == col(struct_col)[lookup_df.columns[0]], "left"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the text that sorts last. All rows with a null id are kept.

    Duplicates are detected from the ids alone, so only the duplicated rows are shuffled in full.
    """
    id_counts = docs.where(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = id_counts.where("count > 1").select("doc_id")
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return docs
    marker_col = unique_column_name(docs, "repeated")
    marked_docs = join_as_struct(
        docs, col("doc_id"), materialize(duplicate_ids), marker_col, n_duplicate_ids
    )
    duplicates = with_row_struct(
        marked_docs.where(col(marker_col).isNotNull()).drop(marker_col)
    )
    max_row = max_by("row", struct("text", to_json("row")))
    deduplicated = (
        duplicates.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
    return (
        marked_docs.where(col(marker_col).isNull()).drop(marker_col).union(deduplicated)
    )


def sample_documents(docs: DataFrame, max_docs: int, max_bytes: int) -> DataFrame:
    """Return a deterministic sample of distinct, untruncated texts for training, within `max_docs` and `max_bytes`."""
    texts = docs.select(text_of().alias("text")).withColumn("lot", xxhash64("text"))
    candidates = (
        texts.select("lot", octet_length("text").alias("size"))
        .distinct()
        .orderBy("lot")
        .take(max_docs)
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in candidates:
        if size <= remaining_bytes:
            sampled_hashes.append(text_hash)
            remaining_bytes -= size
    hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(sampled_hashes, pa.int64())})
    )
    sample = (
        texts.join(broadcast(hashes_df), "lot", "left_semi").select("text").distinct()
    )
    # The sample size is bounded regardless of corpus size, so cap its partition count too.
    return sample.coalesce(max_bytes // 2**20 + 1)
