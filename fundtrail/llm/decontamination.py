"""Detect benchmark contamination in documents by matching n-grams in a single Aho-Corasick pass over the text."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    try_element_at,
    when,
    xxhash64,
)

from fundtrail.llm.frames import (
    join_as_struct,
    text_of,
    unique_column_name,
    with_arrow_columns,
)
from fundtrail.llm.words import (
    CHARACTER_START,
    TokenizedTexts,
    byte_class,
    in_byte_class,
)
from fundtrail.workspace import materialize

# Word bytes after ASCII lowercasing: digits, a-z and all non-ASCII bytes.
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# The automaton uses about 50 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 4 * 2**20

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCH_SCHEMA = f"n_words long, item_ids array<string>, hit_spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add `n_words`, `item_ids`, `hit_spans`, `n_hit` and `contaminated` to each document.

    `benchmark` has an `item_id` and the text columns in `item_columns`, such as a question and an answer. Matching
    ignores ASCII case, whitespace and ASCII punctuation on both sides. Each n-gram of `ngram_size` words in an item
    is a pattern; shorter texts are used whole. A document word inside any pattern match counts as a hit, and a
    document is contaminated if at least `min_hit_percent` percent of its words are hits. `item_ids` lists the matched
    items as sorted strings. `hit_spans` holds the runs of matched words as word indices and as code point offsets
    into the original text, with exclusive ends.

    If the patterns exceed `max_pattern_bytes`, the benchmark is sharded across several automata. This takes one pass
    per shard and produces the same result.

    Null or empty text has no words and is not contaminated; long text is scanned in full. Results depend only on a
    row's text, so duplicate rows and null ids each get their own result. Items without words match nothing, duplicate
    items count once, and items with a null id produce hits but are omitted from `item_ids`. Empty `docs` produces no
    rows, and an empty `benchmark` produces no hits.
    """
    texts = explode(array(*map(text_of, item_columns)))
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), texts.alias("text")
    )
    first_shard, *other_shards = _shard_items(items, ngram_size, max_pattern_bytes)
    result_df = _add_matches(docs, first_shard, ngram_size)
    if other_shards:
        result_df = _merge_hits(
            result_df,
            [_find_hits_by_digest(docs, shard, ngram_size) for shard in other_shards],
        )
    hit_count = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    return result_df.withColumn("n_hit", hit_count).withColumn(
        "contaminated", is_contaminated
    )


def _shard_items(
    items: DataFrame, ngram_size: int, max_pattern_bytes: int
) -> list[DataFrame]:
    """Hash-partition the items, increasing the shard count until each shard fits in one automaton."""
    pattern_bytes = ngram_size * (octet_length("text").cast("long") + 2)
    total_bytes, max_item_bytes = items.agg(
        F.sum(pattern_bytes), F.max(pattern_bytes)
    ).first()
    if (total_bytes or 0) <= max_pattern_bytes:
        return [items]
    if max_item_bytes > max_pattern_bytes:
        items = _split_long_items(items, ngram_size)
    items = materialize(items.distinct())
    n_shards = math.ceil(total_bytes / max_pattern_bytes)
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        shard_stats = (
            items.groupBy(shard_id.alias("share"))
            .agg(F.sum(pattern_bytes).alias("size"), count("*").alias("n"))
            .collect()
        )
        if all(
            stats.size <= max_pattern_bytes or stats.n == 1 for stats in shard_stats
        ):
            return [items.filter(shard_id == stats.share) for stats in shard_stats]
        n_shards += math.ceil(n_shards / 2)


def _split_long_items(
    items: DataFrame, ngram_size: int, ngrams_per_chunk: int = 1000
) -> DataFrame:
    """Split long items into overlapping chunks that together contain the same n-grams."""

    def split_batch(texts: pa.Array) -> tuple[list[list[bytes]]]:
        chunks = []
        for text, offsets in _normalize_texts(
            TokenizedTexts(pc.ascii_lower(texts), WORD_BYTES)
        ):
            n_words, encoded = len(offsets) - 1, text.encode("latin-1")
            chunk_starts = range(0, max(n_words - ngram_size + 1, 1), ngrams_per_chunk)
            chunks.append(
                [
                    encoded[
                        offsets[i] : offsets[
                            min(i + ngrams_per_chunk + ngram_size - 1, n_words)
                        ]
                    ]
                    for i in chunk_starts
                ]
            )
        return (chunks,)

    return with_arrow_columns(items, split_batch, "parts array<string>", "text").select(
        "item_id", explode("parts").alias("text")
    )


def _normalize_texts(words: TokenizedTexts) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each text with a single space around each word (one character per byte) and the offsets of those spaces."""
    spaced_bytes, offsets = words.spaced()
    joined = " " + spaced_bytes.tobytes().decode("latin-1")
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        yield joined[offsets[start] : offsets[end] + 1], offsets[
            start : end + 1
        ] - offsets[start]


def _add_matches(docs: DataFrame, items: DataFrame, ngram_size: int) -> DataFrame:
    """Build and broadcast an automaton for `items`, and add its matches to `docs`."""
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    ids_by_pattern = defaultdict(set)
    for item_id, (text, offsets) in zip(
        item_ids.to_pylist(),
        _normalize_texts(TokenizedTexts(pc.ascii_lower(texts), WORD_BYTES)),
    ):
        if n_words := min(ngram_size, len(offsets) - 1):
            for start, end in zip(offsets, offsets[n_words:]):
                ids_by_pattern[text[start : end + 1], n_words].add(item_id)
    automaton = ahocorasick.Automaton()
    for (pattern, n_words), ids in ids_by_pattern.items():
        automaton.add_word(pattern, (n_words, tuple(ids - {None})))
    automaton.make_automaton()
    return with_arrow_columns(
        docs,
        partial(_scan_texts, docs.sparkSession.sparkContext.broadcast(automaton)),
        _MATCH_SCHEMA,
        text_of(),
    )


def _scan_texts(shared: Broadcast, texts: pa.Array) -> tuple[np.ndarray, list, list]:
    automaton = shared.value
    words = TokenizedTexts(pc.ascii_lower(texts), WORD_BYTES)
    item_ids, hit_spans = [], []
    for text_idx, (text, offsets) in enumerate(_normalize_texts(words)):
        matched_ids, word_spans = set(), []
        for match_end, (n_words, pattern_item_ids) in (
            automaton.iter(text) if len(automaton) else ()
        ):
            end = int(offsets.searchsorted(match_end))
            start = end - n_words
            while word_spans and word_spans[-1][1] >= start:
                start = min(start, word_spans.pop()[0])
            word_spans.append((start, end))
            matched_ids.update(pattern_item_ids)
        item_ids.append(sorted(matched_ids))
        hit_spans.append(
            _add_char_offsets(words, text_idx, word_spans) if word_spans else []
        )
    return words.counts, item_ids, hit_spans


def _add_char_offsets(
    words: TokenizedTexts, text_idx: int, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Append the start and end code point offsets within the text to each word span."""
    start, end = words.text_bounds[text_idx : text_idx + 2]
    char_starts = start + np.flatnonzero(
        in_byte_class(words.data[start:end], CHARACTER_START)
    )
    span_starts, span_ends = (words.bounds[text_idx] + np.array(word_spans)).T
    offsets = char_starts.searchsorted(
        [words.starts[span_starts], words.ends[span_ends - 1]]
    ).T.tolist()
    return [(*span, *offset) for span, offset in zip(word_spans, offsets)]


def _find_hits_by_digest(
    docs: DataFrame, items: DataFrame, ngram_size: int
) -> DataFrame:
    matched_df = _add_matches(docs, items, ngram_size).filter("size(hit_spans) > 0")
    return materialize(
        matched_df.select(sha2(text_of(), 256).alias("digest"), "item_ids", "hit_spans")
    )


def _merge_hits(df: DataFrame, shard_hits: list[DataFrame]) -> DataFrame:
    """Merge the hits from the other shards into `df`. Each text has at most one distinct row of hits per shard."""
    agg_exprs = (
        flatten(collect_set(name)).alias(name) for name in ("item_ids", "hit_spans")
    )
    hits_df = materialize(
        reduce(lambda left, right: left.union(right), shard_hits)
        .groupBy("digest")
        .agg(*agg_exprs)
    )
    hits_column = unique_column_name(df, "further")
    n_elements = (
        hits_df.agg(F.sum(size("hit_spans") + size("item_ids"))).first()[0] or 0
    )

    def union_hits(name: str) -> Column:
        return array_sort(array_union(name, coalesce(col(hits_column)[name], array())))

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField(
            "end_word", greatest(last_span.end_word, span.end_word)
        )
        extended_span = extended_span.withField(
            "end", greatest(last_span.end, span.end)
        )
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(last_span.end_word >= span.first_word, merged_spans).otherwise(
            array_append(acc, span)
        )

    merged_columns = {
        "item_ids": union_hits("item_ids"),
        "hit_spans": aggregate(
            union_hits("hit_spans"), array().cast(_SPANS_TYPE), merge_span
        ),
    }
    return (
        join_as_struct(df, sha2(text_of(), 256), hits_df, hits_column, n_elements)
        .withColumns(merged_columns)
        .drop(hits_column)
    )
