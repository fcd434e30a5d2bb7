"""Queries that run each text operator with its standard settings on the full `documents` table of an input folder.

Large outputs, such as texts and token ids, are reported as SHA-256 digests so that runs can be compared cheaply.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from fundtrail.llm import arrays, bpe, token_lengths
from fundtrail.llm.decontamination import find_contamination
from fundtrail.llm.frames import with_arrow_columns
from fundtrail.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from fundtrail.llm.quality_model import fit_quality, score_quality
from fundtrail.llm.quality_rules import apply_rules
from fundtrail.llm.repeated_passages import remove_repeated_passages
from fundtrail.llm.secret_scan import find_secrets
from fundtrail.llm.toxicity import fit_toxicity, score_toxicity
from fundtrail.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the default vocabulary from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with `benchmark` items, and whether it covers at least 5% of the words."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        expr(
            "array_join(transform(hit_spans, span -> concat(span.start, ':', span.end)), ',')"
        ).alias("hit_spans"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    decoded = bpe.round_trip(
        _read_documents(spark, folder), load_default_vocabulary(tokenizer_dir)
    )
    digests = decoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )
    digests = with_arrow_columns(
        digests, _hash_token_ids, "ids_sha256 string", col("token_ids")
    )
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _hash_token_ids(token_ids: pa.Array) -> tuple[list[str]]:
    ids, offsets = arrays.flatten_lists(token_ids)
    ids = ids.astype("<u4")
    return (
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in zip(offsets[:-1], offsets[1:])
        ],
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and `kept` flag, at 85% Jaccard similarity on 3-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and `kept` flag, using a model trained only on heuristic labels."""
    docs = _read_documents(spark, folder)
    return score_quality(docs, fit_quality(docs)).select(
        "doc_id", col("quality").alias("score"), "kept"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 20-word windows seen earlier in the corpus, and hash the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, folder), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest for assignments, access keys and hex strings."""
    base_kinds = ("assign", "access", "hex")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training split of `labels`; return each document's toxicity score and prediction at threshold 0.3."""
    docs = _read_documents(spark, folder)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, folder)), threshold=0.3
    )
    predicted = col("is_toxic").cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_length_histogram(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each token length's document count, corpus totals, quantile, and tokens remaining if truncated there."""
    histogram = token_lengths.length_histogram(
        _read_documents(spark, folder), load_default_vocabulary(tokenizer_dir)
    )
    return token_lengths.suffix_sums(histogram)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measure_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rule_results = apply_rules(_read_documents(spark, folder), report=measure_names)
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return rule_results.select(
        "doc_id", *measure_names, base_failed.alias("base_failed"), "kept"
    )
