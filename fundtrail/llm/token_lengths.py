"""Exact token count statistics for a corpus, derived from a single histogram of document lengths.

A corpus of T tokens has at most sqrt(2 T) + 1 distinct lengths, so the text is tokenized once and all later queries
read a small table.
"""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    when,
)

from fundtrail.llm.bpe import Vocabulary, count_tokens
from fundtrail.scaling.bounded import broadcast_if_small
from fundtrail.workspace import materialize

# Cumulative sums run within bands of this many lengths, then across bands (under a million even for 10**13 tokens).
BAND_WIDTH = 64


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the documents (`n_docs`) at each token length (`n_tokens`).

    Null and empty texts have length 0, long texts are tokenized in full, and duplicate rows are counted separately.
    Empty input gives empty output. Only the `text` column is read.
    """
    return (
        count_tokens(docs.select("text"), vocabulary)
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )


def suffix_sums(histogram: DataFrame, band_width: int = BAND_WIDTH) -> DataFrame:
    """Add cumulative statistics that show the effect of using each length as the context limit.

    - `docs_at_least`, `tokens_at_least`: document and token counts for documents of at least this length.
    - `total_docs`, `total_tokens`: document and token counts for the whole corpus.
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length.
    - `share_fitting`: the fraction of documents that need no truncation, so `n_tokens` is that quantile.
    """
    lengths = materialize(histogram).withColumn(
        "band", floor(col("n_tokens") / band_width)
    )
    lengths = lengths.withColumn("tokens", col("n_tokens") * col("n_docs"))
    descending_window = Window.orderBy(desc("band"))
    preceding_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = lengths.groupBy("band").agg(
        F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    band_offsets = band_totals.select(
        "band",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"higher_{name}")
            for name in ("docs", "tokens")
        ),
        *(
            F.sum(name).over(full_window).alias(f"total_{name}")
            for name in ("docs", "tokens")
        ),
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    cumulative = lengths.join(broadcast_if_small(band_offsets), "band").select(
        "n_tokens",
        "n_docs",
        (col("higher_docs") + F.sum("n_docs").over(band_window)).alias("docs_at_least"),
        (col("higher_tokens") + F.sum("tokens").over(band_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return cumulative.selectExpr(
        "*",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        "(total_docs - docs_at_least + n_docs) / total_docs AS share_fitting",
    )


def truncated_totals(cumulative: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Count the remaining tokens and truncated documents for each `context_limit`, given `suffix_sums` output."""
    with_limits = cumulative.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
    )
    exceeds_limit = col("n_tokens") > col("context_limit")
    n_long_docs, long_doc_tokens = (
        F.max(when(exceeds_limit, col(name)).otherwise(0))
        for name in ("docs_at_least", "tokens_at_least")
    )
    remaining_tokens = (
        F.max("total_tokens") - long_doc_tokens + col("context_limit") * n_long_docs
    )
    return with_limits.groupBy("context_limit").agg(
        remaining_tokens.alias("truncated_tokens"), n_long_docs.alias("n_truncated")
    )


def length_quantiles(
    cumulative: DataFrame, probabilities: Iterable[float]
) -> DataFrame:
    """Return the smallest `n_tokens` that covers at least each `share` of documents, given `suffix_sums` output."""
    n_fitting = expr("cast(total_docs - docs_at_least + n_docs AS decimal(19, 0))")
    total_docs = col("total_docs").cast("decimal(19, 0)")
    ratios = {float(p): Fraction(p).limit_denominator(10**12) for p in probabilities}
    covered_shares = [
        when(n_fitting * ratio.denominator >= total_docs * ratio.numerator, p)
        for p, ratio in ratios.items()
    ]
    candidates = cumulative.select(
        explode(array(*covered_shares).cast("array<double>")).alias("share"), "n_tokens"
    ).dropna()
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
