"""Score toxicity by how much better a text compresses with a toxic Zstandard dictionary than with a non-toxic one.

Toxic text is nearly all ordinary words, so dictionaries of each class's most frequent strings differ mostly by chance.
Instead, each dictionary holds the discriminative word stems of its class, and both hold the neutral parts of those
stems. A window without a discriminative stem then compresses to the same size with either dictionary.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lit,
    log,
    sort_array,
    transform,
    when,
)

from fundtrail.llm import arrays
from fundtrail.llm.frames import sample_documents, text_of, with_arrow_columns
from fundtrail.llm.linear import fit_logistic, sigmoid
from fundtrail.llm.words import TokenizedTexts, byte_class, rolling_hashes
from fundtrail.scaling.bounded import broadcast_if_small
from fundtrail.workspace import materialize

# A window holds the words that start within this many bytes. Above 63 bytes, Zstandard would entropy-code the unmatched
# literals, which obscures the savings from a match.
WINDOW_BYTES = 40
# Maximum labelled documents and bytes per class used to train the dictionaries.
SAMPLE_DOCS = 5000
SAMPLE_BYTES = 8 * 2**20
# A stem is a word prefix, including the leading space and possibly the trailing one.
STEM_BYTES = range(5, 14)
MAX_STEMS = 2000
# Within a document, a stem is counted once per distinct word that has it, up to this cap.
WORDS_PER_STEM = 3
# Minimum G statistic, and minimum ratio of per-document frequency between classes, for a stem to be discriminative.
MIN_SIGNIFICANCE = 20
MIN_RATIO = 3
# A window's grade is its compression gain in bytes, clipped to [-MAX_GAIN, MAX_GAIN] and shifted to start at 0.
MAX_GAIN = 6

_WORD_BYTES = byte_class(rb"[a-z0-9\x80-\xFF]")
# Separate words with two spaces so that a match at the start of a word is clearly longer than a mid-word match.
_GAP = b"  "
# Without compressible padding, Zstandard stores a short window uncompressed, hiding a gain of a few bytes.
_TAIL_PADDING = b"\x01" * 32


class ToxicityModel(NamedTuple):
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    gain_evidence: np.ndarray  # log-likelihood ratio for each window grade
    slope: float  # logistic regression coefficient on document evidence
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a `toxic` label of 1 or 0 in `labels`.

    The dictionaries are trained on at most `sample_docs` documents per class, while calibration uses all examples. Null
    labels and ids are ignored, and a document with conflicting labels is treated as toxic. If either class has no
    examples, every text gets the same score, which is low unless the examples are toxic.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    examples = docs.select("doc_id", text_of().alias("text")).join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    examples = materialize(examples.select("toxic", "text"))
    dictionaries = _train_dictionaries(examples, sample_docs)

    graded = with_arrow_columns(
        examples,
        lambda texts: [_grade_windows(dictionaries, texts)],
        "grades array<byte>",
        "text",
    )
    graded = materialize(graded.drop("text"))
    evidence = _estimate_gain_evidence(graded)
    return ToxicityModel(*dictionaries, evidence, *_calibrate(graded, evidence))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the calibrated probability that the text is toxic, and `is_toxic`, true if `score >= threshold`.

    The score depends only on the text and uses all of its windows. Texts that are null, empty or without words score 0.
    Duplicate rows and rows with null ids get their own results. Empty input gives empty output. Existing columns with
    the same name as an output column are overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        grades = _grade_windows(
            (model.toxic_dictionary, model.ordinary_dictionary), texts
        )
        log_odds = (
            model.slope * _compute_document_evidence(model.gain_evidence, grades)
            + model.intercept
        )
        scores = sigmoid(log_odds) * (grades.value_lengths().to_numpy() > 0)
        return scores, scores >= threshold

    return with_arrow_columns(
        docs, score_batch, "score double, is_toxic boolean", text_of()
    )


def _normalize_texts(
    texts: pa.Array, n_spaces: int
) -> tuple[TokenizedTexts, bytes, np.ndarray]:
    """Return the lowercased words, their bytes with `n_spaces` spaces around each word, and the separator offsets."""
    words = TokenizedTexts(pc.utf8_lower(texts), _WORD_BYTES)
    data, separator_offsets = words.spaced(n_spaces)
    return words, b" " * n_spaces + data.tobytes(), separator_offsets


def _grade_windows(dictionaries: Sequence[bytes], texts: pa.Array) -> pa.Array:
    """Grade each window of each text by the bytes that the first dictionary saves relative to the second."""
    words, data, separator_offsets = _normalize_texts(texts, len(_GAP))
    window_ids = (
        separator_offsets[:-1] - separator_offsets[words.bounds[words.owners]]
    ) // WINDOW_BYTES
    first_words = np.flatnonzero(
        arrays.run_start_mask(words.owners) | arrays.run_start_mask(window_ids)
    )
    byte_offsets = separator_offsets[np.append(first_words, len(words))]
    doc_offsets = first_words.searchsorted(words.bounds)
    windows = [
        data[start:end] + _TAIL_PADDING
        for start, end in zip(
            byte_offsets.tolist(), (byte_offsets[1:] + len(_GAP)).tolist()
        )
    ]
    toxic_sizes, ordinary_sizes = (
        np.fromiter(
            map(len, map(_build_compressor(content).compress, windows)),
            np.int64,
            len(windows),
        )
        for content in dictionaries
    )
    return arrays.build_list_array(
        (np.clip(ordinary_sizes - toxic_sizes, -MAX_GAIN, MAX_GAIN) + MAX_GAIN).astype(
            np.int8
        ),
        doc_offsets,
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=STEM_BYTES.start + 1,
        search_log=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _train_dictionaries(examples: DataFrame, sample_docs: int) -> tuple[bytes, bytes]:
    def sample_class(label: bool) -> DataFrame:
        texts = sample_documents(
            examples.filter(col("toxic") == label), sample_docs, SAMPLE_BYTES
        )
        return texts.withColumn("toxic", lit(label))

    sample = with_arrow_columns(
        sample_class(True).union(sample_class(False)),
        _extract_minhashes_and_words,
        "family long, words array<binary>",
        "text",
    )
    # Keep one document per class and MinHash, since near-duplicates would make their rare words look discriminative.
    sample = materialize(
        sample.groupBy("toxic", "family").agg(F.max("words").alias("words"))
    )
    n_docs = {True: 0, False: 0} | dict(sample.groupBy("toxic").count().collect())
    stems, neutral_prefixes = {}, []
    if all(n_docs.values()):
        stem_stats = materialize(_count_stems(sample, n_docs))
        stems = _select_significant_stems(stem_stats)
        neutral_prefixes = _find_neutral_prefixes(stem_stats, stems)

    def build_dictionary(label: bool) -> bytes:
        # Include the other class's stems without the leading space, as they may occur inside any word. Every entry has
        # the same offset in both dictionaries, so the same match has the same cost.
        entries = [
            stem if stem_label == label else bytes(len(_GAP)) + stem[1:]
            for stem, stem_label in stems.items()
        ]
        return b"\x00".join([bytes(8), *entries, *neutral_prefixes, bytes(8)]).replace(
            b" ", _GAP
        )

    return build_dictionary(True), build_dictionary(False)


def _extract_minhashes_and_words(
    texts: pa.Array,
) -> tuple[list[int], list[list[bytes]]]:
    """Return each text's word 5-gram MinHash (usually shared by near-duplicates) and distinct space-padded words."""
    words, data, separator_offsets = _normalize_texts(texts, 1)
    padded_words = arrays.slice_bytes(
        np.frombuffer(data, np.uint8), separator_offsets[:-1], separator_offsets[1:] + 1
    )
    spans = list(map(slice, words.bounds[:-1], words.bounds[1:]))
    minhashes = [
        int(rolling_hashes(words.hashes[span], 5).view(np.int64).min(initial=0))
        for span in spans
    ]
    return minhashes, [padded_words[span].unique().to_pylist() for span in spans]


def _count_stems(sample: DataFrame, n_docs: dict[bool, int]) -> DataFrame:
    """Return each `stem` with the class it indicates (`toxic`, null if neutral) and its G statistic (`significance`)."""

    def extract_stems(word: Column) -> Column:
        lengths = F.filter(
            lit(list(STEM_BYTES)), lambda length: length <= F.length(word)
        )
        return transform(lengths, lambda length: word.substr(lit(1), length))

    doc_stems = sample.select(
        "toxic", sort_array(flatten(transform("words", extract_stems))).alias("stems")
    )
    capped_stems = F.filter(
        "stems", lambda stem, i: ~stem.eqNullSafe(get("stems", i - WORDS_PER_STEM))
    )
    stems = doc_stems.select("toxic", explode(capped_stems).alias("stem"))
    counts = {label: count_if(col("toxic") == label) for label in n_docs}

    def indicates_class(label: bool) -> Column:
        return (
            counts[label] / n_docs[label]
            >= MIN_RATIO * counts[not label] / n_docs[not label]
        )

    def compute_g_term(label: bool) -> Column:
        expected = F.count("*") * n_docs[label] / sum(n_docs.values())
        return when(
            counts[label] > 0, 2 * counts[label] * log(counts[label] / expected)
        ).otherwise(0)

    return stems.groupBy("stem").agg(
        when(indicates_class(True), True)
        .when(indicates_class(False), False)
        .alias("toxic"),
        (compute_g_term(True) + compute_g_term(False)).alias("significance"),
    )


def _select_significant_stems(stem_stats: DataFrame) -> dict[bytes, bool]:
    """Map the most significant stems to their class labels. No selected stem is a prefix of another."""
    significant = stem_stats.dropna().filter(col("significance") >= MIN_SIGNIFICANCE)
    stems = {}
    for stem, label, _ in significant.orderBy(desc("significance"), desc("stem")).take(
        MAX_STEMS
    ):
        if not any(stem.startswith(other) or other.startswith(stem) for other in stems):
            stems[bytes(stem)] = label
    return stems


def _find_neutral_prefixes(
    stem_stats: DataFrame, stems: dict[bytes, bool]
) -> list[bytes]:
    """Return the stem prefixes that indicate neither class."""
    prefixes = {stem[:length] for stem in stems for length in STEM_BYTES}
    neutral_prefixes = stem_stats.filter(
        col("toxic").isNull() & col("stem").isin(prefixes)
    )
    return sorted(bytes(row.stem) for row in neutral_prefixes.collect())


def _estimate_gain_evidence(graded: DataFrame) -> np.ndarray:
    """Estimate each grade's toxic vs. non-toxic log-likelihood ratio. Smoothing shrinks rare grades towards zero."""
    counts = np.zeros((2, 2 * MAX_GAIN + 1))
    for toxic, grade, count in (
        graded.select("toxic", explode("grades"))
        .groupBy("toxic", "col")
        .count()
        .collect()
    ):
        counts[int(toxic), grade] = count
    if not counts.any(1).all():
        return np.zeros(counts.shape[1])
    ordinary, toxic = counts / counts.sum(1, keepdims=True) + 1 / counts.sum()
    evidence = np.log(toxic / ordinary)
    # Make the evidence non-decreasing in the gain, even for grades not seen in training.
    evidence[MAX_GAIN:] = np.maximum.accumulate(evidence[MAX_GAIN:])
    evidence[MAX_GAIN::-1] = np.minimum.accumulate(evidence[MAX_GAIN::-1])
    return evidence


def _compute_document_evidence(
    gain_evidence: np.ndarray, grades: pa.Array
) -> np.ndarray:
    """Return the greater of each document's total window evidence and its maximum subarray sum, on an arcsinh scale.

    The subarray sum is penalized for being the best of about n * n, so length alone cannot make a document toxic.
    """
    flat_grades, offsets = arrays.flatten_lists(grades)
    evidence = np.zeros(len(grades))
    for doc_index in np.flatnonzero(np.diff(offsets)):
        prefix_sums = np.cumsum(
            gain_evidence[flat_grades[offsets[doc_index] : offsets[doc_index + 1]]]
        )
        max_subarray_sum = (
            prefix_sums - np.minimum(np.minimum.accumulate(prefix_sums), 0)
        ).max()
        evidence[doc_index] = max(
            prefix_sums[-1], max_subarray_sum - 2 * np.log(len(prefix_sums) + 1)
        )
    return np.arcsinh(evidence)


def _calibrate(graded: DataFrame, gain_evidence: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to the toxic rate of all examples, grouped into a few thousand evidence bins."""
    with_evidence = with_arrow_columns(
        graded,
        lambda grades: [_compute_document_evidence(gain_evidence, grades)],
        "level double",
        "grades",
    )
    bins = with_evidence.groupBy(F.round("level", 2)).agg(
        avg(col("toxic").cast("int")), F.count("*")
    )
    # A pseudocount of two non-toxic documents prevents a model with no examples from flagging anything.
    evidence, toxic_rates, counts = np.array(
        [(0, 0, 2), *sorted(bins.collect())], float
    ).T
    return fit_logistic(
        np.column_stack([evidence, np.ones(len(evidence))]), toxic_rates, counts
    )
