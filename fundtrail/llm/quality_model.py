"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labeling functions vote or abstain on each document. Expectation-maximization estimates their accuracies from
the overlap between their votes, as in Dawid and Skene (1979). The resulting posterior labels train a linear classifier
on hashed text features, which also scores the documents on which the labeling functions abstain or disagree.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundtrail.llm import arrays
from fundtrail.llm.frames import sample_documents, text_of, with_arrow_columns
from fundtrail.llm.linear import fit_sparse_logistic, sigmoid
from fundtrail.llm.measures import Measures
from fundtrail.llm.words import TokenizedTexts

GOOD, BAD = 1, -1
N_HASH_FEATURES = 2**18
# Maximum size of the classifier's training sample, in documents and bytes.
SAMPLE_DOCS = 5000
SAMPLE_BYTES = 8 * 2**20


class LabelingFunction(NamedTuple):
    """A heuristic that assigns `vote` to the texts for which `applies` is true and abstains otherwise."""

    name: str
    vote: int
    applies: Callable[[Measures], np.ndarray]


def _is_ratio_between(
    numerator: np.ndarray, low: float, high: float, denominator: np.ndarray
) -> np.ndarray:
    return (numerator > low * denominator) & (numerator <= high * denominator)


def _is_prose_like(measures: Measures) -> np.ndarray:
    return (measures.n_letters > 0.88 * measures.word_chars) & (
        measures.n_repeat_words <= 0.6 * measures.n_words
    )


LABELING_FUNCTIONS = (
    LabelingFunction(
        "few_distinct_words", BAD, lambda m: m.n_distinct_words**2 < m.n_words
    ),
    LabelingFunction("many_symbols", BAD, lambda m: m.n_symbols > 0.1 * m.n_words),
    LabelingFunction(
        "few_letters", BAD, lambda m: m.n_letters < 0.87 * m.word_chars - 10
    ),
    LabelingFunction("shouting", BAD, lambda m: m.n_capitals > 0.4 * m.n_letters + 5),
    LabelingFunction("repetitive", BAD, lambda m: m.n_repeat_words > 0.6 * m.n_words),
    LabelingFunction("no_sentences", BAD, lambda m: m.n_words > 80 * (m.n_stops + 1)),
    LabelingFunction(
        "sentences",
        GOOD,
        lambda m: _is_prose_like(m)
        & _is_ratio_between(m.n_stops, 0.02, 0.5, m.n_words),
    ),
    LabelingFunction(
        "sentence_case",
        GOOD,
        lambda m: _is_prose_like(m)
        & _is_ratio_between(m.n_capitals, 0, 0.1, m.n_letters),
    ),
    LabelingFunction(
        "varied", GOOD, lambda m: m.n_repeat_words + m.n_symbols < 0.2 * m.n_words
    ),
)


class LabelModel(NamedTuple):
    """The prior probability of a good document, and each labeling function's vote rate on good and bad documents."""

    good_share: float
    rates_on_good: np.ndarray
    rates_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes. Abstentions (0) count as evidence."""
        vote_log_ratio = np.log(self.rates_on_good / self.rates_on_bad)
        abstain_log_ratio = np.log((1 - self.rates_on_good) / (1 - self.rates_on_bad))
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + np.where(votes, vote_log_ratio, abstain_log_ratio).sum(1)
        )

    def accuracies(self, polarities: Sequence[int]) -> np.ndarray:
        """Return each labeling function's estimated accuracy when it does not abstain."""
        joint_good = self.good_share * self.rates_on_good
        joint_bad = (1 - self.good_share) * self.rates_on_bad
        return np.where(np.equal(polarities, GOOD), joint_good, joint_bad) / (
            joint_good + joint_bad
        )


class QualityModel(NamedTuple):
    labels: LabelModel
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_docs: int = SAMPLE_DOCS,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on at most `sample_docs` of them.

    The first step collects only the count of each vote pattern to the driver, which is at most
    2 ** len(labeling_functions) rows. If `docs` is empty, the model gives every text with words a score of 0.5.
    """

    def compute_votes(texts: pa.Array) -> list[pa.Array]:
        measures = Measures(texts)
        votes = np.column_stack(
            [lf.vote * lf.applies(measures) for lf in labeling_functions]
        )
        return [
            arrays.build_list_array(
                votes.reshape(-1), np.arange(len(texts) + 1) * len(labeling_functions)
            )
        ]

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return arrays.flatten_lists(table["votes"].combine_chunks())[0].reshape(
            -1, len(labeling_functions)
        )

    vote_patterns = (
        with_arrow_columns(
            docs.select("text"), compute_votes, "votes array<byte>", text_of()
        )
        .groupBy("votes")
        .count()
    )
    vote_patterns = vote_patterns.toArrow()
    label_model = fit_label_model(
        to_vote_matrix(vote_patterns), vote_patterns["count"].to_numpy()
    )

    fields = "votes array<byte>, slots array<int>, values array<float>"
    sample = sample_documents(docs, sample_docs, SAMPLE_BYTES)
    sample = with_arrow_columns(
        sample,
        lambda texts: [*compute_votes(texts), *_extract_feature_lists(texts)],
        fields,
        "text",
    )
    sample = (
        sample.selectExpr("xxhash64(text) AS lot", "votes", "slots", "values")
        .toArrow()
        .sort_by("lot")
    )
    (indices, offsets), (values, _) = (
        arrays.flatten_lists(sample[name].combine_chunks())
        for name in ("slots", "values")
    )
    targets = label_model.posterior(to_vote_matrix(sample))
    return QualityModel(
        label_model,
        fit_sparse_logistic(indices, values, offsets, targets, N_HASH_FEATURES),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality`, the predicted probability that the full text is good, and `kept`, true if it meets `threshold`.

    Null texts are treated as empty, and texts without words score 0. Each row is scored independently on its text,
    including duplicate rows and rows with null ids. Empty input gives empty output. Input columns with the same name
    as an output column are overwritten.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        indices, values, offsets = _extract_features(texts)
        logits = np.bincount(
            arrays.offsets_to_row_indices(offsets),
            weights.value[indices] * values,
            len(texts),
        )
        scores = sigmoid(logits) * (np.diff(offsets) > 0)
        return scores, scores >= threshold

    return with_arrow_columns(
        docs, score_texts, "quality double, kept boolean", text_of()
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, n_steps: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximization over vote patterns, weighted by their document `counts`.

    Initializing from the majority vote determines which of the two latent classes represents good documents.
    """
    order = np.lexsort(votes.T)
    votes, counts = votes[order], counts[order]
    posterior = sigmoid(votes.sum(1))
    for _ in range(n_steps):
        good_counts, bad_counts = counts * posterior, counts * (1 - posterior)
        vote_rates = (
            (class_counts @ (votes != 0) + 1) / (class_counts.sum() + 2)
            for class_counts in (good_counts, bad_counts)
        )
        model = LabelModel((good_counts.sum() + 1) / (counts.sum() + 2), *vote_rates)
        posterior = model.posterior(votes)
    return model


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR layout as (indices, values, offsets). Texts without words have no features.

    Each word contributes its hash, its first and last bytes, and whether it repeats the previous word. A feature's
    value is the square root of its frequency per word in the text.
    """
    words = TokenizedTexts(texts)
    is_run_start = arrays.run_start_mask(words.ids) | arrays.run_start_mask(
        words.owners
    )
    feature_groups = (
        words.hashes,
        words.data[words.starts],
        words.data[words.ends - 1],
        is_run_start,
    )
    hashes = [
        arrays.mix_hashes(values.astype(np.uint64) + np.uint64(256 * i))
        for i, values in enumerate(feature_groups)
    ]
    keys = np.sort(
        words.owners * N_HASH_FEATURES
        + (np.stack(hashes).view(np.int64) & (N_HASH_FEATURES - 1)),
        axis=None,
    )
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    row_indices, indices = np.divmod(keys[run_starts], N_HASH_FEATURES)
    values = np.sqrt(np.diff(run_starts, append=len(keys)) / words.counts[row_indices])
    return indices, values, row_indices.searchsorted(np.arange(len(texts) + 1))


def _extract_feature_lists(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    indices, values, offsets = _extract_features(texts)
    return arrays.build_list_array(indices, offsets), arrays.build_list_array(
        values.astype(np.float32), offsets
    )
