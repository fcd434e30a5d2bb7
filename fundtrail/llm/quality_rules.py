"""Heuristic quality rules, run as a cascade that short-circuits at the first rule to reject a document."""

import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from fundtrail.llm.frames import (
    sample_documents,
    iter_chunks,
    text_of,
    with_arrow_columns,
)
from fundtrail.llm.measures import Measures

SAMPLE_DOCS = 2000
SAMPLE_BYTES = 16 * 2**20


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], np.ndarray]


class CascadeStep(NamedTuple):
    """A rule in the cascade, with its cost per document and its rejection rate among the documents that reach it."""

    rule: Rule
    seconds: float
    rejection_rate: float


RULES = (
    Rule("too_few_words", lambda m: m.n_words < 50),
    Rule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("many_symbols", lambda m: 100 * m.n_symbols > 25 * m.n_words),
    Rule("short_words", lambda m: m.word_chars < 2 * m.n_words),
    Rule("long_words", lambda m: m.word_chars > 20 * m.n_words),
    Rule("mostly_capitals", lambda m: 100 * m.n_capitals > 60 * m.n_letters),
    Rule("few_letters", lambda m: 100 * m.n_letters < 50 * m.word_chars),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """Add `kept`, true if the text passes every rule, and `rejected_by`, the name of the first rule to reject it.

    Rules run in the order chosen by `plan_cascade`. The order affects runtime and which rejecting rule is reported,
    but never `kept`. The `Measures` named in `report` are added as columns, including for rejected documents.

    Null or empty texts have no words and are rejected as too short; long texts are not truncated. Each row is evaluated
    independently on its text, including duplicate rows and rows with null ids. Empty input gives empty output. Input
    columns with the same name as an output column are overwritten.
    """
    order = [step.rule for step in plan_cascade(docs, rules, report, sample_docs)]
    fields = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_arrow_columns(
        docs, partial(_run_cascade, order, report), fields, text_of()
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_docs: int = SAMPLE_DOCS,
) -> list[CascadeStep]:
    """Profile each rule on a sample of at most `sample_docs` documents, and order the rules by rejections per second.

    Rules overlap, so each rejection rate counts only the documents that passed the earlier rules. Ties preserve the
    input order.
    """
    profiles = sample_documents(docs, sample_docs, SAMPLE_BYTES).mapInArrow(
        partial(_profile_rules, rules, report),
        "verdicts array<boolean>, seconds array<double>",
    )
    total_seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    patterns = (
        profiles.groupBy("verdicts")
        .agg(count("*").alias("n_docs"), total_seconds.alias("seconds"))
        .collect()
    )
    shape = len(patterns), len(rules)
    rejections = np.array([pattern.verdicts for pattern in patterns], bool).reshape(
        shape
    )
    remaining_counts = np.array([pattern.n_docs for pattern in patterns], float)
    costs = np.array([pattern.seconds for pattern in patterns]).reshape(shape).sum(
        0
    ) / max(remaining_counts.sum(), 1)

    steps = []
    remaining_rules = list(range(len(rules)))
    while remaining_rules:
        rejection_rates = remaining_counts @ rejections / max(remaining_counts.sum(), 1)
        best_index = max(
            remaining_rules,
            key=lambda i: (rejection_rates[i] / max(costs[i], 1e-12), -costs[i]),
        )
        steps.append(
            CascadeStep(
                rules[best_index],
                float(costs[best_index]),
                float(rejection_rates[best_index]),
            )
        )
        remaining_rules.remove(best_index)
        remaining_counts = remaining_counts * ~rejections[:, best_index]
    return steps


def _get_reported_measures(
    measures: Measures, report: Sequence[str]
) -> dict[str, np.ndarray]:
    return {name: getattr(measures, name) for name in report}


def _profile_rules(
    rules: Sequence[Rule], report: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each rule's result and CPU time per text, excluding the time spent computing the reported measures."""
    for (texts,) in iter_chunks(batch.columns for batch in batches):
        precomputed = _get_reported_measures(Measures(texts), report)
        rejections = np.zeros((len(texts), len(rules)), bool)
        seconds = np.zeros((len(texts), len(rules)))
        for i, rule in enumerate(rules):
            start_time = time.thread_time()
            rejections[:, i] = rule.rejects(Measures(texts, **precomputed))
            seconds[:, i] = (time.thread_time() - start_time) / len(texts)
        columns = pa.array(rejections.tolist(), pa.list_(pa.bool_())), pa.array(
            seconds.tolist(), pa.list_(pa.float64())
        )
        yield pa.record_batch(list(columns), ["verdicts", "seconds"])


def _run_cascade(order: Sequence[Rule], report: Sequence[str], texts: pa.Array) -> list:
    measures = Measures(texts)
    reported_measures = _get_reported_measures(measures, report)
    rejected_by = np.full(len(texts), None)
    remaining_rows = np.arange(len(texts))
    for rule in order:
        is_rejected = rule.rejects(measures)
        rejected_by[remaining_rows[is_rejected]] = rule.name
        measures = measures.of_rows(~is_rejected)
        remaining_rows = remaining_rows[~is_rejected]
    return [
        *reported_measures.values(),
        np.isin(np.arange(len(texts)), remaining_rows),
        rejected_by,
    ]
