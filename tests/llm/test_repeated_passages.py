import hashlib

import pytest

from fundtrail.llm import queries
from fundtrail.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    random_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)

PASSAGE = random_text(1, 60)
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (100 - i, f"{random_text(i, i)}\n{PASSAGE}\t{random_text(-i, 9)}")
        for i in range(2, 70)
    ),
    *((200 + i, random_text(i, 300, n_distinct=2)) for i in range(30)),
    (-(2**63), random_text(1, 20)),
    (2**63 - 1, random_text(1, 19)),
    (300, PASSAGE.upper()),
    (301, f"{random_text(500, 400_000)} {random_text(500, 25)}"),
]


def brute_force_repeated_passages(docs: list[tuple], window: int) -> list[tuple]:
    seen_ngrams, results = set(), []
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return results


@pytest.mark.parametrize(
    "settings",
    [
        {"window": 20},
        {"window": 20, "probe_share": 1.0, "bucket_bytes": 8_000},
        {"window": 2, "probe_share": 1e-9},
    ],
    ids=["standard", "spread hot minimisers", "overfull buckets"],
)
def test_edge_cases_match_brute_force(spark, settings):
    result = remove_repeated_passages(
        make_docs_df(spark, DOCS), **{"bucket_bytes": 50_000, **settings}
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in result]
    assert_same_rows(actual, brute_force_repeated_passages(DOCS, settings["window"]))
    for row in result:
        assert sum(span.end - span.first for span in row.removed_spans) == row.n_removed
        assert all(
            span.end < next_span.first
            for span, next_span in zip(row.removed_spans, row.removed_spans[1:])
        )


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b d"),
        (2, "a"),
        (2, None),
        (None, "a b c"),
        (None, "x y"),
        (3, "x y"),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows), "repeats", "repeated", "first", "order", "n_words"
    )
    result = remove_repeated_passages(docs_df, window=2).collect()
    expected = [(1, "a b c"), (2, "d"), (3, "x y"), (None, "a b c"), (None, "x y")]
    assert_same_rows([(row.doc_id, row.kept_text) for row in result], expected)
    assert_columns_untouched(result, "repeats", "repeated", "first", "order")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_folder):
    results = brute_force_repeated_passages(read_table_rows(sample_folder), 20)
    expected = [
        (*fields, hashlib.sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in results
    ]
    assert_same_rows(queries.repeated_passage_removal(spark, sample_folder), expected)
