import math
from fractions import Fraction

import pytest

from fundtrail.llm import queries, token_lengths
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(random_text(size, size) for size in range(33)),
    random_text(0, 100_000),
]


def sorted_token_lengths(tokenizer, texts: list[str | None]) -> list[int]:
    return sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )


def brute_force_length_stats(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
        )
        for limit in set(lengths)
    ]


@pytest.fixture(scope="module")
def lengths(library_tokenizer) -> list[int]:
    return sorted_token_lengths(library_tokenizer, TEXTS)


@pytest.fixture(scope="module")
def sums(spark, vocabulary):
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(None, text) for text in TEXTS]),
        "n_tokens",
        "n_docs",
        "band",
    )
    return token_lengths.suffix_sums(
        token_lengths.length_histogram(docs_df, vocabulary), band_width=16
    )


def test_suffix_sums_match_brute_force(sums, lengths):
    assert_same_rows(sums, brute_force_length_stats(lengths))


def test_truncated_totals_for_limits_between_and_above_observed_lengths(sums, lengths):
    limits = [*range(150), 2048, 2**40]
    expected = [
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in limits
    ]
    assert_same_rows(token_lengths.truncated_totals(sums, limits), expected)


def test_quantiles_are_exact_at_ties(sums, lengths):
    ranks = {
        percent / 100: max(math.ceil(Fraction(percent, 100) * len(lengths)), 1)
        for percent in range(0, 101, 2)
    }
    expected = [(quantile, lengths[rank - 1]) for quantile, rank in ranks.items()]
    assert_same_rows(token_lengths.length_quantiles(sums, ranks), expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        token_lengths.suffix_sums(
            token_lengths.length_histogram(make_docs_df(spark, []), vocabulary)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_folder, library_tokenizer):
    lengths = sorted_token_lengths(
        library_tokenizer, [text for _, text in read_table_rows(sample_folder)]
    )
    assert_same_rows(
        queries.token_length_histogram(spark, sample_folder),
        brute_force_length_stats(lengths),
    )
