import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm import queries, trigrams
from fundtrail.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

# All credentials below are fake test data.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X1" * 8
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"🙂é PassWord = 'abcdef' and {ACCESS}, api_key:{HEX}﻿ APIKEY\"=abc.def",
    f"token=abcde token=token: abcdefgh {HEX[:23]} {ACCESS[:19]} toKen=abcdefgh secret\n=abcdefgh",
    f"{HEX}{ACCESS}",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'Z' * 36} xoxb-{'0-' * 8} eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} ftp://someone:madeup@example.org",
    *(f"{'İ' * offset}passwd=abcdef" for offset in range(248, 260)),
    f"{random_text(1, 200_000)} secret: abcdef",
    f"é token=abcdef {HEX} " * 20_000,
]


def brute_force_secrets(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def brute_force_mask(text: str | None) -> str | None:
    parts, cursor = [], 0
    for _, start, end in brute_force_secrets(text):
        if start >= cursor:
            parts += [text[cursor:start], "[SECRET]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def satisfies(term: str | trigrams.TrigramQuery, text: str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        satisfies(subterm, text) for subterm in term.terms
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *enumerate(TEXTS),
        (8, TEXTS[8]),
        (8, "clean"),
        (None, ACCESS),
        (None, "clean"),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows),
        "candidate",
        "key",
        "names",
        "secrets",
        "redacted_text",
    )
    redacted_rows = redact_secrets(docs_df).collect()
    assert_same_rows([row[:2] for row in redacted_rows], rows)
    for row in redacted_rows:
        assert list(map(tuple, row.secrets)) == brute_force_secrets(row.text)
        assert row.redacted_text == brute_force_mask(row.text)
    assert {secret.kind for row in redacted_rows for secret in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert brute_force_secrets(TEXTS[9]) == []
    assert_columns_untouched(redacted_rows, "candidate", "key", "names")


@pytest.mark.parametrize(
    ("pattern", "needed"),
    [
        ("AKIA[A-Z0-9]{16,}", {"aki", "kia"}),
        ("ab[cd]e+.*xyz", {"abc", "abd", "xyz"}),
        ("[0-9a-f]{24,}", set()),
        ("abc|x", set()),
        ("(abc)*", set()),
        ("[^a]bc", set()),
        (r"abc\p{L}", set()),
        ("[a[b]]cde", set()),
    ],
)
def test_regex_to_query_extracts_only_required_trigrams(pattern, needed):
    assert trigrams.regex_to_query(pattern).trigrams() == needed


ATOMS = st.sampled_from(
    ["a", "B", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\d", "é"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{2,5}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None)
@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    assert satisfies(
        trigrams.regex_to_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True)),
    )


def test_sharded_full_index_supports_new_rules_and_prunes_candidates(spark):
    docs_df = make_docs_df(
        spark, enumerate(["PIN 1234", "pin", "é in 5", "spin 77", None])
    )
    index = trigrams.build_index(docs_df, docs_per_shard=2)
    rule = SecretRule("pin", r"(?i)\bpin \d+")
    assert (
        trigrams.search_index(
            index, {"pin": trigrams.regex_to_query(rule.pattern)}
        ).count()
        == 2
    )
    secrets_df = find_secrets(docs_df, [rule], index).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert_same_rows(secrets_df, [(0, "pin", 0, 8)])


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, sample_folder):
    expected = []
    for doc_id, text in read_table_rows(sample_folder):
        spans = [":".join(map(str, span)) for span in brute_force_secrets(text)]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        base_spans = ",".join(
            span for span in spans if span.startswith(("assign", "access", "hex"))
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                ",".join(spans),
            )
        )
    result_df = queries.secret_spans(spark, sample_folder)
    assert_same_rows(result_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
