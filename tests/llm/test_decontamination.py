import hashlib
import re

import pytest

from fundtrail.llm import queries
from fundtrail.llm.decontamination import find_contamination
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    lower_ascii,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG_BENCHMARK_ITEM = random_text(3, 2500)
BENCHMARK_ITEMS = [
    (9, random_text(1, 30)),
    (10, random_text(1, 20)),
    (10, random_text(1, 20)),
    (2, "Où est-il?"),
    (3, ""),
    (4, None),
    (None, "nameless item"),
    (5, "same " * 14),
    (6, LONG_BENCHMARK_ITEM),
]
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, f"🙂 {random_text(1, 30).upper().replace(' ', ' ,_')} {random_text(2, 50)}"),
    (21, random_text(1, 12)),
    (22, f"{random_text(2, 57)} où EST il"),
    (23, f"{random_text(2, 58)} où EST il"),
    (24, "OÙ est il, aoù est il, où est ils"),
    (25, f"{random_text(4, 200_000)} {random_text(1, 13)}"),
    (26, f"{LONG_BENCHMARK_ITEM} où est il {random_text(1, 30)}"),
    (None, "a nameless item"),
    (27, "où est il"),
    (27, "où est il"),
]


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = WORD_PATTERN.findall(lower_ascii(text))
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, text in docs:
        words = WORD_PATTERN.findall(lower_ascii(text))
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if source_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(source_id) for source_id in source_ids - {None}
                    )
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


@pytest.fixture(scope="module")
def found(spark):
    return find_contamination(
        make_docs_df(spark, DOCS), make_docs_df(spark, BENCHMARK_ITEMS, "item_id")
    ).collect()


def test_edge_cases_match_brute_force(found):
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in found
    ]
    assert_same_rows(actual, brute_force_contamination(DOCS, BENCHMARK_ITEMS))
    assert {
        row.doc_id: row.contaminated for row in found if row.doc_id in (22, 23)
    } == {22: True, 23: False}


def test_span_offsets_match_word_boundaries_in_original_text(found):
    for row in found:
        words = list(WORD_PATTERN.finditer(lower_ascii(row.text)))
        for span in row.hit_spans:
            assert (span.start, span.end) == (
                words[span.first_word].start(),
                words[span.end_word - 1].end(),
            )


def test_splitting_benchmark_across_automata_preserves_results(spark, found):
    items_df = make_docs_df(spark, BENCHMARK_ITEMS, "item_id")
    assert_same_rows(
        find_contamination(
            make_docs_df(spark, DOCS), items_df, max_pattern_bytes=150_000
        ),
        found,
    )


def test_matches_question_and_answer_columns_separately(spark):
    items_df = spark.createDataFrame(
        [(1, "what is it", "a thing")], "item_id long, question string, answer string"
    )
    docs_df = make_docs_df(spark, [(1, "A thing."), (2, "What is it?"), (3, "is it a")])
    result_df = find_contamination(
        docs_df, items_df, item_columns=("question", "answer")
    )
    assert_same_rows(result_df.select("doc_id", "n_hit"), [(1, 2), (2, 3), (3, 0)])


def test_handles_empty_inputs_and_column_name_collisions(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), make_docs_df(spark, BENCHMARK_ITEMS, "item_id")
        ).collect()
        == []
    )
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(1, "two words")]), "found", "n_hit", "item_ids"
    )
    (row,) = find_contamination(docs_df, make_docs_df(spark, [], "item_id")).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    assert_columns_untouched([row], "found")


def test_query_matches_brute_force(spark, sample_folder):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force_contamination(
            read_table_rows(sample_folder),
            read_table_rows(sample_folder, "benchmark", ("item_id", "text")),
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, sample_folder).drop("hit_spans"), expected
    )
