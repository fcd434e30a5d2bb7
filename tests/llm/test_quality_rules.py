import re
import time
from collections import Counter

from fundtrail.llm import queries
from fundtrail.llm.quality_rules import Rule, apply_rules, plan_cascade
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

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = random_text(1, 50)
# Each text is intentionally given the one defect that its rule detects.
FAILING_TEXTS = {
    "too_few_words": random_text(1, 49),
    "repeated_phrases": f"{random_text(2, 30)} {random_text(2, 30)}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "short_words": " ".join(chr(0x4E00 + i) for i in range(60)),
    "long_words": CLEAN_TEXT.replace(" ", "abcdefghijklmnopqrst "),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
}


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a b c",
        "a b c",
        "a\n \n \na\na \na\r\n\n\n<a>",
        random_text(1, 400_000, 60),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(None, text) for text in texts]), "kept", "n_words"
    )
    rows = apply_rules(docs_df, report=METRIC_COLUMNS).collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == list(
        map(brute_force, texts)
    )
    assert not any(row.kept for row in rows)
    assert_columns_untouched(rows)


def test_each_rule_rejects_its_failing_text(spark):
    rows = apply_rules(
        make_docs_df(spark, enumerate([CLEAN_TEXT, *FAILING_TEXTS.values()]))
    ).collect()
    assert [(row.kept, row.rejected_by) for row in rows] == [
        (True, None),
        *((False, name) for name in FAILING_TEXTS),
    ]


def test_cascade_orders_rules_by_marginal_rejections_per_cost_and_short_circuits(spark):
    def with_cpu_cost(seconds: float, predicate):
        def delayed_predicate(text):
            deadline = time.thread_time() + seconds
            while time.thread_time() < deadline:
                pass
            return predicate(text.n_words)

        return delayed_predicate

    rules = [
        Rule("slow", with_cpu_cost(0.2, lambda n_words: n_words < 90)),
        Rule("overlapping", with_cpu_cost(0.01, lambda n_words: n_words < 30)),
        Rule("different", with_cpu_cost(0.01, lambda n_words: n_words >= 90)),
        Rule("broad", with_cpu_cost(0.01, lambda n_words: n_words < 60)),
    ]
    docs_df = make_docs_df(
        spark, [(size, random_text(size, size)) for size in range(100)]
    )
    steps = plan_cascade(docs_df, rules, report=["n_words"])
    plan = [(step.rule.name, step.rejection_rate) for step in steps]
    assert plan == [
        ("broad", 0.6),
        ("different", 0.25),
        ("slow", 1.0),
        ("overlapping", 0.0),
    ]
    rejection_counts = Counter(
        row.rejected_by
        for row in apply_rules(docs_df, rules, report=["n_words"]).collect()
    )
    assert rejection_counts == {"broad": 60, "different": 10, "slow": 30}


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_keeps_high_quality_documents(
    spark, sample_folder
):
    result = queries.quality_rule_verdicts(spark, sample_folder).collect()
    metrics = [
        (doc_id, *brute_force(text)) for doc_id, text in read_table_rows(sample_folder)
    ]
    assert_same_rows(
        [row[:-1] for row in result],
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics],
    )
    quality_labels = dict(
        read_table_rows(sample_folder, "labels", ("doc_id", "quality"))
    )
    assert not any(row.kept for row in result if row.base_failed)
    assert all(
        row.kept
        for row in result
        if quality_labels.get(row.doc_id) == 1 and not row.base_failed
    )
