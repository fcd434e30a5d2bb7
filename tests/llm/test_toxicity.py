import random

import pytest

from fundtrail.llm import queries
from fundtrail.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

# Nonsense words used as placeholders for insults.
INSULTS = ("grumph", "Snorflax!", "blargwit")


def make_toxic_text(seed: int, n_words: int = 120) -> str:
    words = random_text(seed, n_words).split()
    rng = random.Random(seed)
    for index in rng.sample(range(n_words), n_words // 30):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            doc_id,
            make_toxic_text(doc_id) if doc_id % 5 == 0 else random_text(doc_id, 120),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(308)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = make_docs_df(
        spark, [*docs, *enumerate(EDGE_CASE_TEXTS, 300), docs[0], (None, "unnamed")]
    )
    return fit_toxicity(
        with_clashing_columns(docs, "toxic", "grades"), make_labels_df(spark, labels)
    )


def test_classifies_unseen_texts(spark, model):
    texts = [
        make_toxic_text(seed) if seed % 2 else random_text(seed, 120)
        for seed in range(1000, 1100)
    ]
    scored = score_toxicity(make_docs_df(spark, enumerate(texts)), model).collect()
    assert [row.is_toxic for row in scored] == [bool(row.doc_id % 2) for row in scored]


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = random_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {make_toxic_text(2, 600)}",
        make_toxic_text(3),
        make_toxic_text(3),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(None, text) for text in texts]), "score", "is_toxic"
    )
    scored = score_toxicity(docs_df, model).collect()
    assert [row.is_toxic for row in scored] == [False] * (len(EDGE_CASE_TEXTS) + 1) + [
        True
    ] * 3
    assert [row.score for row in scored[:3]] == [0, 0, 0] and scored[
        -1
    ].score == scored[-2].score <= 1
    assert_columns_untouched(scored)
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


def test_model_fit_on_empty_data_flags_nothing(spark):
    empty_model = fit_toxicity(make_docs_df(spark, []), make_labels_df(spark, []))
    assert (
        not score_toxicity(make_docs_df(spark, [(1, make_toxic_text(1))]), empty_model)
        .first()
        .is_toxic
    )


def test_query_recall_and_precision_on_held_out_set(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = dict(read_table_rows(folder, "labels", ("doc_id", "toxic")))
    scored = queries.toxicity_scores(spark, folder).collect()
    assert len(scored) == len(read_table_rows(folder))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.88
        and true_pos / (true_pos + false_pos) >= 0.85
    )
