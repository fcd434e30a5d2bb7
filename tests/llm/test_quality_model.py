import numpy as np
import pytest

from fundtrail.llm import queries
from fundtrail.llm.quality_model import fit_label_model, fit_quality, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    random_text,
    read_table_rows,
    with_clashing_columns,
)


def good(seed: int, n_sentences: int = 10) -> str:
    return " ".join(
        f"{random_text(seed * 1000 + i, 10).capitalize()}." for i in range(n_sentences)
    )


def junk(seed: int, n_sentences: int = 10) -> str:
    # Intentionally corrupt the text to produce a low-quality document.
    text = good(seed, n_sentences)
    return text.replace(" ", "### ") if seed % 2 else text.upper().replace(" ", "!! ")


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    polarities = np.array([1, 1, -1, -1, -1])
    is_good = rng.random((100_000, 1)) < 0.8
    vote_mask = rng.random((100_000, 5)) < np.where(
        is_good, [0.9, 0.6, 0.02, 0.2, 0.1], [0.1, 0.3, 0.6, 0.9, 0.3]
    )
    model = fit_label_model(
        *np.unique(polarities * vote_mask, axis=0, return_counts=True)
    )
    accuracies = (vote_mask & (is_good == (polarities == 1))).sum(0) / vote_mask.sum(0)
    assert model.accuracies(polarities) == pytest.approx(accuracies, abs=0.01)
    assert model.good_share == pytest.approx(0.8, abs=0.01)


def test_scores_edge_cases_and_unseen_documents(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(good, range(150)),
        *map(junk, range(40)),
    ]
    model = fit_quality(
        with_clashing_columns(
            make_docs_df(spark, enumerate(train_texts)), "votes", "lot"
        )
    )
    test_texts = [
        None,
        "",
        good(500),
        good(500),
        good(501, 20_000),
        junk(502),
        junk(503),
        f"{good(504)} {junk(505, 2000)}",
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(None, text) for text in test_texts]), "quality", "kept"
    )
    scored = score_quality(docs_df, model).collect()
    assert [row.kept for row in scored] == [
        False,
        False,
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        scored[0].quality == scored[1].quality == 0
        and scored[2].quality == scored[3].quality
    )
    assert_columns_untouched(scored)


def test_handles_empty_inputs(spark):
    empty_model = fit_quality(make_docs_df(spark, []))
    assert score_quality(make_docs_df(spark, []), empty_model).collect() == []
    assert (
        score_quality(make_docs_df(spark, [(1, "a text")]), empty_model).first().quality
        == 0.5
    )


def test_query_agrees_with_held_out_labels(spark, sample_folder):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, sample_folder).collect()
    }
    labels = read_table_rows(sample_folder, "labels", ("doc_id", "quality"))
    assert (
        np.mean([predictions[doc_id] for doc_id, quality in labels if quality == 1])
        >= 0.99
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, quality in labels if quality == 0])
        <= 0.1
    )
