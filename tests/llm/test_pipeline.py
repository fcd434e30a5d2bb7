import pytest

import corpus_pipeline
from fundtrail.llm import queries
from fundtrail.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm import test_decontamination, test_near_duplicates, test_secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    random_text,
    read_table_rows,
    with_clashing_columns,
)


def test_each_stage_consumes_previous_stage_output(
    spark, sample_folder, library_tokenizer
):
    toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, sample_folder)
        .filter("predicted = 1")
        .collect()
    }
    docs = {
        doc_id: text
        for doc_id, text in read_table_rows(sample_folder)
        if doc_id not in toxic_ids
    }
    groups = test_near_duplicates.brute_force_near_duplicates(list(docs.items()), 5, 80)
    deduplicated_docs = [
        (doc_id, docs[doc_id]) for doc_id, *_, is_kept in groups if is_kept
    ]
    items = read_table_rows(sample_folder, "benchmark", ("item_id", "text"))
    clean_ids = [
        row[0]
        for row in test_decontamination.brute_force_contamination(
            deduplicated_docs, items
        )
        if not row[-1]
    ]
    masked_docs = {
        doc_id: test_secret_scan.brute_force_mask(docs[doc_id]) for doc_id in clean_ids
    }
    assert (
        toxic_ids
        and len(docs) > len(deduplicated_docs) > len(clean_ids)
        and any("[SECRET]" in text for text in masked_docs.values())
    )

    token_ids = {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in masked_docs.items()
    }
    expected = [
        (doc_id, len(tokens), tokens, True) for doc_id, tokens in token_ids.items()
    ]
    assert_same_rows(corpus_pipeline.run(spark, sample_folder), expected)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_stages_preserve_benign_rows_and_input_columns(spark, sample_folder, is_empty):
    # The password is a dummy value.
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "unnamed"),
        (20, "a password=abcdefgh"),
        (21, random_text(1, 100_000)),
    ]
    rows = [] if is_empty else rows
    clashing_columns = (
        "score",
        "is_toxic",
        "kept",
        "n_words",
        "contaminated",
        "secrets",
        "redacted_text",
        "token_ids",
    )
    docs_df = make_docs_df(spark, rows).selectExpr(
        "*", "cast(null AS string) AS lang", "cast(null AS long) AS n_chars"
    )
    docs_df = input_df = with_clashing_columns(docs_df, *clashing_columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_folder))
        assert docs_df.dtypes == input_df.dtypes
    expected = [
        (20, "a [SECRET]", 10) if doc_id == 20 else (doc_id, text, None)
        for doc_id, text in set(rows)
    ]
    assert_same_rows(docs_df.select("doc_id", "text", "n_chars"), expected)
    assert_columns_untouched(docs_df.collect(), *clashing_columns)
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, sample_folder)
    assert_same_rows(
        encoded_df.select("doc_id", "round_trips"), [(row[0], True) for row in expected]
    )
