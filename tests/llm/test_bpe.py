import hashlib
import os
import random
import string
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm import bpe, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"'''stdm  \n\t\r\x1c\x85  aab10½.!<|>é夏🙂",
    "re",
    "ve",
    "ll",
    "'S",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), st.text()
    ),
    max_size=6,
)


def reference_token_ids(tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_arbitrary_text_encoding_matches_reference_tokenizer(
    vocabulary, library_tokenizer, texts
):
    ids = bpe.encode_texts(vocabulary, pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library_tokenizer, texts)
    assert bpe.decode_ids(vocabulary, ids) == texts


def test_unicode_character_classes_match_reference_tokenizer(
    vocabulary, library_tokenizer
):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 13) if not 0xD800 <= cp < 0xE000
    ]
    texts = ["".join(f"{chr(cp)}'s  {chr(cp)}" for cp in code_points)]
    assert bpe.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == reference_token_ids(library_tokenizer, texts)


@pytest.mark.parametrize(
    "parts",
    [
        string.ascii_letters,
        "aab",
        "0001",
        ["-" * 31, "-", "=" * 9, "_"],
        ["ÃÂ" * 15, "Ã", "Â"],
        random_text(3, 200).split(),
    ],
    ids=["letters", "overlapping pairs", "digits", "rulers", "longest tokens", "words"],
)
def test_long_word_encoding_matches_reference_tokenizer(
    vocabulary, library_tokenizer, parts
):
    texts = [
        "".join(random.Random(size).choices(parts, k=size))
        for size in (3, 100, 385, 1000, 10_000)
    ]
    assert bpe.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == reference_token_ids(library_tokenizer, texts)


def test_edge_cases_round_trip(spark, vocabulary, library_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 400_000),
        random_text(2, 3000).replace(" ", ""),
        "a<|endoftext|> b",
        "one",
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "decoded_text",
    )
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert [row.token_ids for row in rows] == reference_token_ids(
        library_tokenizer, texts
    )
    assert all(
        row.decoded_text == (row.text or "") and row.n_tokens == len(row.token_ids)
        for row in rows
    )
    assert_columns_untouched(rows)
    assert (
        bpe.decode(
            bpe.encode(make_docs_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decode_handles_invalid_ids_and_truncated_characters(
    spark, vocabulary, library_tokenizer
):
    truncated_char_ids = reference_token_ids(library_tokenizer, ["🙂"])[0][:1]
    id_lists = [None, [], [64, None, -1, 10**6, 65], truncated_char_ids + [64]]
    decoded_df = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>"),
        vocabulary,
    )
    assert [row.decoded_text for row in decoded_df.collect()] == [
        "",
        "",
        "ab",
        library_tokenizer.decode(id_lists[-1]),
    ]


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # The input is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).first().decoded_text
        == "a�b"
    )


def test_special_token_matching_can_be_disabled():
    path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    plain_vocabulary = bpe.load_vocabulary(path, match_special_tokens=False)
    assert len(bpe.encode_texts(plain_vocabulary, pa.array(["<|endoftext|>"]))[0]) > 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, sample_folder, library_tokenizer):
    expected = []
    for doc_id, text in read_table_rows(sample_folder):
        (ids,) = reference_token_ids(library_tokenizer, [text])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library_tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, sample_folder), expected)
