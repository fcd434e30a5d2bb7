import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm import arrays, word_codes
from fundtrail.llm.words import TokenizedTexts
from tests.llm.corpus import make_docs_df

FULL_CODEBOOK = pa.array(
    [str(number) for number in range(word_codes.MAX_CODED_WORDS)], pa.large_binary()
)


def assert_packing_preserves_word_ids(
    texts: list[str | None], codebook: pa.Array
) -> None:
    words = TokenizedTexts(pa.array(texts, pa.string()))
    data, byte_offsets = word_codes.packed(words, codebook)
    ids, word_offsets = word_codes.dictionary_encode_words(
        arrays.build_binary_array(data, byte_offsets[words.bounds])
    )
    assert np.array_equal(ids, words.ids) and np.array_equal(word_offsets, words.bounds)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(st.none() | st.text() | st.text("012 \n\x00é"), max_size=5),
    n_coded=st.integers(0, 300),
)
def test_packing_preserves_word_ids_for_any_codebook(texts, n_coded):
    assert_packing_preserves_word_ids(texts, FULL_CODEBOOK[:n_coded])


def test_codes_do_not_collide_with_each_other_or_literal_words():
    coded_words = " ".join(FULL_CODEBOOK.cast(pa.large_string()).to_pylist())
    short_words = " ".join(
        chr(first) + chr(second) for first in range(128) for second in range(128)
    )
    assert_packing_preserves_word_ids([coded_words, short_words], FULL_CODEBOOK)


def test_common_words_are_packed_into_one_byte(spark):
    codebook = word_codes.fit_codebook(
        make_docs_df(spark, [(1, "often\tseldom often"), (2, None)])
    )
    _, byte_offsets = word_codes.packed(
        TokenizedTexts(pa.array(["often unseen"])), codebook
    )
    assert codebook[0].as_py() == b"often" and np.diff(byte_offsets).tolist() == [
        1,
        len("unseen "),
    ]
