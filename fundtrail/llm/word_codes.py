"""Encode words as short byte codes, so two encoded sequences are equal if and only if their words are equal.

Codebook words take one to three bytes, and out-of-vocabulary words are stored as literals. Unlike general-purpose
compression, this works as well on a twenty-word string as on a long one, and strings can be compared without decoding.
"""

from functools import cache
from itertools import chain, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, split

from fundtrail.llm import arrays
from fundtrail.llm.frames import sample_documents
from fundtrail.llm.words import TokenizedTexts, byte_class, in_byte_class

MAX_CODED_WORDS = 2**17
# Sample size limits for fitting the codebook. The codebook affects only the length of the encoded strings.
SAMPLE_DOCS = 10_000
SAMPLE_BYTES = 8 * 2**20

# These bytes never occur in a valid UTF-8 word, so they can terminate an encoded word: a space follows each literal,
# and the others serve as the last byte of a code.
_TERMINATOR_BYTES = byte_class(rb"[\x20\x09-\x0D\xC0\xC1\xF5-\xFF]")


def fit_codebook(docs: DataFrame) -> pa.Array:
    """Return the most frequent words in a bounded sample, in code order."""
    sample_df = sample_documents(docs, SAMPLE_DOCS, SAMPLE_BYTES)
    counts_df = (
        sample_df.select(explode(split("text", r"[\x20\x09-\x0D]+")).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = (
        counts_df.orderBy(desc("count"), "word").limit(MAX_CODED_WORDS).toArrow()
    )
    return top_words["word"].combine_chunks().cast(pa.large_binary())


def packed(words: TokenizedTexts, codebook: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode whitespace-delimited words from valid UTF-8 text, returning the bytes and per-word offsets."""
    empty, space = pa.array([b"", b" "], pa.large_binary())
    codes = _generate_codes().take(pc.index_in(words.spellings, codebook))
    literals = pc.binary_join_element_wise(words.spellings, empty, space)
    return arrays.flatten_bytes(pc.coalesce(codes, literals).take(words.ids))


def dictionary_encode_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word IDs and per-string offsets for packed strings. IDs are equal if and only if the words are equal."""
    data, string_offsets = arrays.flatten_bytes(strings)
    word_offsets = np.append(
        0, np.flatnonzero(in_byte_class(data, _TERMINATOR_BYTES)) + 1
    )
    ids, _ = arrays.dictionary_encode(arrays.build_binary_array(data, word_offsets))
    return ids, word_offsets.searchsorted(string_offsets)


@cache
def _generate_codes() -> pa.Array:
    """Generate all byte codes, shortest first."""
    prefix_bytes = [value for value in range(256) if not _TERMINATOR_BYTES[value]]
    end_bytes = [
        value for value in range(256) if _TERMINATOR_BYTES[value] and value != ord(" ")
    ]
    codes = chain(
        product(end_bytes),
        product(prefix_bytes, end_bytes),
        product(prefix_bytes, prefix_bytes, end_bytes),
    )
    return pa.array(map(bytes, islice(codes, MAX_CODED_WORDS)), pa.large_binary())
