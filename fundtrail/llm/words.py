"""Vectorized word tokenization on UTF-8 bytes, without creating a Python object per word."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from fundtrail.llm import arrays


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of the window starting at each position. Windows at the end of the array are truncated."""
    window_hashes = hashes.copy()
    for step in range(1, window_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes[:-step] += hashes[step:]
    return arrays.mix_hashes(window_hashes)


def pack_ngrams(ids: np.ndarray, starts: np.ndarray, ngram_size: int) -> pa.Array:
    """Pack the n-gram of word IDs at each start index into a fixed-width value that can be compared or sorted."""
    ngrams = np.empty((len(starts), ngram_size), np.int32)
    for step in range(ngram_size):
        ngrams[:, step] = ids[starts + step]
    return pa.Array.from_buffers(
        pa.binary(4 * ngram_size), len(starts), [None, pa.py_buffer(ngrams.reshape(-1))]
    )


class TokenizedTexts:
    """A text column tokenized into maximal runs of `word_bytes`, with words indexed across all texts.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` contains words `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE):
        self.data, self.text_bounds = arrays.flatten_bytes(texts)
        self.inside = in_byte_class(self.data, word_bytes)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return arrays.offsets_to_row_indices(self.bounds)

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, pa.Array]:
        return arrays.dictionary_encode(
            arrays.build_binary_array(
                self.data[self.inside], arrays.sizes_to_offsets(self.ends - self.starts)
            )
        )

    @property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word IDs, equal if and only if the words are equal. Valid only within this batch."""
        return self._numbered[0]

    @property
    def spellings(self) -> pa.Array:
        """The vocabulary of distinct words, indexed by `ids`."""
        return self._numbered[1]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        vocabulary = self.spellings.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` words that fits within a single text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def spaced(self, padding: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of all words, each followed by `padding` spaces."""
        offsets = arrays.sizes_to_offsets(self.ends - self.starts + padding)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - np.arange(1, padding + 1)[:, None]] = False
        padded = np.full(offsets[-1], ord(" "), np.uint8)
        padded[is_word_byte] = self.data[self.inside]
        return padded, offsets
