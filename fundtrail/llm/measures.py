"""Per-text statistics used by the quality rules and weak labeling functions."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from fundtrail.llm import arrays
from fundtrail.llm.words import TokenizedTexts, byte_class, in_byte_class, pack_ngrams

REPEAT_WINDOW = 3

_WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_UPPERCASE = byte_class(rb"[A-Z]")
_LETTER = byte_class(rb"[A-Za-z\xC3-\xFF]")
_SENTENCE_END = byte_class(rb"[.!?]")
_NON_NEWLINE = byte_class(rb"[^\n]")


class Measures:
    """Lazily computed statistics for a batch of texts, with one value per text. Nulls are treated as empty.

    Words are separated by ASCII whitespace.
    """

    def __init__(self, texts: pa.Array, **precomputed: np.ndarray):
        self.texts = texts
        vars(self).update(precomputed)

    def of_rows(self, mask: np.ndarray) -> "Measures":
        """Return the measures for the rows selected by `mask`, reusing any values already computed."""
        if mask.all():
            return self
        precomputed = {
            name: values[mask]
            for name, values in vars(self).items()
            if isinstance(values, np.ndarray)
        }
        return Measures(self.texts.filter(mask), **precomputed)

    def _count_bytes(self, lookup_table: bytes) -> np.ndarray:
        data, offsets = arrays.flatten_bytes(self.texts)
        return arrays.row_sums(in_byte_class(data, lookup_table), offsets)

    @cached_property
    def words(self) -> TokenizedTexts:
        return TokenizedTexts(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        distinct_keys = arrays.sorted_distinct(self.words.owners << 32 | self.words.ids)
        return np.bincount(distinct_keys >> 32, minlength=len(self.texts))

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return self._count_bytes(_WORD_CHARACTER)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count_bytes(_SYMBOL)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count_bytes(_UPPERCASE)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Number of ASCII letters and characters from U+00C0 up, so non-Latin scripts are not treated as noise."""
        return self._count_bytes(_LETTER)

    @cached_property
    def n_stops(self) -> np.ndarray:
        """Number of sentence-ending punctuation marks."""
        return self._count_bytes(_SENTENCE_END)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        lines = TokenizedTexts(self.texts, _NON_NEWLINE)
        has_word = self.words.starts.searchsorted(
            lines.ends
        ) > self.words.starts.searchsorted(lines.starts)
        line_keys = np.sort(lines.owners[has_word] << 32 | lines.ids[has_word])
        return np.bincount(
            line_keys[~arrays.run_start_mask(line_keys)] >> 32,
            minlength=len(self.texts),
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a trigram that repeats within the text, including its first occurrence."""
        words = self.words
        starts = words.window_starts(REPEAT_WINDOW)
        ngram_ids, _ = arrays.dictionary_encode(
            pack_ngrams(words.ids, starts, REPEAT_WINDOW)
        )
        # Sorting by n-gram and then by position makes occurrences within the same text adjacent.
        sorted_keys = np.sort(ngram_ids.astype(np.int64) << 32 | starts)
        starts = sorted_keys & 0xFFFFFFFF
        repeat_indices = np.flatnonzero(
            ~arrays.run_start_mask(sorted_keys >> 32)
            & ~arrays.run_start_mask(words.owners[starts])
        )
        repeat_starts = starts[np.concatenate([repeat_indices - 1, repeat_indices])]
        return arrays.row_sums(
            arrays.covered(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW),
            words.bounds,
        )
