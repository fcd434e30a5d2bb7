r"""Pre-tokenization: split texts into the pieces within which byte-level BPE applies merges.

The splits match the pattern below, but are computed for a whole chunk of texts by comparing adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from fundtrail.llm import arrays
from fundtrail.llm.words import CHARACTER_START, in_byte_class

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNICODE_PLANE_SIZE = 2**16


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Regex engines follow different Unicode versions, so the table is built with the engine that tokenizer files assume.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane_start in range(0, len(classes), _UNICODE_PLANE_SIZE):
        characters = (
            np.arange(plane_start, plane_start + _UNICODE_PLANE_SIZE, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        for char_class, negated_pattern in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (SPACE, r"\S+"),
        ):
            classes[
                _to_code_points(
                    normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                        characters
                    )
                )
            ] = char_class
    return classes


def find_piece_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    class_table: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the byte offsets of the pieces of the texts in `data`. Each special token occurrence is its own piece."""
    raw_bytes = data.tobytes()
    code_points = _to_code_points(raw_bytes.decode())
    char_offsets = np.append(
        np.flatnonzero(in_byte_class(data, CHARACTER_START)), len(data)
    )
    special_starts, special_ends = char_offsets.searchsorted(
        _find_special_tokens(raw_bytes, text_offsets, special_tokens)
    ).T

    # Pieces never cross a text or special token boundary.
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[
        np.concatenate(
            [char_offsets.searchsorted(text_offsets), special_starts, special_ends]
        )
    ] = True
    char_classes = class_table[code_points]
    is_split = is_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    leading_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_split[leading_spaces] = True
    is_split[leading_spaces + 1] = code_points[leading_spaces] != ord(" ")

    apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True

    is_split[
        arrays.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return char_offsets[is_split]


def _find_special_tokens(
    raw_bytes: bytes, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end byte offsets of the leftmost-longest special token matches within each text."""
    present_tokens = sorted(
        (token for token in special_tokens if token in raw_bytes), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_ranges = (
        zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        if present_tokens
        else ()
    )
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(raw_bytes, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
