"""Byte-level BPE encoding and decoding, with merge rounds vectorized across words."""

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundtrail.llm import arrays
from fundtrail.llm.frames import text_of, with_arrow_columns
from fundtrail.llm.pretokenize import character_classes, find_piece_offsets

NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """A byte-level BPE tokenizer stored as arrays. Its size, a few megabytes, depends only on the tokenizer file."""

    tokens: pa.Array  # token id -> bytes
    byte_ids: np.ndarray  # byte value -> token id
    pair_keys: (
        np.ndarray
    )  # sorted merge keys (`left * len(tokens) + right`), followed by a max-value sentinel
    pair_ranks: np.ndarray  # merge rank of each entry in `pair_keys`
    merged_ids: np.ndarray  # merge rank -> resulting token id
    specials: dict[bytes, int]
    classes: np.ndarray


def load_vocabulary(path: str | Path, match_special_tokens: bool = True) -> Vocabulary:
    """Load a byte-level BPE file in the `tokenizers` library format. The file is only needed on the driver.

    If `match_special_tokens` is false, special token strings are encoded as ordinary text. Raises `ValueError` if
    the file uses settings that this encoder does not support.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_config(config)
    ids = config["model"]["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
        .reshape(-1, 3)
        .T
    )
    alphabet = _build_byte_alphabet()
    byte_decoder = {ord(character): value for value, character in enumerate(alphabet)}
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in ids.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in special_tokens.items()}
    tokens = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )

    # Each round merges all occurrences of a word's lowest-ranked pair, which is only valid if that cannot create a lower-ranked one.
    creation_ranks = np.full(len(tokens), -1)
    np.maximum.at(creation_ranks, merged, np.arange(len(merged)))
    if np.any(
        np.maximum(creation_ranks[left], creation_ranks[right])
        >= np.arange(len(merged))
    ):
        raise ValueError(
            "The tokenizer has a merge that ranks before the merge of one of its parts"
        )

    keys = left * len(tokens) + right
    ranks = np.argsort(keys)
    return Vocabulary(
        tokens=tokens,
        byte_ids=np.array([ids[character] for character in alphabet], np.int32),
        pair_keys=np.append(keys[ranks], np.iinfo(np.int64).max),
        pair_ranks=np.append(ranks, NO_MERGE).astype(np.int32),
        merged_ids=merged.astype(np.int32),
        specials=special_tokens if match_special_tokens else {},
        classes=character_classes(),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` and add `token_ids` and `n_tokens`. Inserts no extra tokens and requires no shuffle.

    Null or empty text produces no tokens. Rows are encoded independently, regardless of length, other columns or
    duplicates, and empty input produces empty output. Existing columns with the output names are overwritten.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = encode_texts(Vocabulary(*broadcast_vocab.value), texts)
        return ids, ids.value_lengths()

    return with_arrow_columns(
        docs, encode_batch, "token_ids array<int>, n_tokens long", text_of()
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the same `n_tokens` column as `encode` without building `token_ids`."""
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def count_batch(texts: pa.Array) -> tuple[np.ndarray]:
        encodings, piece_indices, offsets = _encode_pieces(
            Vocabulary(*broadcast_vocab.value), texts
        )
        return (
            arrays.row_sums(
                encodings.value_lengths().to_numpy()[piece_indices], offsets
            ),
        )

    return with_arrow_columns(docs, count_batch, "n_tokens long", text_of())


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded_text` column, including special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped. Invalid UTF-8, such as a
    truncated multi-byte character, is replaced with U+FFFD.
    """
    broadcast_vocab = _broadcast_vocabulary(df, vocabulary)
    return with_arrow_columns(
        df,
        lambda ids: [decode_ids(Vocabulary(*broadcast_vocab.value), ids)],
        "decoded_text string",
        col("token_ids"),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` followed by `decode`, using one Python worker per task instead of two."""
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def round_trip_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array, list[str]]:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        ids = encode_texts(local_vocab, texts)
        return ids, ids.value_lengths(), decode_ids(local_vocab, ids)

    return with_arrow_columns(
        docs,
        round_trip_batch,
        "token_ids array<int>, n_tokens long, decoded_text string",
        text_of(),
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode a batch of texts into token id lists. This is the executor-side step of `encode`."""
    encodings, piece_indices, offsets = _encode_pieces(vocabulary, texts)
    ids, id_offsets = arrays.flatten_lists(encodings.take(piece_indices))
    return arrays.build_list_array(ids, id_offsets[offsets])


def decode_ids(vocabulary: Vocabulary, token_ids: pa.Array) -> list[str]:
    """Decode a batch of token id lists into strings. This is the executor-side step of `decode`."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    offsets = arrays.get_list_offsets(token_ids)
    is_unknown = (ids < 0) | (ids >= len(vocabulary.tokens))
    data, byte_offsets = arrays.flatten_bytes(
        vocabulary.tokens.take(pa.array(ids, mask=is_unknown))
    )
    return [
        text.decode(errors="replace")
        for text in arrays.build_binary_array(data, byte_offsets[offsets]).to_pylist()
    ]


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    # Broadcast a plain tuple so executors can unpickle it without this package installed.
    return df.sparkSession.sparkContext.broadcast(tuple(vocabulary))


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode mapping: visible bytes map to themselves, others to successive code points from U+0100."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(value if value in visible_bytes else next(fallback_code_points))
        for value in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


def _encode_pieces(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the encodings of the distinct pieces, each piece's index into them, and each text's piece offsets."""
    data, text_offsets = arrays.flatten_bytes(texts)
    piece_offsets = find_piece_offsets(
        data, text_offsets, vocabulary.classes, vocabulary.specials
    )
    # Prepend the special tokens so they get the first dictionary indices and can be excluded from merging.
    special_tokens = pa.array(list(vocabulary.specials), pa.large_binary())
    piece_indices, distinct_pieces = arrays.dictionary_encode(
        pa.concat_arrays(
            [special_tokens, arrays.build_binary_array(data, piece_offsets)]
        )
    )
    special_ids = pa.array(
        [[token_id] for token_id in vocabulary.specials.values()], pa.list_(pa.int32())
    )
    encodings = pa.concat_arrays(
        [special_ids, _apply_merges(vocabulary, distinct_pieces[len(special_tokens) :])]
    )
    return (
        encodings,
        piece_indices[len(special_tokens) :],
        piece_offsets.searchsorted(text_offsets),
    )


def _lookup_merge_ranks(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the merge rank of each symbol pair, using one binary search per distinct pair."""
    pair_indices, keys = arrays.dictionary_encode(
        pa.array(left.astype(np.int64) * len(vocabulary.tokens) + right)
    )
    keys = keys.to_numpy()
    positions = vocabulary.pair_keys.searchsorted(keys)
    return np.where(
        vocabulary.pair_keys[positions] == keys,
        vocabulary.pair_ranks[positions],
        NO_MERGE,
    )[pair_indices]


def _apply_merges(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return each word's token ids. Each round merges every active word's lowest-ranked pair, plus independent pairs in long words.

    `symbols` holds the concatenated active words, `ranks` the merge rank of each symbol and its successor, and
    `byte_offsets` the start of each symbol. Fully merged words are moved from these arrays to `result`.
    """
    data, word_offsets = arrays.flatten_bytes(words)
    is_word_boundary = np.zeros(len(data) + 1, bool)
    is_word_boundary[word_offsets] = True
    result = np.full(len(data), -1, np.int32)
    symbols = vocabulary.byte_ids[data]
    byte_offsets = np.arange(len(data))
    ranks = np.full(len(data), NO_MERGE, np.int32)
    is_new = np.ones(len(data), bool)
    max_token_length = pc.max(pc.binary_length(vocabulary.tokens)).as_py()
    while len(symbols):
        is_word_start = is_word_boundary[byte_offsets]
        changed_idx = np.flatnonzero((is_new[:-1] | is_new[1:]) & ~is_word_start[1:])
        ranks[changed_idx] = _lookup_merge_ranks(
            vocabulary, symbols[changed_idx], symbols[changed_idx + 1]
        )
        word_starts = np.flatnonzero(is_word_start)
        word_lengths = np.diff(word_starts, append=len(symbols))
        min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), word_lengths)
        is_active = min_ranks != NO_MERGE
        finished_idx = np.flatnonzero(~is_active)
        result[byte_offsets[finished_idx]] = symbols[finished_idx]

        is_candidate = is_active & (ranks == min_ranks)
        if word_lengths.max() > 3 * max_token_length:
            is_candidate |= _find_independent_merges(ranks, max_token_length)
        merge_idx = _select_non_overlapping_pairs(np.flatnonzero(is_candidate))
        symbols[merge_idx] = vocabulary.merged_ids[ranks[merge_idx]]
        ranks[merge_idx] = NO_MERGE
        is_new = np.zeros(len(symbols), bool)
        is_new[merge_idx] = True
        is_active[merge_idx + 1] = False
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        byte_offsets = byte_offsets[active_idx]
        ranks = ranks[active_idx]
        is_new = is_new[active_idx]
    token_starts = np.flatnonzero(result >= 0)
    return arrays.build_list_array(
        result[token_starts], token_starts.searchsorted(word_offsets)
    )


def _find_independent_merges(ranks: np.ndarray, max_token_length: int) -> np.ndarray:
    """Return a mask of the pairs that can merge early because no lower-ranked merge can consume their symbols.

    A competing token would have to grow from a lower-ranked pair within `max_token_length` positions. Overlapping
    identical pairs, as in `aaa`, are excluded: which of them merge depends on where their run eventually starts.
    """
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), max_token_length)),
        1,
        constant_values=NO_MERGE,
    )
    local_mins = np.repeat(
        np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]]),
        max_token_length,
    )[: len(ranks)]
    is_run_start = np.append(arrays.run_start_mask(ranks), True)
    return (
        (ranks == local_mins)
        & (ranks != NO_MERGE)
        & is_run_start[:-1]
        & is_run_start[1:]
    )


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair, starting with the first, from each run of consecutive positions, as in `aaaa`."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(arrays.run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]
