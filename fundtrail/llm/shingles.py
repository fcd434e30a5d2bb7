"""Executor-side helpers for near-duplicate search: shingle sets, sketches, and exact and bounded Jaccard similarity."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundtrail.llm import arrays
from fundtrail.llm.words import TokenizedTexts, rolling_hashes, pack_ngrams

HASHES_PER_HALF_KEY = 4
BITMAP_BITS_PER_SHINGLE = 4
# Candidate pairs are filtered in chunks whose bitmaps take about this many bytes.
_BITMAP_FILTER_BYTES = 2**23


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold, and the allowed false negative rate for pairs at that threshold."""

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-6

    @property
    def n_half_keys(self) -> int:
        """The number of half keys in each of the two groups. A pair is missed if either group has no matching key."""
        p_mismatch = 1 - (self.min_percent / 100) ** HASHES_PER_HALF_KEY
        return (
            math.ceil(math.log(self.miss_probability / 2, p_mismatch))
            if p_mismatch
            else 1
        )

    def reached(self, size_sums: np.ndarray, n_differing: np.ndarray) -> np.ndarray:
        """Check if two sets meet the Jaccard threshold, given their summed sizes and symmetric difference size."""
        return (size_sums > 0) & (
            100 * (size_sums - n_differing)
            >= self.min_percent * (size_sums + n_differing)
        )


class ShingleSets:
    """The distinct shingles of each text. `numbers` holds collision-free shingle ids, valid only within these texts."""

    def __init__(self, texts: pa.Array, size: int):
        self._words = TokenizedTexts(pc.ascii_lower(texts))
        self._size = size
        # Pad non-empty texts with fewer than `size` words to one full shingle.
        lengths = np.where(
            self._words.counts > 0, np.maximum(self._words.counts, size), 0
        )
        self._padded_bounds = arrays.sizes_to_offsets(lengths)
        counts = np.maximum(lengths - size + 1, 0)
        self._starts = arrays.concat_ranges(self._padded_bounds[:-1], counts)
        self._all_numbers, _ = arrays.dictionary_encode(
            pack_ngrams(self._padded(self._words.ids + 1), self._starts, size)
        )
        distinct = arrays.sorted_distinct(
            np.repeat(np.arange(len(texts)), counts) << 32 | self._all_numbers
        )
        self.owners = distinct >> 32
        self.numbers = distinct & 0xFFFFFFFF
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def _padded(self, word_values: np.ndarray) -> np.ndarray:
        padded = np.zeros(self._padded_bounds[-1], word_values.dtype)
        padded[arrays.concat_ranges(self._padded_bounds[:-1], self._words.counts)] = (
            word_values
        )
        return padded

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle in `numbers`, consistent across tasks."""
        hash_by_id = np.empty(len(self._starts), np.uint64)
        hash_by_id[self._all_numbers] = rolling_hashes(
            self._padded(self._words.hashes), self._size
        )[self._starts]
        return hash_by_id[self.numbers]


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    """Return each text's shingle count, SHA-256 digest (identifying exact duplicates), half keys and parity bitmap."""
    sets = ShingleSets(texts, similarity.shingle_words)
    hashes = sets.hashes()
    digests = [
        hashlib.sha256(text).digest()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    half_keys = _compute_half_keys(sets, hashes, 2 * similarity.n_half_keys)
    half_keys = arrays.build_list_array(
        half_keys.reshape(-1), np.arange(len(texts) + 1) * half_keys.shape[1]
    )
    return sets.sizes, digests, half_keys, _build_parity_bitmaps(sets, hashes)


def hash_lists(similarity: SimilarityConfig, texts: pa.Array) -> tuple[pa.Array]:
    """Return the hashes of each text's distinct shingles."""
    sets = ShingleSets(texts, similarity.shingle_words)
    return (
        arrays.build_list_array(
            sets.hashes().view(np.int64), arrays.sizes_to_offsets(sets.sizes)
        ),
    )


def _compute_half_keys(
    sets: ShingleSets, hashes: np.ndarray, n_keys: int
) -> np.ndarray:
    """Compute `n_keys` LSH half keys per text, each a hash of the key's index and a few MinHash values."""
    non_empty = np.flatnonzero(sets.sizes)
    starts = arrays.sizes_to_offsets(sets.sizes)[non_empty]
    values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers = arrays.mix_hashes(
        np.arange(1, n_keys * HASHES_PER_HALF_KEY + 1, dtype=np.uint64)
    ).astype(np.uint32)
    keys = np.zeros((len(sets.sizes), n_keys), np.uint64)
    permuted = np.empty_like(values)
    for key_index, key_multipliers in enumerate(
        (multipliers | np.uint32(1)).reshape(n_keys, -1)
    ):
        key = np.full(len(non_empty), key_index << 32, np.uint64)
        for multiplier in key_multipliers:
            key = arrays.mix_hashes(
                key
                + np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
            )
        keys[non_empty, key_index] = key
    return keys.view(np.int64)


def _build_parity_bitmaps(sets: ShingleSets, hashes: np.ndarray) -> pa.Array:
    """Build bitmaps by flipping one bit per shingle, so Hamming distance is a lower bound on symmetric difference size.

    This is the bitmap filter of Sandes, Teodoro and Melo (2020). Widths are powers of two, so a wider bitmap can be
    XOR-folded into the narrower bitmap of the same set.
    """
    widths = 2 ** np.ceil(
        np.log2(np.maximum(BITMAP_BITS_PER_SHINGLE * sets.sizes, 128))
    ).astype(np.int64)
    offsets = arrays.sizes_to_offsets(widths)
    flips = np.bincount(
        offsets[sets.owners] + (hashes.view(np.int64) & (widths[sets.owners] - 1)),
        minlength=offsets[-1],
    )
    return arrays.build_binary_array(
        np.packbits(flips.astype(np.uint8) & 1), offsets // 8
    )


def are_linked(
    similarity: SimilarityConfig, left: pa.Array, right: pa.Array
) -> tuple[np.ndarray]:
    """Check whether the exact Jaccard similarity of each pair of texts meets the threshold."""
    sets = ShingleSets(pa.concat_arrays([left, right]), similarity.shingle_words)
    pair_shingles = np.sort((sets.owners % len(left)) << 32 | sets.numbers)
    n_shared = np.bincount(
        pair_shingles[~arrays.run_start_mask(pair_shingles)] >> 32, minlength=len(left)
    )
    size_sums = sets.sizes.reshape(2, -1).sum(0)
    return (similarity.reached(size_sums, size_sums - 2 * n_shared),)


def screen_cells(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cell members in candidate pairs that pass the sketch filters. `asks` marks each pair's query document.

    Members must be sorted by `side`, and each is paired with those of earlier sides. A pair is pruned only if it is
    already in one component, shares no table key, also matches on an earlier left key, or is provably below threshold.
    """
    for batch in batches:
        members, offsets = batch["members"].flatten(), arrays.get_list_offsets(
            batch["members"]
        )
        sides, components, sizes = (
            members.field(name).to_numpy()
            for name in ("side", "component", "n_shingles")
        )
        keys = (
            members.field("half_keys")
            .flatten()
            .to_numpy()
            .reshape(-1, 2, similarity.n_half_keys)
        )
        bitmaps = members.field("bitmap")
        cell_indices = arrays.offsets_to_row_indices(offsets)
        key_indices = (
            keys[:, 0] == (batch["key"].to_numpy() >> 32)[cell_indices, None]
        ).argmax(1)
        is_side_start = arrays.run_start_mask(cell_indices) | arrays.run_start_mask(
            sides
        )
        n_candidates = (
            np.maximum.accumulate(np.where(is_side_start, np.arange(len(members)), 0))
            - offsets[cell_indices]
        )
        widths = pc.binary_length(bitmaps).to_numpy()

        is_query, is_candidate = np.zeros((2, len(members)), bool)
        for chunk in arrays.iter_bounded_slices(
            n_candidates * (widths + keys[0].nbytes), _BITMAP_FILTER_BYTES
        ):
            query_indices = np.repeat(
                np.arange(chunk.start, chunk.stop), n_candidates[chunk]
            )
            pairs = np.stack(
                [
                    query_indices,
                    arrays.concat_ranges(
                        offsets[cell_indices[chunk]], n_candidates[chunk]
                    ),
                ]
            )
            is_cross_component = components[pairs[0]] != components[pairs[1]]
            pairs = pairs[
                :,
                is_cross_component
                & similarity.reached(sizes[pairs].sum(0), np.ptp(sizes[pairs], 0)),
            ]
            key_matches = keys[pairs[0]] == keys[pairs[1]]
            pairs = pairs[
                :,
                (key_matches[:, 0].argmax(1) == key_indices[pairs[0]])
                & key_matches[:, 1].any(1),
            ]
            pairs = pairs[
                :,
                similarity.reached(
                    sizes[pairs].sum(0), _hamming_distances(bitmaps, widths, pairs)
                ),
            ]
            is_query[pairs[0]] = is_candidate[pairs[1]] = True
        columns = {
            "cell": batch["cell"].take(cell_indices),
            "doc_id": members.field("doc_id"),
            "component": components,
        }
        yield pa.record_batch({**columns, "asks": is_query}).filter(
            is_query | is_candidate
        )


def find_spanning_edges(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    """Compare each query document (`asks`) exactly with all other members and return one edge per component merge."""
    sets = ShingleSets(cell["text"].combine_chunks(), similarity.shingle_words)
    offsets = arrays.sizes_to_offsets(sets.sizes)
    components = cell["component"].to_numpy().copy()
    edges = []
    for query_index in np.flatnonzero(cell["asks"].to_numpy()):
        if np.all(components == components[query_index]):
            break
        in_query = np.zeros(len(sets.numbers), bool)
        in_query[sets.numbers[offsets[query_index] : offsets[query_index + 1]]] = True
        size_sums = sets.sizes + sets.sizes[query_index]
        is_similar = similarity.reached(
            size_sums, size_sums - 2 * arrays.row_sums(in_query[sets.numbers], offsets)
        )
        matched_components = np.setdiff1d(
            components[is_similar], components[query_index]
        )
        edges += [(components[query_index], other) for other in matched_components]
        components[np.isin(components, matched_components)] = components[query_index]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
    )


def _hamming_distances(
    bitmaps: pa.Array, widths: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distance of each pair of bitmaps after folding to the narrower width."""
    distances = np.zeros(pairs.shape[1], np.int64)
    width_pairs = widths[pairs[0]].astype(np.int64) << 32 | widths[pairs[1]]
    for width_pair in arrays.sorted_distinct(width_pairs):
        pair_indices = np.flatnonzero(width_pairs == width_pair)
        n_longs = min(width_pair >> 32, width_pair & 0xFFFFFFFF) // 8
        left, right = (
            arrays.flatten_bytes(bitmaps.take(indices))[0]
            .view(np.uint64)
            .reshape(len(pair_indices), -1, n_longs)
            for indices in pairs[:, pair_indices]
        )
        differing_bits = np.bitwise_xor.reduce(left, 1) ^ np.bitwise_xor.reduce(
            right, 1
        )
        distances[pair_indices] = np.bitwise_count(differing_bits).sum(1)
    return distances
