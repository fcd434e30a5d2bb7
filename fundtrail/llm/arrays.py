"""Moving between Arrow columns and the flat numpy arrays that tasks compute on.

A ragged table is one flat array plus `bounds`, so that row `i` is `flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that each flat element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or booleans; 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(flat, bounds[filled], dtype=np.int64)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for each start and size, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in at least one of the half-open intervals."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; true for the first."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection on 64-bit integers in which every input bit moves every output bit."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column. A null has no bytes."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """`data[start:end]` for each start and end, which may overlap."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return build_binary_array(
        views.flatten().to_numpy(), sizes_to_offsets(ends - starts)
    )


def build_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a column of lists of numbers. A null list has no values."""
    return lists.flatten().to_numpy(), get_list_offsets(lists)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, equal exactly for equal values, and the distinct values in the order of the numbers."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to `limit` at most. A larger row is a run of its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end
