"""Vectorised word splitting and hashing for Arrow text batches, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Byte classes for `find_runs`: 0 for ASCII whitespace, which separates words, and 1 for everything else.
WORD_BYTE_CLASSES = np.array(
    [byte not in b" \t\n\v\f\r" for byte in range(256)], np.uint8
)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Runs(NamedTuple):
    """Byte ranges within `data`. The runs of text `i` have indices `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about `target_bytes` each, to bound memory in per-byte operations."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [0, *(np.flatnonzero(np.diff(ends // target_bytes)) + 1), len(texts)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield texts[start:stop]


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    target_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply `func` to each slice of `texts` and concatenate the results."""
    results = [func(chunk) for chunk in slices(texts, target_bytes)]
    return results[0] if len(results) == 1 else pa.concat_arrays(results)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, including the end offset. Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. This is the inverse of `get_text_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given sizes, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the indices 0, 1, ..., size - 1 for each group, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sum_groups(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum `values` between adjacent `offsets`, the last of which must be `len(values)`. Empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def find_runs(texts: pa.Array, byte_classes: np.ndarray = WORD_BYTE_CLASSES) -> Runs:
    """Find the maximal runs of bytes with the same non-zero class. By default, each run is a word."""
    data, offsets = get_text_buffers(texts)
    classes = byte_classes.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[run_indices]
    return Runs(
        data,
        starts,
        boundaries[run_indices + 1] - starts,
        np.searchsorted(starts, offsets),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are deterministic across machines and library versions."""
    return splitmix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_RATIO_64
    )


def hash_runs(runs: Runs) -> np.ndarray:
    """Compute a 64-bit hash of each full run, reading eight bytes at a time."""
    padded = np.concatenate([runs.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(runs.data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(runs.starts, runs.lengths)
    long_runs = np.flatnonzero(runs.lengths > 8)
    n_tail_chunks = (runs.lengths[long_runs] - 1) // 8
    run_indices = np.repeat(long_runs, n_tail_chunks)
    chunk_offsets = 8 * (indices_within_groups(n_tail_chunks) + 1)
    tail_hashes = hash_chunks(
        runs.starts[run_indices] + chunk_offsets,
        runs.lengths[run_indices] - chunk_offsets,
    )
    hashes[long_runs] += sum_groups(
        tail_hashes, sizes_to_offsets(n_tail_chunks), np.uint64
    )
    return hashes
