"""NumPy helpers for ragged arrays."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for every start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds `target_size` by at most one item."""
    for start, count in zip(*find_runs((np.cumsum(sizes) - sizes) // target_size)):
        yield slice(int(start), int(start + count))


def factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode rows by their bytes, returning a zero-based ID per row and the number of distinct rows."""
    row_type = pa.binary(rows.itemsize * math.prod(rows.shape[1:]))
    encoded = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    ).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with one step of the SplitMix64 generator. The mapping is bijective."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
