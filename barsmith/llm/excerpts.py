"""Split texts into excerpts so that identical byte windows get the same key regardless of position.

Each window selects an anchor (minimizer), a substring of half its length, based only on its own bytes (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Adjacent windows usually select the same
anchor. An excerpt is a run of windows that share an anchor, keyed by the anchor's hash.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barsmith.llm.arrays import concat_ranges, splitmix64

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WINDOWS = 1 << 15
_OFFSET_BITS = np.uint64(0xFFFF)


class Excerpts(NamedTuple):
    """Runs of `windows` consecutive windows from each of `starts`. `leads` is the byte offset from start to anchor."""

    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Excerpts":
        return Excerpts(*(column[indices] for column in self))


def max_excerpt_bytes(length: int) -> int:
    """Return the maximum number of bytes spanned by windows that share an anchor."""
    return 2 * length - length // 2


class TextBlock:
    """The concatenated UTF-8 bytes of several texts, viewed as sliding windows of `length` bytes."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.anchor_bytes = length // 2
        self.max_windows = length - self.anchor_bytes + 1
        self.bounds = np.cumsum([0, *map(len, texts)])
        padded = b"".join([*texts, bytes(2 * length)])
        self.bytes = np.frombuffer(padded, np.uint8)
        self._words = np.ndarray(
            len(padded) - _WORD_BYTES + 1, "<u8", padded, strides=(1,)
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(positions, "right") - 1

    def excerpts(self) -> Excerpts:
        """Group windows into excerpts. Each window contained in a single text belongs to exactly one excerpt."""
        window_counts = np.maximum(np.diff(self.bounds) - self.length + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, np.diff(self.bounds) - window_counts]
        ).ravel()
        in_bounds = np.repeat(np.tile([True, False], len(window_counts)), run_lengths)
        leads = self._leads()
        same_anchor = np.zeros(len(in_bounds) + 1, bool)
        same_anchor[1:-1] = (
            in_bounds[:-1] & in_bounds[1:] & (leads[:-1] == leads[1:] + 1)
        )
        starts = np.flatnonzero(in_bounds & ~same_anchor[:-1])
        ends = np.flatnonzero(in_bounds & ~same_anchor[1:])
        leads = leads[starts].astype(np.intp)
        return Excerpts(
            starts,
            ends - starts + 1,
            leads,
            self.hashes(starts + leads, self.anchor_bytes),
        )

    def narrowed(self, excerpts: Excerpts) -> Excerpts:
        """Split excerpts into runs of at most two windows, keyed by their `length - 1` shared bytes.

        An anchor can occur in any number of distinct contexts, but a narrowed key has at most 257 squared.
        """
        pair_counts = (
            excerpts.leads // 2 - (excerpts.leads - excerpts.windows + 1) // 2 + 1
        )
        parents = excerpts.take(np.repeat(np.arange(len(pair_counts)), pair_counts))
        key_starts = (
            parents.starts + parents.leads % 2 + 2 * concat_ranges(0, pair_counts)
        )
        starts = np.maximum(key_starts - 1, parents.starts)
        window_counts = (
            np.minimum(key_starts + 1, parents.starts + parents.windows) - starts
        )
        return Excerpts(
            starts,
            window_counts,
            key_starts - starts,
            self.hashes(key_starts, self.length - 1),
        )

    def spellings(self, excerpts: Excerpts) -> np.ndarray:
        """Return the bytes of each excerpt as a zero-padded row."""
        width = max_excerpt_bytes(self.length)
        masks = (
            np.arange(width)
            < np.arange(self.max_windows + 1)[:, None] + self.length - 1
        )
        return (
            sliding_window_view(self.bytes, width)[excerpts.starts]
            * masks[excerpts.windows]
        )

    def hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Ranges must be at least eight bytes long."""
        hashes = np.zeros(len(starts), np.uint64)
        last = starts + sizes - _WORD_BYTES
        for offset in range(0, np.max(sizes, initial=0), _WORD_BYTES):
            hashes = (
                hashes ^ (hashes >> 29) ^ self._words[np.minimum(starts + offset, last)]
            ) * _HASH_MULTIPLIER
        return splitmix64(hashes)

    def _leads(self) -> np.ndarray:
        """Return the anchor offset within each window: the position of the leftmost word with the minimum hash."""
        leads = np.empty(self.bounds[-1], np.uint8)
        offsets = np.arange(_CACHED_WINDOWS + self.max_windows, dtype=np.uint64)
        for start in range(0, len(leads), _CACHED_WINDOWS):
            stop = min(start + _CACHED_WINDOWS, len(leads))
            words = self._words[start : stop + self.max_windows - 1]
            min_hashes = (words * _HASH_MULTIPLIER & ~_OFFSET_BITS) | offsets[
                : len(words)
            ]
            width = 1
            while step := min(width, self.max_windows - width):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            leads[start:stop] = (min_hashes - offsets[: len(min_hashes)]).astype(
                np.uint8
            )
        return leads
