"""The gap-weighted subsequence kernel (Lodhi et al., "Text classification using string kernels", 2002) on words.

Two words are similar if they share three-character subsequences, with word boundaries counted as characters.
A subsequence may skip characters, with a decay factor for each, so a word with insertions or deletions stays close
to its standard spelling.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd

from barsmith.llm.arrays import chunk_by_size, concat_ranges, find_runs

GAP_DECAY = 0.9
MAX_GAP = 3
# The normalised kernel is raised to this power to down-weight words that share only a syllable.
DEGREE = 4

_LETTERS_PER_BATCH = 1 << 12
_ROWS_PER_BATCH = 1 << 10
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_WORD_SHIFT, _GAP_BITS = 48, 4


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index from subsequences to the words containing them."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_idx, subsequences, weights = _build_subsequence_vectors(self.words)
        order = np.argsort(subsequences, kind="stable")
        self._holders = word_idx[order]
        self._weights = weights[order]
        self._firsts, self._counts = find_runs(subsequences[order])
        self._subsequences = pd.Index(subsequences[order][self._firsts])

    def project(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute `kernel(words, landmarks) @ weights` without materialising the full kernel matrix."""
        projected = np.empty((len(words), *weights.shape[1:]), np.float32)
        for batch, cosines in self.cosines(words):
            projected[batch] = cosines**DEGREE @ weights
        return projected

    def cosines(self, words: Sequence[str]) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the normalised degree-1 kernel between `words` and the landmarks, in batches of a few hundred rows."""
        for batch in chunk_by_size(
            np.fromiter(map(len, words), np.intp, len(words)) + 2, _LETTERS_PER_BATCH
        ):
            word_idx, subsequences, weights = _build_subsequence_vectors(words[batch])
            indexer = self._subsequences.get_indexer(subsequences)
            word_idx = word_idx[indexer >= 0]
            weights = weights[indexer >= 0]
            indexer = indexer[indexer >= 0]
            counts = self._counts[indexer]
            shape = (batch.stop - batch.start, len(self.words))
            entry_idx = concat_ranges(self._firsts[indexer], counts)
            flat_idx = np.repeat(word_idx * shape[1], counts) + self._holders[entry_idx]
            cosines = np.bincount(
                flat_idx,
                np.repeat(weights, counts) * self._weights[entry_idx],
                shape[0] * shape[1],
            )
            yield batch, cosines.astype(np.float32).reshape(shape)

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem weights for `project`, giving features whose inner products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            self.project(self.words, np.eye(len(self.words))).astype(np.float64)
        )
        is_significant = eigvals > 1e-4
        return eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])


class KernelTable:
    """Precomputed kernel matrix between a training vocabulary and the landmarks, quantised to one byte per entry."""

    def __init__(self, landmarks: Landmarks, words: Sequence[str]):
        self._values = np.linspace(0, 1, 256, dtype=np.float32) ** DEGREE
        self._levels = np.empty((len(words), len(landmarks.words)), np.uint8)
        for batch, cosines in landmarks.cosines(words):
            self._levels[batch] = np.rint(255 * cosines)

    def rows(self, word_idx: np.ndarray | slice) -> np.ndarray:
        return self._values[self._levels[word_idx]]

    def project(self, weights: np.ndarray) -> np.ndarray:
        batches = (
            slice(start, start + _ROWS_PER_BATCH)
            for start in range(0, len(self._levels), _ROWS_PER_BATCH)
        )
        return np.concatenate(
            [self.rows(batch) @ weights.astype(np.float32) for batch in batches]
        )


def _build_subsequence_vectors(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse vectors in coordinate format: word indices, subsequence hashes and weights."""
    code_points = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32)
    word_idx = np.repeat(
        np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
    )
    first, second, third = code_points * _HASH_MULTIPLIERS[:, None]
    # Pack the word index, subsequence hash and total gap into one integer, so a single sort groups equal subsequences.
    occurrences = []
    for gap1, gap2 in product(range(MAX_GAP + 1), repeat=2):
        span = gap1 + gap2 + 2
        starts = np.flatnonzero(word_idx[:-span] == word_idx[span:])
        hashes = (first[starts] + second[starts + gap1 + 1] + third[starts + span]) >> (
            64 - _WORD_SHIFT + _GAP_BITS
        )
        occurrences.append(
            word_idx[starts] << _WORD_SHIFT | hashes << _GAP_BITS | gap1 + gap2
        )
    occurrences = np.sort(np.concatenate(occurrences)).view(np.int64)

    run_starts, _ = find_runs(occurrences >> _GAP_BITS)
    decay_factors = GAP_DECAY ** np.arange(1 << _GAP_BITS)
    weights = np.add.reduceat(
        decay_factors[occurrences & len(decay_factors) - 1], run_starts
    )
    word_idx = occurrences[run_starts] >> _WORD_SHIFT
    subsequences = occurrences[run_starts] & (1 << _WORD_SHIFT) - 1
    return (
        word_idx,
        subsequences >> _GAP_BITS,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )
