"""MinHash sketches and exact overlap counts for word shingles.

Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle width has one
shingle, and a text with no words has none.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from barsmith.llm.arrays import factorize_rows, concat_ranges, find_runs, splitmix64
from barsmith.llm.batches import split_words

SKETCH_SIZE = 256

_PERMUTATIONS = (
    splitmix64(np.arange(SKETCH_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
# Shingles above this document frequency are counted by matrix multiplication, in batches of the size below.
_COMMON_DOC_FREQUENCY = 16
_COMMON_SHINGLES_PER_BATCH = 2048


class _Shingles(NamedTuple):
    """Shingles stored as `width`-long slices of `words` at the offsets in `starts`. Short ones are padded with -1."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray


def _build_shingles(texts: pa.Array, width: int) -> _Shingles:
    vocabulary, word_ids, text_idx = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(text_idx, minlength=len(texts))
    words = np.full(len(word_ids) + width * len(texts), -1, np.int32)
    words[np.arange(len(word_ids)) + width * text_idx] = word_ids
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return _Shingles(
        vocabulary,
        words,
        concat_ranges(np.cumsum(lengths + width) - lengths - width, counts),
        counts,
    )


def compute_minhash_sketches(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Return each text's distinct shingle count, a 128-bit digest of its shingle set and `SKETCH_SIZE` MinHash values."""
    vocabulary, words, starts, shingle_counts = _build_shingles(texts, width)
    word_hashes = np.array(
        [*map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), 0],
        np.uint64,
    )
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for column in sliding_window_view(word_hashes[words], width).T:
        hashes = hashes * _HASH_MULTIPLIER + column

    sizes = np.zeros(len(texts), np.int64)
    digests = []
    sketches = np.full((len(texts), SKETCH_SIZE), np.iinfo(np.uint32).max, np.uint32)
    for text_idx, text_hashes in enumerate(
        np.split(splitmix64(hashes[starts]), np.cumsum(shingle_counts)[:-1])
    ):
        text_hashes.sort()
        unique_hashes = text_hashes[find_runs(text_hashes)[0]]
        sizes[text_idx] = len(unique_hashes)
        digests.append(xxhash.xxh3_128_hexdigest(unique_hashes))
        hashes32 = unique_hashes.astype(np.uint32)[:, None]
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            batch_min = (
                hashes32[start : start + _SHINGLES_PER_BATCH] * _PERMUTATIONS
            ).min(axis=0)
            np.minimum(sketches[text_idx], batch_min, out=sketches[text_idx])
    return sizes, digests, sketches


def count_shared_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts, comparing words rather than hashes.

    The diagonal holds each text's distinct shingle count.
    """
    _, words, starts, shingle_counts = _build_shingles(texts, width)
    num_texts = len(texts)
    shingle_ids, _ = factorize_rows(sliding_window_view(words, width)[starts])
    postings = np.sort(
        shingle_ids.astype(np.int64) * num_texts
        + np.repeat(np.arange(num_texts), shingle_counts)
    )
    shingle_ids, text_idx = np.divmod(postings[find_runs(postings)[0]], num_texts)
    _, doc_freqs = find_runs(shingle_ids)

    # For rare shingles, enumerate text pairs directly by pairing postings at increasing offsets.
    overlaps = np.zeros(num_texts * num_texts, np.int64)
    positions = np.flatnonzero(
        np.repeat((doc_freqs > 1) & (doc_freqs <= _COMMON_DOC_FREQUENCY), doc_freqs)
    )
    offset = 1
    shingle_ids = np.append(shingle_ids, -1)
    while len(
        positions := positions[
            shingle_ids[positions + offset] == shingle_ids[positions]
        ]
    ):
        np.add.at(
            overlaps, text_idx[positions] * num_texts + text_idx[positions + offset], 1
        )
        offset += 1
    overlaps = overlaps.reshape(num_texts, num_texts)
    overlaps = overlaps + overlaps.T

    is_common = doc_freqs > _COMMON_DOC_FREQUENCY
    rows = text_idx[np.repeat(is_common, doc_freqs)]
    cols = np.repeat(np.arange(is_common.sum()), doc_freqs[is_common])
    for start, num_entries in zip(*find_runs(cols // _COMMON_SHINGLES_PER_BATCH)):
        batch = slice(start, start + num_entries)
        incidence = np.zeros((num_texts, cols[batch][-1] - cols[start] + 1), np.float32)
        incidence[rows[batch], cols[batch] - cols[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, np.bincount(text_idx, minlength=num_texts))
    return overlaps
