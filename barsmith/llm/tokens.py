"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.arrays import concat_ranges
from barsmith.llm.batches import WordCache, map_texts, cache_per_worker, split_words

SEQUENCE_TOKENS = 2048

_WORDS_PER_BATCH = 128
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_FIELDS = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
}
_PROBE_TEXT = "It's  one\nword, or\t2 (maybe) \r\n more "


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the ids into chunks of `max_tokens`. The last may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length`, `ids_crc32` (over the ids as little-endian
    32-bit integers) and, if `with_ids` is set, `ids`. `tokenizer_file` is a `tokenizers` JSON file that only needs to
    exist on the driver. Null or empty text yields one chunk containing `eos_id`. Every row is encoded independently and
    without truncation, even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold at least one token.")
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, Path(tokenizer_file).read_text("utf-8")
    )
    chunk_type = pa.struct(
        _CHUNK_FIELDS | {"ids": _TOKEN_IDS_TYPE} if with_ids else _CHUNK_FIELDS
    )

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _pieces(*get_encoder().encode(texts), chunk_type, max_tokens, eos_id)

    chunks_df = docs.select(
        "doc_id",
        map_texts("text", tokenize_batches, pa.list_(chunk_type)).alias("pieces"),
    )
    return chunks_df.select("doc_id", F.inline_outer("pieces"))


class Encoder:
    """Tokenizer wrapper that produces the same ids, caching them per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        # Default to a single thread, since Spark assigns the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.word_by_word = self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._memo = WordCache(partial(_encode_words, self._tokenizer))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.word_by_word:
            vocabulary, word_ids, text_idx = split_words(texts)
            ids = self._memo.values(vocabulary).take(word_ids)
        else:
            ids = pa.array(map(self._ids, texts.to_pylist()), _TOKEN_IDS_TYPE)
            text_idx = np.arange(len(texts))
        return ids.flatten().to_numpy(), np.bincount(
            text_idx, ids.value_lengths(), len(texts)
        ).astype(np.int64)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words in batches and split the ids by offset, since per-call overhead costs as much as encoding a word."""
    ids, offsets = [], [[0]]
    for batch_start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[batch_start : batch_start + _WORDS_PER_BATCH]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in batch]) - 1
        offsets.append(
            len(ids)
            + np.searchsorted([start for start, _ in encoding.offsets], word_ends)
        )
        ids += encoding.ids
    return pa.ListArray.from_arrays(np.concatenate(offsets), pa.array(ids, pa.int32()))


def _pieces(
    ids: np.ndarray,
    counts: np.ndarray,
    chunk_type: pa.StructType,
    max_tokens: int,
    eos_id: int,
) -> pa.ListArray:
    ids, counts = (
        np.insert(ids, np.cumsum(counts), eos_id).astype("<i4", copy=False),
        counts + 1,
    )
    chunks_per_text = -(-counts // max_tokens)
    chunk_idx = concat_ranges(0, chunks_per_text)
    lengths = np.minimum(
        np.repeat(counts, chunks_per_text) - chunk_idx * max_tokens, max_tokens
    )
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    columns = {
        "piece": chunk_idx.astype(np.int32),
        "start": chunk_idx * max_tokens,
        "length": lengths,
        "ids_crc32": [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ],
        "ids": pa.ListArray.from_arrays(offsets, ids),
    }
    chunks = pa.StructArray.from_arrays(
        [columns[field.name] for field in chunk_type], type=chunk_type
    )
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(chunks_per_text)]), chunks
    )
