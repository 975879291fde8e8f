"""Utilities for passing texts to Python tasks in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator
from itertools import islice
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from barsmith.llm.arrays import chunk_by_size, find_runs

SLICE_BYTES = 4 << 20
MEMO_BYTES = 64 << 20
_GROUPS_PER_BATCH = 1024


class TokenizedTexts(NamedTuple):
    """Words of a batch of texts, in order. `ids` index into `vocabulary`, and `owners` into the source texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on spaces, tabs and ASCII line breaks."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_parent_indices().filter(non_empty).to_numpy(),
    )


class WordCache:
    """Memoizes a value per distinct word. The cache is cleared once it exceeds `MEMO_BYTES`."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._forget()

    def values(self, vocabulary: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > MEMO_BYTES:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        misses = vocabulary.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays(
            [
                self._values,
                self._compute(misses.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        return self._values.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.string()), self._compute([])


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Any], *arguments: Any
) -> Callable[[], Any]:
    """Return a getter that runs `build(*arguments)` once per Python worker.

    The result is cached on a broadcast value, since each worker retains its own copy across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        SimpleNamespace(arguments=arguments, built=None)
    )

    def get_or_build() -> Any:
        if broadcast.value.built is None:
            broadcast.value.built = build(*broadcast.value.arguments)
        return broadcast.value.built

    return get_or_build


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows with about `SLICE_BYTES` of text each. Individual texts are never split."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def map_texts(
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result: pa.DataType,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    `func` receives an iterator over all slices of a task, with nulls replaced by empty strings.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch)
        ):
            _release_freed_memory()
            yield values

    return F.arrow_udf(process_batches, from_arrow_type(result))(text_or_empty(text))


def _release_freed_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across jobs, and the Arrow and NumPy allocators would otherwise each retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_each_text(
    text: Column | str, func: Callable[[str], Any], result: pa.DataType
) -> Column:
    """Like `map_texts`, but apply `func` to one text at a time."""

    def process_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array([func(value) for value in texts.to_pylist()], result)

    return map_texts(text, process_slices, result)


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Like `groupBy(key).applyInArrow`, but batch many bounded-size groups together to reduce Python round trips.

    The `key` column must be numeric and non-null.
    """

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        current_key, chunks = None, []
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, count in zip(*find_runs(keys)):
                if chunks and keys[start] != current_key:
                    yield pa.Table.from_batches(chunks)
                    chunks = []
                current_key = keys[start]
                chunks.append(batch.slice(start, count))
        if chunks:
            yield pa.Table.from_batches(chunks)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(func, iter_groups(batches))
        while tables := list(islice(results, _GROUPS_PER_BATCH)):
            _release_freed_memory()
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
