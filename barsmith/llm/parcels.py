"""Compressed packets for shuffling many small NumPy records. One row per record would be several times larger."""

import numpy as np
import pyarrow as pa
import zstandard

from barsmith.llm.arrays import find_runs

PACKET_SCHEMA = pa.schema(
    {
        "target": pa.int64(),
        "source": pa.int64(),
        "numbers": pa.binary(),
        "text": pa.binary(),
    }
)


def encode_packets(
    targets: np.ndarray, source: int | None, records: np.ndarray, text_bytes: int = 0
) -> pa.Table:
    """Encode records (numeric fields followed by `text_bytes` bytes of text) as one compressed row per target.

    Numeric fields are byte-transposed and stored separately from the text, which improves compression.
    """
    order = np.argsort(targets, kind="stable")
    starts, counts = find_runs(targets[order])
    record_bytes = (
        np.asarray(records)
        .take(order)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
    )
    numbers, text = np.hsplit(record_bytes, [records.itemsize - text_bytes])
    runs = list(map(slice, starts, starts + counts))
    compress = zstandard.ZstdCompressor().compress
    columns = {
        "target": targets[order[starts]],
        "source": [source] * len(runs),
        "numbers": [compress(numbers[run].T.copy()) for run in runs],
        "text": [compress(text[run].copy().ravel()) for run in runs],
    }
    return pa.table(columns, schema=PACKET_SCHEMA)


def decode_packets(
    packets: pa.Table, record_dtype: np.dtype, text_bytes: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Decode `packets` and return all records along with the source of each record."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [np.empty((0, record_dtype.itemsize), np.uint8)]
    for compressed in zip(packets["numbers"].to_pylist(), packets["text"].to_pylist()):
        numbers, text = (
            np.frombuffer(decompress(payload), np.uint8) for payload in compressed
        )
        numbers = numbers.reshape(record_dtype.itemsize - text_bytes, -1).T
        chunks.append(np.hstack([numbers, text.reshape(len(numbers), text_bytes)]))
    sources = np.repeat(
        packets["source"].to_numpy(),
        np.array([len(chunk) for chunk in chunks[1:]], np.intp),
    )
    return np.concatenate(chunks).ravel().view(record_dtype), sources
