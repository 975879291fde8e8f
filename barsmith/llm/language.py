"""Language identification: a byte-level network scores fixed-size windows, combined by length-weighted voting."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.arrays import concat_ranges
from barsmith.llm.batches import map_texts
from barsmith.llm.byte_network import ByteNetwork, train_network
from barsmith.llm.sampling import sample_per_class

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_EXAMPLES = 32_768
MAX_EXAMPLES_PER_LANGUAGE = 2048
EXAMPLE_CHARS = 512
TRAINING_STEPS = 600

_LETTER = r"\p{L}"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class LanguageModel(NamedTuple):
    """A language classifier. If fitted on no examples, `languages` is empty and `network` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if self.languages and len(valid_indices):
            windows, window_lengths, window_counts = _to_byte_windows(
                texts.take(valid_indices)
            )
            weighted_probs = (
                self.network.probabilities(windows) * window_lengths[:, None]
            )
            votes = np.add.reduceat(
                weighted_probs, np.cumsum(window_counts) - window_counts
            )
            predictions[valid_indices] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ]
            scores[valid_indices] = votes.max(axis=1) / votes.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], type=_PREDICTION_TYPE
        )


def fit_language_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
    steps: int = TRAINING_STEPS,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, skipping rows with a null language or no letters.

    Training uses an excerpt of `EXAMPLE_CHARS` characters from each of at most `max_examples` texts, capped at
    `max_per_language` per language. A text hash determines the sample and the excerpts, so row order does not matter.
    """
    labelled = examples.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER)
    )
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - EXAMPLE_CHARS + 1, F.lit(1)))
        + 1
    )
    excerpts = labelled.select(
        "lang",
        text_hash.alias("text_hash"),
        F.substring("text", start, EXAMPLE_CHARS).alias("text"),
    )
    ranked = sample_per_class(excerpts, "lang", F.col("text_hash"), max_per_language)
    sample = (
        ranked.orderBy("place", "lang")
        .limit(max_examples)
        .select("lang", "text")
        .toArrow()
    )
    if not len(sample):
        return LanguageModel((), None)

    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _, window_counts = _to_byte_windows(sample["text"].combine_chunks())
    # Randomly truncate about half of the windows so that the network also learns to classify short texts.
    max_lengths = np.random.default_rng(0).integers(
        8, 2 * WINDOW_BYTES, (len(windows), 1)
    )
    windows = windows * (np.arange(WINDOW_BYTES) < max_lengths)
    return LanguageModel(
        tuple(languages),
        train_network(windows, np.repeat(class_ids, window_counts), steps),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, computed over all windows of `text`.

    Every row is kept and classified independently. Null texts and texts without letters get `UNDETERMINED` and a
    score of 0, as do all texts if the model was fitted on no examples. Ties go to the language that sorts first.
    Existing `lang_pred` and `score` columns are overwritten.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.predict, batches)

    prediction = map_texts("text", predict_batches, _PREDICTION_TYPE)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def _to_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded byte windows, the unpadded length of each window, and the number of windows per text."""
    sizes = pc.binary_length(texts).to_numpy()
    counts = -(-sizes // WINDOW_BYTES)
    window_lengths = np.minimum(
        np.repeat(sizes, counts) - concat_ranges(0, counts) * WINDOW_BYTES, WINDOW_BYTES
    )
    padded = b"".join(
        text + bytes(-len(text) % WINDOW_BYTES)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES),
        window_lengths,
        counts,
    )
