"""Toxicity scoring with a sentence-level string-kernel support vector machine.

The kernel of two sentences is the sum of the subsequence kernel over their words. The Nystroem approximation gives an
explicit feature map, so a sentence's margin is a sum of word scores, and a worker scores each distinct word once.

A labelled text may have one sentence or many. All sentences of a clean text are negatives, and the highest-scoring
sentences of a toxic text are its positive instances, or witnesses (Andrews et al., "Support vector machines for
multiple-instance learning", 2002). A logistic layer pools a text's sentence margins into a probability.
"""

from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.arrays import chunk_by_size, concat_ranges, find_runs
from barsmith.llm.batches import (
    WordCache,
    map_texts,
    cache_per_worker,
    split_words,
    text_or_empty,
)
from barsmith.llm.linear_models import fit_logistic, fit_svm, sigmoid
from barsmith.llm.sampling import sample_per_class
from barsmith.llm.string_kernel import KernelTable, Landmarks

THRESHOLD = 0.7
MAX_EXAMPLES_PER_CLASS = 2000
MAX_BYTES_PER_CLASS = 6 << 20
NUM_LANDMARKS = 320
# Text without punctuation is split into sentences of this many words.
MAX_SENTENCE_WORDS = 32
# A text is scored on its most toxic sliding window of this many sentences.
PASSAGE_SENTENCES = 64

_MIN_SPELLED_LETTERS = 4
_MARGIN_STEPS = 1024
_TRAINING_EPOCHS = 4
_SENTENCES_PER_EPOCH = 3000
# A sentence is an initial witness if one of its words reaches this fraction of its toxic text's maximum association.
_INITIAL_WITNESS_FRACTION = 0.3
_WORD_BATCH_SIZE = 1 << 10


class Sentences(NamedTuple):
    """Tokenized sentences. Sentence `s` spans `lengths[s]` entries of `words` from `starts[s]`, in text `owners[s]`."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.words], self.starts)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at newlines and at `.`, `!` or `?` before a space, normalising words to lower-case letters."""
    lines = pc.split_pattern(texts, "\n")
    tokens, ids, line_ids = split_words(lines.flatten())
    ends_sentence = np.asarray(
        pc.is_in(pc.utf8_slice_codeunits(tokens, -1), pa.array(list(".!?")))
    )[ids]
    _, lengths = find_runs(line_ids, np.cumsum(ends_sentence) - ends_sentence)
    starts = np.flatnonzero(concat_ranges(0, lengths) % MAX_SENTENCE_WORDS == 0)
    tokens, ids = _merge_spelled_out_words(tokens, ids, line_ids)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"\PL+", ""
    ).dictionary_encode()
    words = normalised.indices.to_numpy()[ids]
    text_ids = lines.value_parent_indices().to_numpy()[line_ids[starts]]
    return Sentences(
        normalised.dictionary,
        words,
        starts,
        np.diff(starts, append=len(words)),
        text_ids,
    )


def _merge_spelled_out_words(
    tokens: pa.Array, ids: np.ndarray, line_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Find runs of single letters within a line and replace the first token of each with the word it spells."""
    singles = np.flatnonzero(
        (pc.utf8_length(pc.ascii_rtrim(tokens, ",.!?")).to_numpy() == 1)[ids]
    )
    run_starts, counts = find_runs(singles - np.arange(len(singles)), line_ids[singles])
    starts = singles[run_starts[counts >= _MIN_SPELLED_LETTERS]]
    counts = counts[counts >= _MIN_SPELLED_LETTERS]
    spelled = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), tokens.take(ids[concat_ranges(starts, counts)])
    )
    ids = ids.copy()
    ids[starts] = len(tokens) + np.arange(len(starts))
    return (
        pa.concat_arrays([tokens, pc.binary_join(spelled, pa.scalar("", tokens.type))]),
        ids,
    )


class ToxicityModel(NamedTuple):
    """A fitted toxicity classifier.

    A word's score is `kernel(word, landmarks) @ weights`. `pooling` holds the logistic coefficients for the output of
    `_compute_pooling_features`.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    pooling: np.ndarray

    def word_memo(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(self.landmarks.project(words, self.weights))
        )

    def scores(self, texts: pa.Array, cache: WordCache) -> pa.Array:
        sentences = split_sentences(texts)
        margins = (
            sentences.totals(cache.values(sentences.vocabulary).to_numpy()) + self.bias
        )
        features = _compute_pooling_features(
            margins, sentences.lengths, sentences.owners, len(texts)
        )
        return pa.array(
            sigmoid(features @ self.pooling)
            * (np.bincount(sentences.owners, minlength=len(texts)) > 0)
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_EXAMPLES_PER_CLASS
) -> DataFrame:
    """Sample `text` and `toxic` for up to `max_per_class` labelled documents per class, without shuffling the texts.

    Labels other than 0 and 1, or with a null `doc_id`, are dropped. A document with both labels is treated as toxic.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sample_per_class(
        doc_labels, "toxic", F.xxhash64("doc_id"), max_per_class
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity_model(
    examples: DataFrame,
    max_per_class: int = MAX_EXAMPLES_PER_CLASS,
    max_bytes_per_class: int = MAX_BYTES_PER_CLASS,
    num_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Fit a classifier for `toxic` (0 or 1) on the sentences or longer texts in `text`, ignoring other labels.

    The model is fitted on a hash-based sample of whole texts, limited to `max_per_class` texts and
    `max_bytes_per_class` bytes per class. If either class has no words, the model scores every text 0.
    """
    rows = examples.select(
        F.col("toxic").cast("int"), text_or_empty("text").alias("text")
    )
    rows = rows.filter(
        F.col("toxic").isin(0, 1) & (F.octet_length("text") <= max_bytes_per_class)
    )
    ranked = sample_per_class(rows, "toxic", F.xxhash64("text"), max_per_class)
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("place")
    )
    sample = (
        ranked.withColumn("spent", cumulative_bytes)
        .filter(F.col("spent") <= max_bytes_per_class)
        .toArrow()
    )
    sample = sample.sort_by([("toxic", "ascending"), ("place", "ascending")])
    return _fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, num_landmarks
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that `text`, taken as a whole, is toxic.

    Every row is kept and scored independently, regardless of length. Null or blank text scores 0. An existing `score`
    column is overwritten.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input schema."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    get_cache = cache_per_worker(docs.sparkSession, model.word_memo)
    return map_texts(
        "text",
        lambda batches: (model.scores(texts, get_cache()) for texts in batches),
        pa.float64(),
    )


def _compute_pooling_features(
    margins: np.ndarray, lengths: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Compute each text's features: maximum passage toxicity, maximum sentence margin, length and an intercept.

    Length is also measured per passage, so surrounding clean text cannot dilute a toxic passage.
    """

    def max_per_text(values: np.ndarray, floor: float) -> np.ndarray:
        per_text = np.full(num_texts, floor)
        np.maximum.at(per_text, text_ids, values.astype(np.float64))
        return per_text

    def max_passage_sum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values, dtype=np.float64))
        ends = np.arange(1, len(values) + 1)
        return max_per_text(
            prefix_sums[ends]
            - prefix_sums[
                np.maximum(ends - PASSAGE_SENTENCES, text_ids.searchsorted(text_ids))
            ],
            0.0,
        )

    # Round margins to a binary grid so sums are exact and a text's score does not depend on the rest of the batch.
    margins = np.round(margins * _MARGIN_STEPS) / _MARGIN_STEPS
    toxicity = max_passage_sum(np.maximum(margins + 0.5, 0))
    word_counts = max_passage_sum(lengths)
    features = [
        np.log1p(toxicity),
        np.log(max_per_text(margins, -1.0) + 2),
        np.log1p(word_counts / 20),
        np.ones(num_texts),
    ]
    return np.column_stack(features)


def _fit(texts: pa.Array, is_toxic: np.ndarray, num_landmarks: int) -> ToxicityModel:
    sentences = split_sentences(texts)
    in_toxic_text = is_toxic[sentences.owners]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(
            Landmarks([""]), np.zeros(1), -1.0, np.array([0, 0, 0, -np.inf])
        )
    vocabulary = sentences.vocabulary.to_pylist()
    association, clean_doc_freq = _compute_word_association(sentences, is_toxic)
    landmarks = _select_landmarks(
        vocabulary,
        association,
        clean_doc_freq,
        min(num_landmarks, 2 * int(is_toxic.sum())),
    )
    kernel = KernelTable(landmarks, vocabulary)
    nystroem = landmarks.nystroem_map().astype(np.float32)

    scores = association
    rng = np.random.default_rng(0)
    margins = np.maximum.reduceat(scores[sentences.words], sentences.starts)
    is_candidate = margins >= _INITIAL_WITNESS_FRACTION * _max_per_group(
        margins, sentences.owners
    )
    clean = np.flatnonzero(~in_toxic_text)
    negatives = np.zeros(0, np.intp)
    for _ in range(_TRAINING_EPOCHS):
        negatives = np.union1d(
            negatives,
            clean[np.argsort(-margins[clean], kind="stable")[:_SENTENCES_PER_EPOCH]],
        )
        witnesses = rng.permutation(np.flatnonzero(in_toxic_text & is_candidate))[
            :_SENTENCES_PER_EPOCH
        ]
        features = _compute_sentence_features(
            sentences,
            np.concatenate([witnesses, witnesses, negatives]),
            kernel,
            nystroem,
        )
        obfuscated, toxic_words = features[: len(witnesses)], _get_most_toxic_words(
            sentences, witnesses, scores
        )
        obfuscated += landmarks.project(
            [_obfuscate_word(vocabulary[word], rng) for word in toxic_words], nystroem
        )
        obfuscated -= kernel.rows(toxic_words) @ nystroem
        weights, bias = fit_svm(features, np.arange(len(features)) < 2 * len(witnesses))
        scores = kernel.project(nystroem @ weights)
        margins = sentences.totals(scores) + bias
        is_candidate = margins >= np.minimum(
            _max_per_group(margins, sentences.owners), 0
        )

    # Add some obfuscated sentences as standalone toxic texts, so the pooling layer is as robust to them as the SVM.
    augmented_ids = np.arange(min(len(witnesses), is_toxic.sum() // 4))
    pooling_features = [
        _compute_pooling_features(
            margins, sentences.lengths, sentences.owners, len(texts)
        ),
        _compute_pooling_features(
            obfuscated[augmented_ids] @ weights + bias,
            sentences.lengths[witnesses[augmented_ids]],
            augmented_ids,
            len(augmented_ids),
        ),
    ]
    pooling = fit_logistic(
        np.vstack(pooling_features),
        np.append(is_toxic, np.full(len(augmented_ids), True)),
    )
    return ToxicityModel(landmarks, nystroem @ weights, bias, pooling)


def _max_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return each value's group maximum, where a group is a run of equal entries in `groups`."""
    run_starts, counts = find_runs(groups)
    return np.repeat(np.maximum.reduceat(values, run_starts), counts)


def _compute_word_association(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's smoothed ratio of toxic to clean document frequency, and its clean document frequency.

    A toxic text gives full weight only to its highest-ratio word, which downweights words that merely co-occur with it.
    """
    vocab_size = len(sentences.vocabulary)
    text_word_keys = np.sort(
        np.repeat(sentences.owners, sentences.lengths) * vocab_size + sentences.words
    )
    text_ids, words = np.divmod(
        text_word_keys[find_runs(text_word_keys)[0]], vocab_size
    )
    clean_doc_freq = np.bincount(words[~is_toxic[text_ids]], minlength=vocab_size)
    text_ids, words = text_ids[is_toxic[text_ids]], words[is_toxic[text_ids]]
    ratios = (np.bincount(words, minlength=vocab_size) / (clean_doc_freq + 2))[words]
    return (
        np.bincount(words, ratios / _max_per_group(ratios, text_ids), vocab_size)
        / (clean_doc_freq + 2),
        clean_doc_freq,
    )


def _get_most_toxic_words(
    sentences: Sentences, indices: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    lengths = sentences.lengths[indices]
    words = sentences.words[concat_ranges(sentences.starts[indices], lengths)]
    return words[
        np.lexsort((scores[words], np.repeat(np.arange(len(indices)), lengths)))[
            np.cumsum(lengths) - 1
        ]
    ]


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    """Duplicate a letter or insert a random one. Training on these variants sets the tolerance for misspellings."""
    if len(word) < 2:
        return word
    position = rng.integers(1, len(word))
    letter = word[position] if rng.random() < 0.5 else rng.choice(list(ascii_lowercase))
    return word[:position] + letter + word[position:]


def _select_landmarks(
    vocabulary: list[str],
    association: np.ndarray,
    clean_doc_freq: np.ndarray,
    count: int,
) -> Landmarks:
    """Select the words most associated with toxic texts, plus the common clean words most similar to them."""
    toxic_words = np.argsort(-association, kind="stable")[: (count + 1) // 2]
    similarity = Landmarks([vocabulary[word] for word in toxic_words]).project(
        vocabulary, association[toxic_words]
    )
    confusable = np.argsort(-(similarity**2) * clean_doc_freq, kind="stable")
    confusable = confusable[~np.isin(confusable, toxic_words)][: count // 2]
    return Landmarks([vocabulary[word] for word in (*toxic_words, *confusable)])


def _compute_sentence_features(
    sentences: Sentences, indices: np.ndarray, kernel: KernelTable, nystroem: np.ndarray
) -> np.ndarray:
    features = np.empty((len(indices), nystroem.shape[1]), np.float32)
    for batch in chunk_by_size(sentences.lengths[indices], _WORD_BATCH_SIZE):
        lengths = sentences.lengths[indices[batch]]
        words = sentences.words[
            concat_ranges(sentences.starts[indices[batch]], lengths)
        ]
        features[batch] = (
            np.add.reduceat(kernel.rows(words), np.cumsum(lengths) - lengths) @ nystroem
        )
    return features
