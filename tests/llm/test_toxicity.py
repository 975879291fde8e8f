"""All insults in this module are synthetic test data."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsmith.llm.linear_models import fit_svm
from barsmith.llm.queries import is_held_out, read_corpus_table, toxicity_scores
from barsmith.llm.string_kernel import DEGREE, GAP_DECAY, MAX_GAP, Landmarks
from barsmith.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    sample_labelled_docs,
    score_toxicity,
    split_sentences,
)
from tests.llm.samples import documents, prose, with_extra_columns
from tests.tables import collect_sorted_rows

WORDS = ["nitwit", "niitwit", "blockhead", "head", "a", "", "éaéaéa"]


def subsequence_kernel(left: str, right: str) -> float:
    def compute_weights(word: str) -> Counter:
        weights, word = Counter(), f" {word} "
        for i, j, k in combinations(range(len(word)), 3):
            if max(j - i, k - j) <= MAX_GAP + 1:
                weights[word[i] + word[j] + word[k]] += GAP_DECAY ** (k - i - 2)
        return weights

    def inner_product(a: str, b: str) -> float:
        return sum(
            weight * compute_weights(b)[subsequence]
            for subsequence, weight in compute_weights(a).items()
        )

    return (
        inner_product(left, right)
        / (np.sqrt(inner_product(left, left) * inner_product(right, right)) or 1)
    ) ** DEGREE


def test_kernel_and_nystroem_features_match_reference():
    landmarks = Landmarks(WORDS)
    expected = np.array(
        [[subsequence_kernel(left, right) for right in WORDS] for left in WORDS]
    )
    assert landmarks.project(WORDS * 500, np.eye(len(WORDS))) == pytest.approx(
        np.tile(expected, (500, 1)), abs=1e-5
    )
    features = landmarks.project(WORDS, landmarks.nystroem_map())
    assert features @ features.T == pytest.approx(expected, abs=1e-4)


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4))
    is_positive = features @ [1, -2, 0, 1] + rng.normal(size=300) > 1
    weights, bias = fit_svm(features, is_positive, cost=1)
    signed_features = (
        np.column_stack([features, np.ones(300)])
        * np.where(is_positive, 1, -1)[:, None]
    )
    solution = np.append(weights, bias)
    assert solution == pytest.approx(
        2 * np.maximum(1 - signed_features @ solution, 0) @ signed_features, abs=0.02
    )


def test_splits_sentences_at_periods_newlines_and_max_length():
    sentences = split_sentences(pa.array(["One, two. Three\nfo.ur!", "", "word " * 70]))
    assert list(zip(sentences.owners, sentences.lengths)) == [
        (0, 2),
        (0, 1),
        (0, 1),
        (2, 32),
        (2, 32),
        (2, 6),
    ]
    assert sentences.vocabulary.to_pylist() == ["one", "two", "three", "four", "word"]


@pytest.fixture(scope="module")
def model(spark):
    examples = [(prose(4 + n % 30, n), 0) for n in range(600)] + [
        (None, 0),
        ("", 1),
        ("unlabelled", None),
    ]
    examples += [
        (f"{prose(n % 20, n)} {('nitwit', 'blockhead')[n % 2]} {prose(3, -n)}.", 1)
        for n in range(600, 800)
    ]
    return fit_toxicity_model(spark.createDataFrame(examples, "text STRING, toxic INT"))


def test_detects_obfuscated_insults(spark, model):
    insults = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "nit-wit",
        "niitwit",
        "bloockhead",
        "blockxhead",
        "blokhead",
        "n i t w i t",
    ]
    benign_words = ["head", "with", "knit"]
    rows = [
        (n, f"{prose(4, 900 + n)} {word} {prose(2, n)}")
        for n, word in enumerate(insults + benign_words)
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "score"
    )
    assert [score >= THRESHOLD for _, score in scores] == [True] * len(insults) + [
        False
    ] * len(benign_words)


def test_handles_edge_case_rows(spark, model):
    long_text = prose(100_000, 1)
    rows = [
        (None, "nitwit"),
        (1, None),
        (2, ""),
        (3, "?! 12"),
        (4, "kade"),
        (4, "kade"),
        (5, long_text),
        (6, "x" * 100_000),
    ]
    docs_df = with_extra_columns(
        documents(spark, [*rows, (7, long_text + " Nitwit. Blockhead." * 10)]), "score"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores[1:3] == [0, 0] and all(0 <= score <= 1 for score in scores)
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id", "score") == [
        (n, "extra") for n in (1, 2, 3, 4, 4, 5, 6)
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(1, 1), (1, 0), (None, 0), (2, None)]]
)
def test_scores_are_zero_when_training_set_lacks_a_class(spark, labels):
    docs_df = documents(spark, [(1, "nitwit"), (2, "fine")])
    model = fit_toxicity_model(
        sample_labelled_docs(
            docs_df, spark.createDataFrame(labels, "doc_id LONG, toxic INT")
        )
    )
    assert collect_sorted_rows(score_toxicity(docs_df, model), "score") == [(0,), (0,)]


def test_job_is_accurate_when_held_out_labels_are_flipped(
    spark, large_market, tmp_path
):
    labels_df = read_corpus_table(spark, large_market, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_market}/documents.parquet")
    predictions_pdf = (
        toxicity_scores(spark, str(tmp_path)).toPandas().merge(labels_df.toPandas())
    )
    assert list(predictions_pdf["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in predictions_pdf["doc_id"]
    ]
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]]
    true_positives = (held_out_pdf["predicted"] * held_out_pdf["toxic"]).sum()
    assert (
        true_positives > 0.9 * held_out_pdf["toxic"].sum()
        and true_positives > 0.95 * held_out_pdf["predicted"].sum()
    )
