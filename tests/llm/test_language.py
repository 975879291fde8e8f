import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm.byte_network import ByteNetwork, init_network
from barsmith.llm.language import fit_language_model, identify_language
from barsmith.llm.queries import document_languages, is_held_out, read_corpus_table
from tests.llm.samples import documents, prose, with_extra_columns
from tests.tables import collect_sorted_rows


def greek(count: int, seed: int) -> str:
    return prose(count, seed).translate(str.maketrans("aeioubdk", "αειουβδκ"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(*(layer.astype(float) for layer in init_network(3, rng)))
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = np.arange(6) % 3

    def loss(perturbed_network: ByteNetwork) -> float:
        return -np.log(
            perturbed_network.probabilities(windows)[np.arange(6), labels]
        ).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        layer = getattr(network, name)
        step = 1e-7 * rng.normal(size=layer.shape) * ((layer != 0) | (layer.ndim == 1))
        loss_delta = loss(network._replace(**{name: layer + step})) - loss(
            network._replace(**{name: layer - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_handles_edge_case_rows(spark):
    examples = [
        (language, generate_text(30, n))
        for n in range(40)
        for language, generate_text in (("latin", prose), ("greek", greek))
    ]
    examples += [
        (None, "unlabelled"),
        ("digits", "123"),
        ("nothing", None),
        *examples[:2],
    ]
    model = fit_language_model(
        spark.createDataFrame(examples, "lang STRING, text STRING"), steps=100
    )
    mostly_greek = f"{prose(20_000, 1)} {greek(60_000, 2)}"
    rows = [
        (None, greek(5, 99)),
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "kadefi"),
        (4, "kadefi"),
        (5, mostly_greek),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "score")
    predictions = collect_sorted_rows(
        identify_language(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert [language for _, language, _ in predictions] == [
        "greek",
        "und",
        "und",
        "und",
        "latin",
        "latin",
        "greek",
    ]
    assert all(
        score == 0 if language == "und" else 0.5 < score <= 1
        for _, language, score in predictions
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], "lang STRING, text STRING"))
    assert collect_sorted_rows(
        identify_language(documents(spark, [(1, "word")]), model)
    ) == [(1, "word", "und", 0.0)]


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, market, tmp_path
):
    docs_df = read_corpus_table(spark, market)
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_pdf = (
        document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert len(predictions_pdf) > 300 and "hidden" not in set(
        predictions_pdf["lang_pred"]
    )
    assert (predictions_pdf["lang_pred"] == predictions_pdf["lang"]).mean() > 0.98
