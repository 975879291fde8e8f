"""All documents, insults and credentials in this module are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.workspace import materialize
from tests.llm.samples import (
    documents,
    prose,
    with_extra_columns,
    replace_words,
    write_documents,
)
from tests.tables import collect_sorted_rows

ITEM = prose(25, 1)
STORY = prose(200, 2)
LONG = prose(50_000, 3)
DOCUMENT_ROWS = [
    (1, f"{STORY} Nitwit. Nitwit. Nitwit."),
    (2, STORY),
    (2, STORY),
    (3, replace_words(STORY, [50])),
    (4, f"{prose(50, 4)} {replace_words(ITEM, [5, 12, 19])}"),
    (5, 'pwd = "n0t-Real#1"'),
    (6, None),
    (7, ""),
    (8, LONG),
    (None, "no id"),
]
TRAINING_EXAMPLES = [
    (n, prose(5 + n % 200, n) + " nitwit." * (n % 2)) for n in range(100, 400)
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = {
        "doc_id": [doc_id for doc_id, _ in TRAINING_EXAMPLES],
        "toxic": [doc_id % 2 for doc_id, _ in TRAINING_EXAMPLES],
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    write_documents(data_dir, [(0, ITEM)], "benchmark", id_column="item_id")
    return write_documents(data_dir, DOCUMENT_ROWS + TRAINING_EXAMPLES)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df = documents(spark, DOCUMENT_ROWS).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    docs_df = with_extra_columns(docs_df, "score", "kept", "row", "spans", "length")
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "toxicity": [None, 2, 2, 3, 4, 5, 6, 7, 8],
        "near_duplicates": [None, 2, 4, 5, 6, 7, 8],
        "decontamination": [None, 2, 5, 6, 7, 8],
        "secrets": [None, 2, 5, 6, 7, 8],
    }
    assert collect_sorted_rows(
        docs_df.filter("n_chars <> -1"), "doc_id", "text", "n_chars"
    ) == [(5, 'pwd = "[REDACTED]"', 18)]
    packed_df = corpus_pipeline.pack(spark, docs_df, corpus).filter("piece = 0")
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")
    ] == doc_ids_by_stage["secrets"]


def test_every_stage_handles_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus).collect() == []


def test_pipeline_packs_exactly_the_clean_documents(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus).filter("piece = 0")
    assert [doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")] == [
        None,
        2,
        5,
        6,
        7,
        8,
        *range(100, 400, 2),
    ]
