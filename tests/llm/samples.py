"""Synthetic documents for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barsmith.sources.tables import table_path

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def replace_words(text: str, positions, tag: object = "") -> str:
    """Return `text` with the words at `positions` replaced by placeholder tokens."""
    return " ".join(
        f"x{tag}x{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def _to_arrow_table(
    rows: list[tuple], id_column: str = "doc_id", text_column: str = "text"
) -> pa.Table:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return pa.table({id_column: ids, text_column: texts})


def documents(spark: SparkSession, rows: list[tuple], **column_names: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, **column_names))


def write_documents(
    folder: Path, rows: list[tuple], table: str = "documents", **column_names: str
) -> str:
    pq.write_table(_to_arrow_table(rows, **column_names), folder / f"{table}.parquet")
    return str(folder)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.from_arrow(pq.read_table(table_path(data_dir, "documents"))).create(
            "documents"
        )
        return conn.sql(sql).to_arrow_table()


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names could collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*column_names, "odd.name"))
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
