"""Jobs that apply each operator, with its default parameters, to a whole table in `data_dir`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.contamination import find_benchmark_overlaps
from barsmith.llm.html_text import extract_main_text
from barsmith.llm.language import fit_language_model, identify_language
from barsmith.llm.licenses import scan_licenses
from barsmith.llm.near_duplicates import find_near_duplicate_groups
from barsmith.llm.packing import pack_chunks
from barsmith.llm.repeats import remove_duplicate_substrings
from barsmith.llm.secrets import KINDS, SECRET_PATTERNS, scan_secrets
from barsmith.llm.tokens import tokenize_and_chunk
from barsmith.llm.top_k import quantize, find_top_inner_products
from barsmith.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    sample_labelled_docs,
    score_toxicity,
)
from barsmith.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Flag the third of all ids whose labels must be excluded from training. A null id is not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licences and count its phrase-rule matches, including those in a more specific notice."""

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    phrases = F.filter(
        "detections", lambda detection: detection["rule"].endswith("/phrase")
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start_word"]).alias("first_word"),
        F.array_max(phrases["start_word"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.concat(phrases, unsuppressed)).alias("labels"),
        F.coalesce(F.array_max(unsuppressed["score"]), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the deduplicated text."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, stride: int = 20, k: int = 20, scale: int = 64
) -> DataFrame:
    """Find the top `k` inner products for every `stride`-th embedding, using fixed-point arithmetic."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % stride == 0), vectors, k
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(
        sample_labelled_docs(read_corpus_table(spark, data_dir), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out(),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the documents that are not held out, then predict every document's language."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_language(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def secret_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest of those that match a fixed pattern.

    A fixed-pattern span covers the whole match, so the span of an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        span = F.concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        rank = F.array_position(F.lit(list(KINDS)), secret["kind"])
        return F.struct(secret["match_start"], rank, secret["end"], span.alias("span"))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, with the overlapping word count and matching item ids."""
    overlaps = find_benchmark_overlaps(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return overlaps.select(
        "doc_id",
        "contaminated",
        n_words.alias("n_overlap_words"),
        item_ids.alias("items"),
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each chunk of `docs` a sequence and offset. `tokenizer_dir` defaults to the `TOKENIZER_DIR` env var."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_chunks(tokenize_and_chunk(docs, tokenizer_path, with_ids=False))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)
