"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A seed hashes only the words at the 1 positions of a fixed mask, so it tolerates substitutions that would break every
contiguous n-gram with the same word count. Seeds shared by a document and a benchmark window produce a candidate
alignment, which is then verified word by word. This module uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.joins import join_lookup
from barsmith.workspace import materialize

WINDOW_WORDS = 16
MAX_SUBSTITUTIONS = 3
# For any 3 substitutions in a 16-word window, at least one of these masks can be placed to avoid all of them.
SEED_MASKS = ("1110111", "111000010011")
# Shorter benchmark items match unrelated text by chance.
MIN_ITEM_WORDS = 8

_ROW_KEY = ["row_hash", "row_check"]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_substitutions: int = MAX_SUBSTITUTIONS,
    masks: Sequence[str] = SEED_MASKS,
) -> DataFrame:
    """Annotate `docs` with a `contaminated` flag, the matched benchmark `item_ids` and the matching word `spans`.

    A document is contaminated if its `text` contains `window_words` consecutive words of a benchmark `text`, with at
    most `max_substitutions` of them substituted or cut off by the document's boundaries. Case and punctuation are
    ignored. Shorter items are matched in full with proportionally fewer substitutions, and items below
    `MIN_ITEM_WORDS` are skipped. A window shared by several items is attributed to the smallest `item_id`; a null id
    flags the document but is not listed.

    Every row is preserved and checked on its full text, even if its `doc_id` is null or duplicated. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. The three output columns overwrite any input columns
    with the same names.
    """
    overlaps = _find_overlaps(docs, benchmark, window_words, max_substitutions, masks)
    base_docs = docs.drop("contaminated", "item_ids", "spans")
    return join_lookup(
        _add_row_key(base_docs), overlaps, _ROW_KEY, spread_by="row_hash", how="left"
    ).select(
        "row.*",
        F.isnotnull("spans").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that `find_benchmark_overlaps` would flag, preserving all input columns."""
    overlaps = _find_overlaps(
        docs, benchmark, WINDOW_WORDS, MAX_SUBSTITUTIONS, SEED_MASKS
    ).select(*_ROW_KEY, F.lit(True).alias("found"))
    joined = join_lookup(
        _add_row_key(docs), overlaps, _ROW_KEY, spread_by="row_hash", how="left"
    )
    return joined.filter(F.isnull("found")).select("row.*")


def _add_row_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct and add a 96-bit join key.

    Unlike `doc_id`, the key is never null and is not shared by different texts.
    """
    row_hash = F.xxhash64("doc_id", "text")
    row_check = F.hash("doc_id", F.octet_length("text"))
    return docs.select(
        row_hash.alias("row_hash"),
        row_check.alias("row_check"),
        F.struct("*").alias("row"),
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_substitutions: int,
    masks: Sequence[str],
) -> DataFrame:
    """Return the row key, `item_ids` and `spans` of each contaminated document.

    Only seed hits and the texts containing them are shuffled, unless the benchmark is too large to broadcast.
    """
    if not 0 <= max_substitutions < window_words or not all(
        0 < len(mask) <= window_words for mask in masks
    ):
        raise ValueError("The masks and the substitutions must fit within the window.")
    texts = _add_row_key(docs).select(*_ROW_KEY, "row.text")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    benchmark_seeds = _explode_seeds(windows, ["window"], masks).withColumnRenamed(
        "position", "offset"
    )
    doc_seeds = _explode_seeds(
        texts.withColumn("words", _words("text")), _ROW_KEY, masks
    )
    hits = join_lookup(doc_seeds, benchmark_seeds, ["seed"], spread_by="row_hash")
    start = (F.col("position") - F.col("offset")).alias("start")
    alignments = materialize(hits.select(*_ROW_KEY, "window", start).distinct())

    candidates = join_lookup(
        texts, alignments.select(*_ROW_KEY).distinct(), _ROW_KEY, spread_by="row_hash"
    ).dropDuplicates(_ROW_KEY)
    aligned = join_lookup(alignments, windows, ["window"], spread_by="row_hash")
    aligned = aligned.join(
        candidates.select(*_ROW_KEY, _words("text").alias("own_words")).hint("merge"),
        _ROW_KEY,
    )
    word_matches = (
        F.get("words", i) == F.get("own_words", F.col("start") + i)
        for i in range(window_words)
    )
    substitutions = F.size("words") - sum(
        F.when(is_match, 1).otherwise(0) for is_match in word_matches
    )
    verified = aligned.filter(
        substitutions * window_words <= max_substitutions * F.size("words")
    )
    span = _span(
        F.greatest("start", F.lit(0)),
        F.least(F.col("start") + F.size("words"), F.size("own_words")),
    )
    return verified.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        _merge_spans(F.collect_set(span)).alias("spans"),
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build sliding word windows, deduplicated so that a template shared by many items does not multiply the hits."""
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        F.size("words") >= MIN_ITEM_WORDS
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    )
    windows = items.withColumn("start", starts).groupBy(
        F.slice("words", "start", window_words).alias("words")
    )
    return windows.agg(F.min("item_id").alias("item_id")).withColumn(
        "window", F.xxhash64("words")
    )


def _explode_seeds(
    df: DataFrame, keys: Sequence[str], masks: Sequence[str]
) -> DataFrame:
    """Return one `seed` row for each mask and each `position` in `words` where the mask fits."""
    position, seeds = F.col("position"), []
    for mask_index, mask in enumerate(masks):
        seed_words = [
            F.get("words", position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        seeds.append(
            F.when(
                position + len(mask) <= F.size("words"),
                F.xxhash64(F.lit(mask_index), *seed_words),
            )
        )
    positions = df.select(
        *keys,
        "words",
        F.explode(F.sequence(F.lit(0), F.size("words"))).alias("position")
    )
    return positions.select(
        *keys, "position", F.explode(F.array(*seeds)).alias("seed")
    ).filter(F.isnotnull("seed"))


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = _span(last["start"], F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.sort_array(spans),
        F.array().cast("ARRAY<STRUCT<start: INT, end: INT>>"),
        merge_span,
    )
