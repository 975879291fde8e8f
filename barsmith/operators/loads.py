"""Key validation, deduplication and upserts for loading bar files into the serving table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import iso_date
from barsmith.functions.text import all_matching_labels, first_matching_label, non_empty
from barsmith.operators.joins import join_lookup
from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.quotes import with_finite_measures
from barsmith.schemas import BAR_KEY, MEASURES

MAX_KEY_LENGTH = 10
LOAD_OUTCOMES = ("inserted", "updated", "unchanged")


def upsert_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert new rows and fully replace matching ones, without deleting any. Both sides must have one row per key."""
    return (
        existing.join(incoming, list(keys), "left_anti")
        .unionByName(incoming)
        .select(*existing.columns)
    )


def is_valid_key_part(name: str) -> Column:
    """Check that a string column is non-empty and within the serving table's key length limit."""
    return F.zeroifnull(F.length(name)).between(1, MAX_KEY_LENGTH)


def key_validation_rules() -> dict[str, Column]:
    """Map each key validation rule to a condition that is true when a bar-file line violates it."""
    code, day, cycle = (non_empty(F.col(name)) for name in BAR_KEY)
    return {
        "code_missing": code.isNull(),
        "code_too_long": F.length(code) > MAX_KEY_LENGTH,
        "date_missing": day.isNull(),
        "date_invalid": day.isNotNull() & iso_date(day).isNull(),
        "cycle_missing": cycle.isNull(),
        "cycle_too_long": F.length(cycle) > MAX_KEY_LENGTH,
    }


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that have an invalid key, with the first violated rule as `reason`."""
    return lines.withColumn(
        "reason", first_matching_label(key_validation_rules())
    ).filter(F.isnotnull("reason"))


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(first_matching_label(key_validation_rules()).isNull())


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the last accepted raw line per file and key, with the count before deduplication as `line_count`."""
    line_count = F.count("*").alias("line_count")
    return get_latest_per_key(
        get_accepted_lines(lines), ["file_name", *BAR_KEY], ["line_id"], line_count
    )


def as_bars(accepted_lines: DataFrame) -> DataFrame:
    """Convert accepted lines to bars by casting `trade_date` to a date and replacing non-finite measures with null."""
    return with_finite_measures(
        accepted_lines.withColumn("trade_date", F.col("trade_date").try_cast("date"))
    )


def find_key_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and violated key rule. Every occurrence of a key duplicated within a file is listed."""
    file_key = ["file_name", *BAR_KEY]
    lines = lines.select("line_id", *file_key)
    violations = lines.withColumn(
        "rule", F.explode(all_matching_labels(key_validation_rules()))
    )
    duplicate_keys = (
        get_accepted_lines(lines)
        .groupBy(*file_key)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    duplicates = join_lookup(
        lines, duplicate_keys, file_key, spread_by="line_id"
    ).withColumn("rule", F.lit("duplicate_key"))
    return violations.unionByName(duplicates).select("line_id", "rule", *file_key)


def classify_load_outcomes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each incoming bar's `superseded` line count and 0/1 outcome flags, assuming files load in name order.

    Each bar is compared with its previous version, from the table or an earlier file, so one shuffle handles a whole
    backlog. `incoming` must have one row per file and key, so the number of files bounds the versions per key.
    """
    versions = with_finite_measures(existing).unionByName(
        incoming, allowMissingColumns=True
    )
    measures = F.struct(*MEASURES)
    previous = F.lag(measures).over(
        Window.partitionBy(*BAR_KEY).orderBy(F.asc_nulls_first("file_name"))
    )
    outcome = (
        F.when(previous.isNull(), "inserted")
        .when(previous.eqNullSafe(measures), "unchanged")
        .otherwise("updated")
    )
    classified = versions.withColumn("effect", outcome).filter(F.isnotnull("file_name"))
    return classified.select(
        "file_name",
        (F.col("line_count") - 1).alias("superseded"),
        *((F.col("effect") == name).cast("int").alias(name) for name in LOAD_OUTCOMES),
    )
