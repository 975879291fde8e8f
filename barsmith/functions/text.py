"""String predicates and labelling helpers. None of them trim whitespace or normalize case."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether `text` starts with any prefix, in a form that supports Parquet and JDBC predicate pushdown."""
    return any_of(text.startswith(prefix) for prefix in prefixes)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(*(F.when(cond, label) for label, cond in conditions.items()))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the order given."""
    return F.array_remove(
        F.array(
            *(F.when(cond, label).otherwise("") for label, cond in conditions.items())
        ),
        "",
    )
