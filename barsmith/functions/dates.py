"""Date parsing and the calendar periods used to label bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_UNITS = {
    "weekly": "week",
    "monthly": "month",
    "quarterly": "quarter",
    "yearly": "year",
}
PERIOD_CYCLES = tuple(PERIOD_UNITS)
CYCLES = ("daily", *PERIOD_CYCLES)

# Label each period with its last calendar day, trading day or not, so an incomplete period has a stable key.
_PERIOD_ENDS = {
    "daily": F.to_date,
    "weekly": lambda day: F.next_day(F.date_sub(day, 1), "FRI"),
    "monthly": F.last_day,
    "quarterly": lambda day: F.date_sub(F.add_months(F.trunc(day, "quarter"), 3), 1),
    "yearly": lambda day: F.date_sub(F.add_months(F.trunc(day, "year"), 12), 1),
}


def format_yyyymmdd(day: date) -> str:
    """Format a date as yyyyMMdd, the format used by feeds, file names and snapshots."""
    return day.isoformat().replace("-", "")


def compact_date(text: Column | str) -> Column:
    """Parse exactly eight ASCII digits as a yyyyMMdd date; return null for any other input."""
    iso_text = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    # Avoid a regex, as this runs on every raw delivery: with a "1" on each side, only an all-digit string casts.
    is_eight_digits = (
        F.concat(F.lit("1"), text, F.lit("1"))
        .try_cast("long")
        .between(1_0001_0000_1, 1_9999_9999_1)
    )
    return F.when(is_eight_digits, iso_text.try_cast("date"))


def strict_compact_date(text: Column | str) -> Column:
    """Parse like `compact_date`, but fail the job on invalid non-null input."""
    parse_error = F.raise_error(F.concat(F.lit("Not a yyyyMMdd date: "), text))
    return F.when(F.isnotnull(text), F.coalesce(compact_date(text), parse_error))


def iso_date(text: Column | str) -> Column:
    """Parse a date in exact yyyy-MM-dd format; return null for any other input."""
    return F.regexp_extract(
        text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")


def period_end(day: Column | str, cycle: str) -> Column:
    """Return the last calendar day of the period containing `day`. Weeks run from Saturday to Friday."""
    if cycle not in _PERIOD_ENDS:
        raise ValueError(f"Unknown cycle {cycle!r}; choose from {', '.join(CYCLES)}.")
    return _PERIOD_ENDS[cycle](day)


def explode_periods(day: Column | str, cycles: Sequence[str]) -> Column:
    """Generate one row per cycle, with the columns `cycle` and `period_end`."""
    stack_args = [
        expr for cycle in cycles for expr in (F.lit(cycle), period_end(day, cycle))
    ]
    return F.stack(F.lit(len(cycles)), *stack_args).alias("cycle", "period_end")


def cycle_order(cycle: Column) -> Column:
    """Return a sort key that orders cycles from daily to yearly, with unknown cycles last."""
    return -F.array_position(F.lit(list(reversed(CYCLES))), cycle)


def month_number(day: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(day) * 12 + F.month(day)


def minute_number(time_col: str) -> Column:
    """Return a wall-clock minute index, built from the date and time fields so it is independent of time zone."""
    return (
        F.unix_date(F.col(time_col).cast("date")).cast("long") * 1440
        + F.hour(time_col) * 60
        + F.minute(time_col)
    )


def next_month_end(day: Column | str) -> Column:
    return F.last_day(F.add_months(day, 1))
