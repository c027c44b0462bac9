"""Helpers for date partitions, snapshot paths and ``timestamp_ntz`` arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    dayofmonth,
    expr,
    hour,
    lit,
    lpad,
    make_timestamp_ntz,
    when,
)

from cardloom.schema import PARTITION_FIELDS

MICROS_PER_SECOND = 1_000_000


def date_parts(day: Column, padded: bool = False) -> tuple[Column, Column, Column]:
    """Extract the year, month and day from a date or ISO date string.

    The parts are integers, or zero-padded strings for use in paths if ``padded`` is set.
    """
    day = day.cast("date")
    parts = F.year(day), F.month(day), dayofmonth(day)
    if not padded:
        return parts
    return tuple(
        lpad(part.cast("string"), width, "0") for part, width in zip(parts, (4, 2, 2))
    )


def partition_columns(day: Column) -> dict[str, Column]:
    """Return the year, month and day partition columns for a date, keyed by column name."""
    return dict(zip(PARTITION_FIELDS, date_parts(day)))


def partition_values(day: date) -> tuple[int, int, int]:
    return day.year, day.month, day.day


def partition_filter(day: date) -> Column:
    """Build a predicate on the partition columns that prunes a scan to a single day."""
    year, month, day_of_month = map(col, PARTITION_FIELDS)
    return (year == day.year) & (month == day.month) & (day_of_month == day.day)


def snapshot_path(root: str, day: Column, stem: str | None = None) -> Column:
    """Build the path ``root/YYYY/MM/DD``, appending ``stem_YYYY-MM-DD.csv`` if a stem is given."""
    parts = date_parts(day, padded=True)
    segments = [lit(root.rstrip("/")), *parts] if root else list(parts)
    if stem is not None:
        segments.append(concat(lit(f"{stem}_"), concat_ws("-", *parts), lit(".csv")))
    return when(day.isNotNull(), concat_ws("/", *segments))


def snapshot_dir(root: str, day: date) -> str:
    """Return the ``snapshot_path`` directory for a Python date, as a string."""
    return f"{root.rstrip('/')}/{day.year:04d}/{day.month:02d}/{day.day:02d}"


def is_late_arrival(arrival_time: Column, day: Column) -> Column:
    """Check whether the data arrived on a later date than the day it belongs to."""
    return arrival_time.cast("date") > day


def epoch_micros(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, regardless of the session time zone."""
    elapsed = moment - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour without converting through the session time zone."""
    return make_timestamp_ntz(*date_parts(moment), hour(moment), lit(0), lit(0))
