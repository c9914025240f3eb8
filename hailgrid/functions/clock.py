"""Timestamp arithmetic in epoch microseconds, so results are independent of the session time zone."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from hailgrid.functions import ColumnOrName, as_column, floor_div

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Valid timestamp range (years 1 to 9999) in epoch milliseconds.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def min_timestamp() -> Column:
    return timestamp_millis(lit(MIN_TIMESTAMP_MS))


def max_timestamp() -> Column:
    return timestamp_millis(lit(MAX_TIMESTAMP_MS))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta = MINUTE) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional count of ``unit``; negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / float(to_micros(unit))


def period_index(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``length`` that contains ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(length))


def period_start(timestamp: ColumnOrName, length: timedelta) -> Column:
    return timestamp_micros(period_index(timestamp, length) * to_micros(length))


def period_end_ms(timestamp: ColumnOrName, length: timedelta) -> Column:
    return (period_index(timestamp, length) + 1) * to_millis(length)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    return pmod(period_index(timestamp, HOUR), 24).cast("int")


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def is_on_utc_day(timestamp: ColumnOrName, day: date) -> Column:
    """Check ``utc_day(timestamp) == day`` with a range filter that allows Parquet predicate pushdown."""
    midnight = timestamp_micros(lit(to_micros(day - date(1970, 1, 1))))
    return (as_column(timestamp) >= midnight) & (
        as_column(timestamp) < shift_timestamp(midnight, DAY)
    )


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned sliding windows of ``length`` that start every ``slide``. Window ends are exclusive."""

    length: timedelta = QUARTER_HOUR
    slide: timedelta = timedelta(minutes=5)

    def __post_init__(self):
        if not 0 < to_millis(self.slide) <= to_millis(self.length):
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def pane(self) -> timedelta:
        """The pane size: the GCD of length and slide. All timestamps in a pane belong to the same windows."""
        return timedelta(
            milliseconds=math.gcd(to_millis(self.length), to_millis(self.slide))
        )

    def ends_ms(self, timestamp: ColumnOrName) -> Column:
        """Return an array of the end times, in epoch milliseconds, of all windows containing ``timestamp``."""
        length_ms = to_millis(self.length)
        slide_ms = to_millis(self.slide)
        first_end = (
            period_index(shift_timestamp(timestamp, -self.length), self.slide) + 1
        ) * slide_ms + length_ms
        last_end = period_index(timestamp, self.slide) * slide_ms + length_ms
        return sequence(first_end, last_end, lit(slide_ms))
