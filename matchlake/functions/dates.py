"""Date and clock parsing that never depends on the run date or time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# HH:mm:ss.SSS with two-digit minutes and seconds below 60.
CLOCK_PATTERN = r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"
EPOCH_DAY = "1970-01-01"


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null when the text is not a valid date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def clock_on(day: Column, clock: Column) -> Column:
    """Wall-clock ``HH:mm:ss.SSS`` on ``day`` as a zone-less timestamp.

    Null when either part is null or invalid; the session time zone plays no part.
    """
    stamp = F.concat(day.cast("string"), F.lit(" "), clock)
    return F.when(clock.rlike(CLOCK_PATTERN), stamp.try_cast("timestamp_ntz"))


def clock_on_epoch(clock: Column) -> Column:
    """A period clock as a timestamp on 1970-01-01."""
    return clock_on(F.lit(EPOCH_DAY).cast("date"), clock)
