"""Date and time arithmetic on ``timestamp_ntz`` columns.

Several built-ins (``date_trunc``, ``unix_micros``, ``timestamp_diff``) convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

import re
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofweek,
    hour,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    unix_date,
    when,
)

from swipewatch.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Batches are consecutive weeks counted from this Sunday, named after their first and last day.
BATCH_ORIGIN = date(2018, 6, 17)
BATCH_DAYS = 7
BATCH_DATE_FORMAT = "dd_MM_yyyy"
_DAY_FIRST_PATTERN = r"^([0-9]{2})_([0-9]{2})_([0-9]{4})"


def date_of(time: ColumnOrName = "tx_datetime") -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Return midnight at the start of a date, or of a timestamp's date."""
    return date_of(day).cast("timestamp_ntz")


def timestamp_at_offset(start: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the timestamp ``seconds`` after midnight on the date of ``start``."""
    return timestamp_add("SECOND", as_column(seconds), start_of_day(start))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_at_offset(time, hour(time) * 3600)


def micros_of_day(time: ColumnOrName) -> Column:
    """Return the number of microseconds since midnight."""
    return ((as_column(time) - start_of_day(time)) * MICROS_PER_SECOND).cast("long")


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return unix_date(date_of(time)).cast("long") * MICROS_PER_DAY + micros_of_day(time)


def calendar_fields(time: ColumnOrName = "tx_datetime") -> dict[str, Column]:
    """Return the model's calendar features: ``day_of_week`` (Sunday 1 to Saturday 7) and ``hour`` (0 to 23)."""
    return {"day_of_week": dayofweek(date_of(time)), "hour": hour(time)}


def batch_start(
    time: ColumnOrName = "tx_datetime",
    days: int = BATCH_DAYS,
    origin: date = BATCH_ORIGIN,
) -> Column:
    """Return the start date of the batch containing ``time``; by default the Sunday on or before it."""
    day = date_of(time)
    return date_sub(day, pmod(datediff(day, lit(origin)), lit(days)))


def in_batch(start_date: date | None, time: ColumnOrName = "tx_datetime") -> Column:
    """Build a predicate for the batch starting on ``start_date`` (a Sunday), or for all rows if it is ``None``.

    The predicate can be pushed down to the scan.
    """
    if start_date is None:
        return lit(True)
    if (start_date - BATCH_ORIGIN).days % BATCH_DAYS:
        raise ValueError(f"a batch starts on a Sunday, which {start_date} is not")
    start_ts, end_ts = (
        start_of_day(lit(day))
        for day in (start_date, start_date + timedelta(BATCH_DAYS))
    )
    return (as_column(time) >= start_ts) & (as_column(time) < end_ts)


def is_late_arrival(
    arrival_time: ColumnOrName = "received_at", time: ColumnOrName = "tx_datetime"
) -> Column:
    """Return true if a row arrived at or after the midnight that ends its batch."""
    return date_of(arrival_time) >= date_add(batch_start(time), BATCH_DAYS)


def batch_name(time: ColumnOrName = "tx_datetime") -> Column:
    """Aggregate the min and max dates into a ``dd_MM_yyyy-dd_MM_yyyy`` name. Names do not sort chronologically."""
    day = date_of(time)
    return concat_ws(
        "-",
        date_format(F.min(day), BATCH_DATE_FORMAT),
        date_format(F.max(day), BATCH_DATE_FORMAT),
    )


def first_day_of(name: ColumnOrName) -> Column:
    """Parse the start date from a batch name. Return null if the name has no valid date prefix."""
    prefix = as_column(name).substr(1, 10)
    return when(
        prefix.rlike(_DAY_FIRST_PATTERN),
        regexp_replace(prefix, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def batch_order(name: str) -> tuple[int, str]:
    """Return a sort key that orders batches by start date, then name. Names without a valid date sort first."""
    if date_match := re.match(_DAY_FIRST_PATTERN, name):
        with suppress(ValueError):
            return date(*map(int, reversed(date_match.groups()))).toordinal(), name
    return 0, name
