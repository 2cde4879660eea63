"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(instant: Column, interval: timedelta) -> Column:
    """Return the index of the `interval`-sized bucket that contains `instant`, counted from the Unix epoch."""
    epoch_micros = unix_micros(instant)
    interval_micros = lit(to_microseconds(interval))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, interval_micros), interval_micros
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of `instant`."""
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))
