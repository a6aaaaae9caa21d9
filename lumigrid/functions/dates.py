"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))
