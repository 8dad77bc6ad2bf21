"""UTC date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    day = utc_day(instant)
    return F.date_sub(day, F.weekday(day))
