"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp_col) / (SECONDS_PER_DAY * 1e6)).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, so consecutive months differ by one even across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)
