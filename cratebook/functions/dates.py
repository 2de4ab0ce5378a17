"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    substring,
    to_date,
    trunc,
    unix_date,
    year,
)


def timestamp_ntz_literal(iso_string: str) -> Column:
    """Convert an ISO date or timestamp to a ``timestamp_ntz`` literal, comparable with load timestamps."""
    return lit(iso_string).cast("timestamp_ntz")


def month_key(date: Column | str) -> Column:
    """Format a date, timestamp or ISO date string as ``yyyy-MM``."""
    return substring(to_date(date).cast("string"), 1, 7)


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts hours that fall in a DST gap."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def delivery_days() -> Column:
    """Return the days from a line's ship date to its receipt date; negative if the dates are reversed."""
    return datediff("l_receiptdate", "l_shipdate")


def period_index(date: Column | str, days: int) -> Column:
    """Return the index of the period containing ``date``, counting periods of ``days`` days from the Unix epoch."""
    return floor(unix_date(to_date(date)) / days)
