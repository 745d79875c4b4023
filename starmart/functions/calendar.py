"""Calendar and clock parts for the date and time dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(d: Column | str) -> dict[str, Column]:
    """Year, month, day of month and quarter of a date, as ints."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
    }


def time_parts(t: Column | str) -> dict[str, Column]:
    """Hour, minute and second of a normalized ``HH:mm:ss`` text, as ints.

    Taken from the text itself rather than through a timestamp, so that no
    time zone or daylight-saving rule can shift them.
    """
    t = _col(t)
    return {
        "hour": F.substring(t, 1, 2).cast("int"),
        "minute": F.substring(t, 4, 2).cast("int"),
        "second": F.substring(t, 7, 2).cast("int"),
    }


def time_of_day(hour: Column | str) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, Night otherwise (NULL too)."""
    h = _col(hour)
    return (
        F.when(h.between(5, 11), F.lit("Morning"))
        .when(h.between(12, 16), F.lit("Afternoon"))
        .when(h.between(17, 20), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def event_timestamp(d: Column | str, normalized_time: Column | str) -> Column:
    """Zone-less timestamp of a date at a normalized ``HH:mm:ss`` time.

    NULL when either part is NULL.  Built from integer parts, so the session
    time zone plays no role.
    """
    d = _col(d)
    p = time_parts(normalized_time)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), p["hour"], p["minute"], p["second"]
    )
