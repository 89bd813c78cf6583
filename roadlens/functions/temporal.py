"""Calendar expressions over local wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# Source format of crash times: month/day/year on a 12-hour clock with AM/PM;
# one-letter fields also accept unpadded values.
LOCAL_DATETIME_FORMAT = "M/d/yyyy h:m:s a"


def parse_local_datetime(c: Column | str, fmt: str = LOCAL_DATETIME_FORMAT) -> Column:
    """Parse wall-clock text into TIMESTAMP_NTZ; junk or impossible dates give NULL.

    The text is parsed as if it were UTC and the resulting epoch seconds are
    added to the NTZ epoch, so no session time zone (and no daylight-saving gap)
    can shift the value.
    """
    instant = F.try_to_timestamp(F.concat(_col(c), F.lit(" Z")), F.lit(fmt + " X"))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.expr(_NTZ_EPOCH))


_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def date_key(d: Column | str) -> Column:
    """Integer YYYYMMDD key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def sunday_week(d: Column | str) -> Column:
    """Week of year 0-53 with weeks starting on Sunday; days before the first Sunday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(d), "EEEE")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def shift_months(d: Column | str, n: int = -12) -> Column:
    """Calendar shift by ``n`` months, clamped to the end of the month."""
    return F.add_months(_col(d), n)


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Date attributes used by the date dimension, keyed by output name."""
    d = _col(d)
    dow = F.dayofweek(d).cast("bigint")
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "month_name": month_name(d),
        "week_of_year": sunday_week(d),
        "day_of_month": F.dayofmonth(d).cast("bigint"),
        "day_of_week": dow,
        "day_name": day_name(d),
        "is_weekend": dow.isin(1, 7),
    }
