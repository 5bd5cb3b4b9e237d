"""Date and time expressions: offsets in text, boundary counts, calendar labels.

Every function returns a Column built from Spark's own functions.  None of
them depends on the session time zone: wall-clock values are
``timestamp_ntz`` and offsets are applied by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter month names in calendar order, as used in budget sheet columns.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_LOCAL_PART = r"^(.*?)(Z|[+-][0-9]{2}:?[0-9]{2})?$"
_OFFSET = r"([+-])([0-9]{2}):?([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(text) -> Column:
    """ISO text with an optional offset (``+02:00``, ``Z``) as UTC wall-clock.

    ``2024-01-01T10:00:00+02:00`` gives ``2024-01-01 08:00:00``; text without
    an offset is already UTC.  Microseconds are kept.  Unreadable text gives
    NULL rather than failing the job.
    """
    text = _col(text)
    local = F.regexp_extract(text, _LOCAL_PART, 1).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(text, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, _OFFSET, 2)
    minutes = F.regexp_extract(text, _OFFSET, 3)
    offset_min = F.when(
        hours != "", sign * (hours.cast("int") * 60 + minutes.cast("int"))
    ).otherwise(F.lit(0))
    return local - F.make_dt_interval(F.lit(0), F.lit(0), offset_min, F.lit(0))


def wall_clock(text) -> Column:
    """Text ``yyyy-MM-ddTHH:mm:ss`` without zone as a wall-clock timestamp."""
    return _col(text).try_cast("timestamp_ntz")


def epoch_minute(ts) -> Column:
    """Minutes from 1970-01-01 00:00 to the minute ``ts`` falls in."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
    return days.cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def micros_of_day(ts) -> Column:
    """Microseconds since midnight of a wall-clock timestamp."""
    ts = _col(ts)
    secs = F.date_part(F.lit("SECOND"), ts)
    return (
        F.hour(ts).cast("bigint") * 3_600_000_000
        + F.minute(ts).cast("bigint") * 60_000_000
        + (secs * 1_000_000).cast("bigint")
    )


def minute_boundaries(start, end) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``:
    10:00:59 to 10:01:01 is one minute, 10:01:01 to 10:01:59 is none."""
    return (epoch_minute(end) - epoch_minute(start)).cast("bigint")


def day_boundaries(start, end) -> Column:
    """Signed number of midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def month_end(year, month) -> Column:
    """Last day of a month given its year and number (1-12)."""
    return F.last_day(F.make_date(_col(year), _col(month), F.lit(1)))


def month_number(name) -> Column:
    """Number 1-12 of a three-letter month name (``jan`` … ``dec``, any case)."""
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(_col(name))).cast("int")


def easter_sunday(year) -> Column:
    """Easter Sunday of a Gregorian year (anonymous Gregorian computus), as
    integer column arithmetic so it runs inside code generation."""
    y = _col(year).cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451).cast("int")
    n = h + l_ - 7 * m + 114
    return F.make_date(y, F.floor(n / 31).cast("int"), (n % 31) + 1)


def date_labels(d) -> dict[str, Column]:
    """Day, weekday, month, quarter, ISO week and year labels of a date.

    Day, month, year and ISO fields are text; Monday is weekday 1; the ISO
    week is zero-padded ('01') and paired with its ISO week-year.
    """
    d = _col(d)
    quarter = F.quarter(d)
    iso_week = F.weekofyear(d)
    return {
        "day_actual": F.dayofmonth(d).cast("string"),
        "day_zero_added": F.date_format(d, "dd"),
        "weekday_actual": (F.weekday(d) + 1).cast("bigint"),
        "weekday_name_short": F.date_format(d, "EEE"),
        "weekday_name_long": F.date_format(d, "EEEE"),
        "month_actual": F.month(d).cast("string"),
        "month_zero_added": F.date_format(d, "MM"),
        "month_name_short": F.date_format(d, "MMM"),
        "month_name_long": F.date_format(d, "MMMM"),
        "quarter_actual": quarter.cast("int"),
        "quarter_name": F.concat(F.lit("Q"), quarter.cast("string")),
        "year_quarter_name": F.concat(F.year(d).cast("string"), F.lit("Q"), quarter.cast("string")),
        "day_of_year": F.dayofyear(d).cast("bigint"),
        "iso_week_of_year": F.lpad(iso_week.cast("string"), 2, "0"),
        "iso_year": F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        "year": F.year(d).cast("string"),
    }


def period_bounds(d) -> dict[str, Column]:
    """First and last day of the month and first day of the year, at midnight."""
    d = _col(d)
    return {
        "first_day_of_month": F.trunc(d, "month").cast("timestamp_ntz"),
        "end_of_month": F.last_day(d).cast("timestamp_ntz"),
        "first_day_of_year": F.trunc(d, "year").cast("timestamp_ntz"),
    }


def clock_labels(ts) -> dict[str, Column]:
    """Hour, minute and second numbers and padded ``HH:00:00``, ``HH:mm:00``
    and ``HH:mm:ss`` labels of a timestamp."""
    ts = _col(ts)
    return {
        "hour_int": F.hour(ts).cast("bigint"),
        "minute_int": F.minute(ts).cast("bigint"),
        "second_int": F.second(ts).cast("bigint"),
        "hour_string": F.date_format(ts, "HH:00:00"),
        "minute_string": F.date_format(ts, "HH:mm:00"),
        "second_string": F.date_format(ts, "HH:mm:ss"),
    }


#: First hour of each part of the day; what lies before the first is night.
PARTS_OF_DAY = {5: "morning", 12: "noon", 18: "evening", 23: "night"}


def time_of_day(hour) -> Column:
    """Part of the day that an hour lies in; NULL for a NULL hour."""
    h, part = _col(hour), F.lit("night")
    for first, name in PARTS_OF_DAY.items():
        part = F.when(h >= first, name).otherwise(part)
    return F.when(h.isNotNull(), part)
