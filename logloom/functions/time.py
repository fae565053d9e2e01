"""Date and time expressions.  Results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apache access-log time stamp, e.g. 30/Apr/2016:10:15:00 +0200 (English months).
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Period grains: month (the prepared table), day (the daily preparation),
# month name and year, and the day-first label of the profiler reports.
GRAINS = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "month_name": "MMMM yyyy", "day_first": "dd/MM/yyyy"}


def parse_log_time(text: Column, use_offset: bool = True) -> Column:
    """Instant of a log time stamp; NULL when it is not a valid date-time.

    With ``use_offset=False`` the ``+hhmm`` part is cut off and the wall-clock
    time is read as UTC.
    """
    if use_offset:
        return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))
    wall = F.substring_index(text, " ", 1)
    return F.try_to_timestamp(F.concat(wall, F.lit(" +0000")), F.lit(LOG_TIME_FORMAT))


def utc_wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """The wall-clock time of an instant in ``zone``, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(zone), ts)


def period(ts: Column, grain: str = "month", zone: str = "UTC") -> Column:
    """Label of the period holding an instant: ``yyyy-MM``, ``yyyy-MM-dd``, ..."""
    return F.date_format(utc_wall_clock(ts, zone), GRAINS.get(grain, grain))


def date_from_file_name(file_name: Column) -> Column:
    """Day written as ``DD-MM-YYYY`` just before ``.log`` or ``.log.gz`` at the end of a path.

    NULL when the last path segment does not end so or the date is invalid.
    """
    text = F.regexp_extract(file_name, r"(\d{2}-\d{2}-\d{4})\.log(?:\.gz)?$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "dd-MM-yyyy")
