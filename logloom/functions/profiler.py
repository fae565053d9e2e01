"""Arithmetic over profiler documents and storage statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_GB = 1024**3


def lock_wait_ms(lock_stats: Column) -> Column:
    """(read + write lock acquisition micros) / 1000; NULL when any part is missing."""
    acq = lock_stats.getField("time_acquiring_micros")
    return (acq.getField("r") + acq.getField("w")) / F.lit(1000.0)


def net_ms(millis: Column, wait_ms: Column) -> Column:
    """Execution time without lock waiting; NULL when the wait is unknown."""
    return millis.cast("double") - wait_ms


def lock_share(wait_ms: Column, millis: Column) -> Column:
    """Percentage of an operation's time spent waiting; NULL for 0 ms or no wait."""
    return F.try_divide(wait_ms * F.lit(100.0), millis.cast("double"))


def gigabytes(bytes_col: Column) -> Column:
    """Bytes as gigabytes (1024^3) in double precision."""
    return bytes_col.cast("double") / F.lit(float(BYTES_PER_GB))
