"""Event-time windows as plain columns.

Windows are half-open ``[start, start + length)`` and aligned to the Unix epoch, the same on a
batch table and a stream, so a batch query over all rows equals a stream with nothing late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling(ts: str | Column, length: str = "10 seconds") -> Column:
    """The tumbling window (struct start, end) holding each timestamp."""
    return F.window(ts, length)


def sliding(ts: str | Column, length: str = "60 seconds", slide: str = "10 seconds") -> Column:
    """Every sliding window holding each timestamp (a row falls in length / slide windows)."""
    return F.window(ts, length, slide)


def with_window(df: DataFrame, ts: str, length: str = "10 seconds") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    w = tumbling(ts, length)
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def window_end_of(ts: Column, length_seconds: int) -> Column:
    """End of the epoch-aligned window of ``length_seconds`` holding ``ts`` (microsecond exact)."""
    us = F.unix_micros(ts)
    step = length_seconds * 1_000_000
    start = us - F.pmod(us, F.lit(step))
    return F.timestamp_micros(start + step)


def with_event_time(df: DataFrame, seconds_col: str, name: str = "ts") -> DataFrame:
    """Attach an event time from epoch seconds (fractions allowed) as a timestamp column."""
    return df.withColumn(name, F.timestamp_micros((F.col(seconds_col) * 1_000_000).cast("bigint")))
