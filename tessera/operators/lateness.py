"""Arrival-order watermarks: which rows a windowed stream drops as late.

A stream that reads rows in arrival order (equal arrival times together) keeps a watermark:
the largest event time among rows that arrived strictly earlier, less a delay. A row is late
when the end of its event-time window is at or before that watermark.

``with_arrival_watermark`` computes that watermark for every row of a table, which gives the
exact outcome of such a stream in one batch job, for audits and for the final result of a
replay. The watermark is a prefix maximum in arrival order, computed so that no step holds more
than a bounded slice of the data, however the rows are spread over time:

1. rows are reduced to one row per distinct arrival time (largest event time), aggregating
   partially before the shuffle, so a burst of equal arrival times costs nothing extra;
2. within one arrival second, a window over those distinct arrival times (at most 10^6 per
   second at microsecond precision) gives the maximum of strictly earlier arrivals;
3. within one day, a window over per-second maxima (at most 86,400 per day) gives the maximum
   of earlier seconds; a window over per-day maxima (one row per day) gives earlier days;
4. the per-arrival watermark joins back to the rows by arrival time; adaptive execution splits
   a hot arrival time across tasks.

The per-arrival table feeds three steps, so it is checkpointed once to the session's checkpoint
folder (shared storage on a cluster) instead of being recomputed from the source by each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.windows import window_end_of
from tessera.session import checkpoint_root

_US = "_arrival_us"
_SEC = "_arrival_sec"
_DAY = "_arrival_day"


def arrival_watermarks(df: DataFrame, event_col: str, arrival_col: str, materialize: bool = True) -> DataFrame:
    """(_arrival_us, _raw_watermark): per distinct arrival time, max event time (µs) of earlier ones.

    ``materialize`` checkpoints the per-arrival table; callers whose input is already cached
    (a micro-batch) turn it off.
    """
    per_arrival = df.groupBy(F.unix_micros(F.col(arrival_col)).alias(_US)).agg(
        F.max(F.unix_micros(F.col(event_col))).alias("_mx")
    )
    per_arrival = per_arrival.select(
        _US, "_mx", F.floor(F.col(_US) / 1_000_000).alias(_SEC), F.floor(F.col(_US) / 86_400_000_000).alias(_DAY)
    )
    if materialize:
        checkpoint_root(df.sparkSession)
        per_arrival = per_arrival.checkpoint(eager=True)
    in_second = Window.partitionBy(_SEC).orderBy(_US).rowsBetween(Window.unboundedPreceding, -1)
    per_arrival = per_arrival.withColumn("_before_in_sec", F.max("_mx").over(in_second))

    seconds = per_arrival.groupBy(_DAY, _SEC).agg(F.max("_mx").alias("_sec_max"))
    days = seconds.groupBy(_DAY).agg(F.max("_sec_max").alias("_day_max"))
    days = days.select(
        _DAY, F.max("_day_max").over(Window.orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)).alias("_before_day")
    )
    in_day = Window.partitionBy(_DAY).orderBy(_SEC).rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.withColumn("_before_sec", F.max("_sec_max").over(in_day)).join(days, _DAY)
    seconds = seconds.select(_SEC, F.greatest("_before_sec", "_before_day").alias("_before_second"))

    return per_arrival.join(seconds, _SEC).select(
        _US, F.greatest("_before_in_sec", "_before_second").alias("_raw_watermark")
    )


def with_arrival_watermark(
    df: DataFrame, event_col: str, arrival_col: str, delay_seconds: float = 0.0, name: str = "watermark"
) -> DataFrame:
    """Add ``name``: max ``event_col`` over rows with a strictly smaller ``arrival_col``, less the delay.

    NULL for the rows that arrive first.
    """
    marks = arrival_watermarks(df, event_col, arrival_col)
    delay_us = int(round(delay_seconds * 1_000_000))
    rows = df.withColumn(_US, F.unix_micros(F.col(arrival_col)))
    joined = rows.join(marks, _US, "left")
    return joined.withColumn(name, F.timestamp_micros(F.col("_raw_watermark") - F.lit(delay_us))).drop(
        _US, "_raw_watermark"
    )


def mark_late(
    df: DataFrame,
    event_col: str,
    arrival_col: str,
    window_seconds: int = 10,
    delay_seconds: float = 0.0,
) -> DataFrame:
    """Add ``window_end``, ``watermark`` and ``late`` (window_end <= watermark) to every row."""
    marked = with_arrival_watermark(df, event_col, arrival_col, delay_seconds)
    marked = marked.withColumn("window_end", window_end_of(F.col(event_col), window_seconds))
    return marked.withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
