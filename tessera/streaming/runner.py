"""Running streams: start to a sink, run to the end of the available input, report metrics.

``run_replay`` closes every event-time window at the end of a finite replay: a watermark only
moves with the largest event time seen, so the last windows of a finite input would otherwise
stay open. After all input, one more batch brings rows far in the future with NULL payload and
keys, so they yield no token and no group of their own is ever emitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.session import scratch_path

END_OF_STREAM = "2200-01-01 00:00:00"


def run_replay(start: Callable[[DataFrame], StreamingQuery], stream: DataFrame, time_col: str | tuple[str, ...] = "ts") -> StreamingQuery:
    """Run the job that ``start`` makes of a stream over all available input, then close its windows.

    ``start`` is called twice with the same checkpoint: the second run finds only the end marker,
    which is a batch of its own however many batches the input took. The job must not be resumed
    with new input afterwards.
    """
    time_cols = (time_col,) if isinstance(time_col, str) else tuple(time_col)
    spark, folder = stream.sparkSession, scratch_path(stream.sparkSession, "end-marker")
    spark.createDataFrame([], stream.schema).write.parquet(folder)
    with_marker = stream.unionByName(spark.readStream.schema(stream.schema).parquet(folder))
    run_available(start(with_marker))
    end_marker(spark, stream.schema, time_cols).write.mode("append").parquet(folder)
    return run_available(start(with_marker))


def end_marker(spark: SparkSession, schema: StructType, time_cols: tuple[str, ...]) -> DataFrame:
    """Rows that close every window: two moments, as what closes one must have come before the latest arrival."""
    time = F.to_timestamp(F.lit(END_OF_STREAM)) + F.make_dt_interval(secs=F.col("id"))
    return spark.range(2).coalesce(1).select(
        *[(time if f.name in time_cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def run_available(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait until a stream started with ``availableNow`` has processed all its input."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Let a stream with a processing-time trigger process all its input, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows dropped as late by the stateful operators, summed over the recent progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
