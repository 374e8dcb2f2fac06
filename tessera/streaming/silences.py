"""Silences of publishers: stretches of event time in which a key published nothing.

Each key's state is a list of the spans in which it kept publishing. A silence lies between two of
them. A late message may lengthen, join or add spans, which shortens, removes or splits silences that
were reported before. A timer in event time reports the silence after the last message while it
lasts, as soon as messages of other keys show that the time has passed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tessera.streaming.dedup import state_on_disk

_REPORT = Row("key", "start_us", "end_us", "state")


def merged_spans(spans: list[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    """Spans in order, joined where no more than ``gap`` lies between them."""
    found: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if found and first - found[-1][1] <= gap:
            found[-1] = (found[-1][0], max(found[-1][1], last))
        else:
            found.append((first, last))
    return found


class _Silences(StatefulProcessor):
    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getValueState("spans", "firsts array<long>, lasts array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = [(row.first_us, row.last_us) for row in rows if row.first_us is not None]
        if not new:
            return
        old = list(zip(*self.spans.get(), strict=True)) if self.spans.exists() else []
        spans = merged_spans(old + new, self.gap)
        self.spans.update(tuple(map(list, zip(*spans, strict=True))))
        before, now = ({a[1]: b[0] for a, b in zip(some, some[1:], strict=False)} for some in (old, spans))
        for start in before.keys() - now.keys():
            yield _REPORT(key[0], start, None, "withdrawn")
        for start, end in now.items():
            if before.get(start) != end:
                yield _REPORT(key[0], start, end, "over")
        if not old or old[-1][1] != spans[-1][1]:
            if old and old[-1][1] not in now:  # may have been reported as lasting
                yield _REPORT(key[0], old[-1][1], None, "withdrawn")
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer((spans[-1][1] + self.gap) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield _REPORT(key[0], self.spans.get()[1][-1], None, "lasting")

    def close(self) -> None:
        pass


def _spans_of(gap: int):
    """Reduce a partition's messages to a few spans for each key, and one row that moves the clock."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key, us = batch.columns
            rows = pa.table({"key": key, "slot": pc.floor(pc.divide(us.cast(pa.float64()), gap)), "us": us})
            found = rows.group_by(["key", "slot"]).aggregate([("us", "min"), ("us", "max")])
            latest = pc.max(us).as_py()
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([*found["key"].chunks, pa.nulls(1, key.type)]), pa.concat_arrays([*found["us_min"].chunks, pa.nulls(1, pa.int64())]),
                pa.concat_arrays([*found["us_max"].chunks, pa.nulls(1, pa.int64())]), pa.array([None] * len(found) + [latest], pa.int64()),
            ], ["key", "first_us", "last_us", "clock_us"])

    return run


def start_silences(
    stream: DataFrame, key_col: str, time_col: str, gap_seconds: float, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Report silences of more than ``gap_seconds`` as they begin, end and change; ``read_silences`` reads them.

    Every row counts, however late, and neither copies nor the order of arrival matter. Each
    micro-batch writes a folder of its own with overwrite, so a replayed batch repeats nothing.
    """
    out, gap = output_dir.rstrip("/"), round(gap_seconds * 1_000_000)
    rows = stream.select(F.col(key_col).alias("key"), F.unix_micros(F.col(time_col).cast("timestamp")).alias("us")).where("us IS NOT NULL")
    kind = stream.schema[key_col].dataType.simpleString()
    spans = rows.mapInArrow(_spans_of(gap), f"key {kind}, first_us long, last_us long, clock_us long")
    # Rows behind the watermark would be dropped. So only the clock's own rows have an event time.
    clocked = spans.withColumn("clock", F.timestamp_micros("clock_us")).withWatermark("clock", "0 seconds")
    reports = clocked.groupBy("key").transformWithState(
        _Silences(gap), f"key {kind}, start_us long, end_us long, state string", "Append", "EventTime"
    )
    stream.sparkSession.createDataFrame([], reports.schema).write.mode("overwrite").parquet(f"{out}/batch_id=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = reports.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    with state_on_disk(stream.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_silences(spark: SparkSession, output_dir: str) -> DataFrame:
    """(key, silence_start, silence_end) as last reported; a silence that still lasts has no end."""
    # In one micro-batch, what is over or lasts counts more than what was withdrawn.
    latest = F.row_number().over(Window.partitionBy("key", "start_us").orderBy(F.desc("batch_id"), F.col("state") == "withdrawn"))
    reports = spark.read.parquet(output_dir).withColumn("age", latest).where("age = 1 AND state <> 'withdrawn'")
    return reports.select("key", F.timestamp_micros("start_us").alias("silence_start"), F.timestamp_micros("end_us").alias("silence_end"))
