"""Windowed word counts on a stream, with lateness decided per arrival rather than per batch.

Spark moves a stream's watermark once per micro-batch, so whether a row is late depends on how
arrivals were grouped into batches. This job applies the arrival-order rule exactly, whatever
the batch boundaries: a row is late when its window ends at or before the largest event time of
all rows that arrived strictly before it (less a delay).

Each micro-batch (a static DataFrame in ``foreachBatch``):

1. reads the largest event time seen by earlier batches (one row per batch under
   ``<state>/progress``);
2. computes every row's watermark from that value and the rows of the batch that arrived
   earlier (``tessera.operators.lateness``), and drops late rows, counting them;
3. adds the counts of kept rows to the open windows, under ``<state>/open/end_hour=<h>/
   batch_id=<n>`` (h is the hour of the window end), so closing lists one folder per hour and
   reads only the hours it closes, however many batches have run;
4. closes the windows whose end the new watermark has passed: their totals are written once,
   as ``word,n`` text under ``<output>/batch_id=<n>/window_start=<epoch s>`` and as Parquet under
   ``<state>/closed``.

Every write of batch n is keyed by n or by the windows it closes and overwrites, so a batch
replayed after a failure produces the same files again. In a finite replay, an end-of-stream marker
(far-future event and arrival time, no text) closes the remaining windows: one with
``whole_arrivals``; otherwise two with different arrival times, as more rows of the last arrival
might follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import text_format as tf
from tessera.operators.debug import debug_tap
from tessera.operators.lateness import arrival_watermarks
from tessera.operators.tokens import TokenizerSpec, explode_tokens

WINDOW_END_US = "window_end_us"
END_HOUR = "end_hour"
HOUR_US = 3_600_000_000


PROGRESS_SCHEMA = "max_event_us bigint, last_arrival_us bigint, mark_us bigint, late_rows bigint, rows bigint"
CLOSED_SCHEMA = "window_start timestamp, window_end timestamp, word string, n bigint, csv_line string"


def _progress(spark: SparkSession, state: str, batch_id: int) -> tuple[int | None, int | None, int | None]:
    """Of all batches before ``batch_id``, in µs: largest event time, last arrival, and largest event time before that arrival."""
    if batch_id == 0:
        return None, None, None
    row = spark.read.parquet(f"{state}/progress/batch_id={batch_id - 1}").first()
    return row["max_event_us"], row["last_arrival_us"], row["mark_us"]


def _open_hours(spark: SparkSession, folder: str) -> list[int]:
    """The hours that have an open-window folder (one directory listing, no recursion)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    prefix = f"{END_HOUR}="
    return sorted(
        int(st.getPath().getName()[len(prefix):])
        for st in fs.listStatus(path)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    )


def start_arrival_word_count(
    stream: DataFrame,
    output_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    window_seconds: int = 10,
    delay_seconds: float = 0.0,
    event_col: str = "ts",
    arrival_col: str = "arrival",
    line_col: str = "line",
    tokenizer: TokenizerSpec = "space",
    available_now: bool = True,
    audit_cols: tuple[str, ...] = (),
    count_words: bool = True,
    debug: bool = False,
    whole_arrivals: bool = False,
) -> StreamingQuery:
    """Start the job; see the module notes for the folders it keeps.

    With ``audit_cols`` every late row is also written, with those columns, its window end and
    the watermark that dropped it, under ``<state>/late/batch_id=<n>``. With ``count_words``
    off, only the lateness (progress and audit) is kept: no window counts or files. With
    ``debug`` every closed (window, word, n) is logged once on the executors. With
    ``whole_arrivals`` the caller promises that rows of one arrival time never come in two batches,
    so a batch closes windows up to its own latest event time.
    """
    out, state = output_dir.rstrip("/"), state_dir.rstrip("/")
    step_us = window_seconds * 1_000_000
    delay_us = int(round(delay_seconds * 1_000_000))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, last_arrival, old = _progress(spark, state, batch_id)
        base = batch.select(
            F.unix_micros(F.col(arrival_col)).alias("_arrival_us"),
            F.unix_micros(F.col(event_col)).alias("_event_us"),
            *([F.col(line_col).alias("_line")] if count_words else []),
            F.col(event_col).alias("_event"),
            F.col(arrival_col).alias("_arrival"),
            *[F.col(c) for c in audit_cols],
        ).cache()
        marks = arrival_watermarks(base, "_event", "_arrival", materialize=False)
        # Rows that arrived together may come in two batches: neither makes the other late.
        tied = F.col("_arrival_us") == F.lit(last_arrival).cast("bigint")
        seen = F.when(tied, F.lit(old).cast("bigint")).otherwise(F.lit(before).cast("bigint"))
        rows = base.join(marks, "_arrival_us", "left").withColumn(
            "_watermark", F.greatest(F.col("_raw_watermark"), seen) - F.lit(delay_us)
        )
        rows = rows.withColumn("_window_end", F.col("_event_us") - F.pmod("_event_us", F.lit(step_us)) + step_us)
        rows = rows.withColumn("_late", F.coalesce(F.col("_window_end") <= F.col("_watermark"), F.lit(False))).cache()
        try:
            totals = rows.agg(
                F.max("_event_us").alias("batch_max"), F.count_if("_late").alias("late_rows"), F.count(F.lit(1)).alias("rows"),
                F.min("_arrival_us").alias("first"), F.max("_arrival_us").alias("last"), (F.max("_watermark") + delay_us).alias("mark"),
            ).first()
            if last_arrival is not None and totals["first"] is not None and totals["first"] < last_arrival:
                raise ValueError(f"batch {batch_id} holds rows that arrived before those of an earlier batch")
            if count_words:
                kept = rows.where(~F.col("_late")).select(F.col("_window_end").alias(WINDOW_END_US), "_line")
                words = explode_tokens(kept, tokenizer, "_line", keep=[WINDOW_END_US], token_col="word")
                counts = words.groupBy(WINDOW_END_US, "word").agg(F.count(F.lit(1)).alias("n"))
                counts = counts.withColumn(END_HOUR, F.floor(F.col(WINDOW_END_US) / HOUR_US)).withColumn(
                    "batch_id", F.lit(batch_id)
                )
                (
                    counts.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy(END_HOUR, "batch_id")
                    .parquet(f"{state}/open")
                )
            if audit_cols:
                late = rows.where("_late").select(
                    *audit_cols,
                    F.timestamp_micros("_window_end").alias("window_end"),
                    F.timestamp_micros("_watermark").alias("watermark"),
                )
                late.write.mode("overwrite").parquet(f"{state}/late/batch_id={batch_id}")
        finally:
            rows.unpersist()
            base.unpersist()

        largest = lambda *values: max((v for v in values if v is not None), default=None)
        mark = largest(before, totals["batch_max"]) if whole_arrivals else largest(old, totals["mark"])
        spark.createDataFrame(
            [(largest(before, totals["batch_max"]), largest(last_arrival, totals["last"]), mark, totals["late_rows"], totals["rows"])],
            PROGRESS_SCHEMA,
        ).write.mode("overwrite").parquet(f"{state}/progress/batch_id={batch_id}")

        # More rows of the last arrival may follow, so only what came before it closes windows.
        old_mark = None if old is None else old - delay_us
        new_mark = None if mark is None else mark - delay_us
        if new_mark is None or not count_words:
            return
        low = None if old_mark is None else old_mark // HOUR_US
        hours = [h for h in _open_hours(spark, f"{state}/open") if (low is None or h >= low) and h <= new_mark // HOUR_US]
        if not hours:
            return
        open_counts = spark.read.option("basePath", f"{state}/open").parquet(
            *[f"{state}/open/{END_HOUR}={h}" for h in hours]
        )
        closing = open_counts.where(F.col(WINDOW_END_US) <= new_mark)
        if old_mark is not None:
            closing = closing.where(F.col(WINDOW_END_US) > old_mark)
        closed = closing.groupBy(WINDOW_END_US, "word").agg(F.sum("n").cast("bigint").alias("n")).select(
            F.timestamp_micros(F.col(WINDOW_END_US) - step_us).alias("window_start"),
            F.timestamp_micros(F.col(WINDOW_END_US)).alias("window_end"),
            "word",
            "n",
            tf.csv_pair(F.col("word"), F.col("n")).alias("csv_line"),
        ).cache()
        try:
            closed.write.mode("overwrite").parquet(f"{state}/closed/batch_id={batch_id}")
            if debug:
                debug_tap(closed.select("window_start", "word", "n"), enabled=True).write.format("noop").mode(
                    "overwrite").save()
            (
                closed.select("csv_line", F.unix_seconds("window_start").alias("window_start"))
                .repartition("window_start")
                .write.mode("overwrite")
                .partitionBy("window_start")
                .text(f"{out}/batch_id={batch_id}")
            )
        finally:
            closed.unpersist()

    spark = stream.sparkSession
    spark.createDataFrame([], CLOSED_SCHEMA).write.mode("overwrite").parquet(f"{state}/closed/batch_id=-1")
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_closed_windows(spark: SparkSession, state_dir: str, *more: str) -> DataFrame:
    """(window_start, window_end, word, n, csv_line) of every window closed so far; ``batch_id`` on request."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/closed").select("window_start", "window_end", "word", "n", "csv_line", *more)


def late_rows(spark: SparkSession, state_dir: str) -> int:
    """Rows dropped as late over all processed batches."""
    row = spark.read.parquet(f"{state_dir.rstrip('/')}/progress").agg(F.sum("late_rows").alias("n")).first()
    return int(row["n"] or 0)


def read_late_rows(spark: SparkSession, state_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Every late row written so far: the audit columns, window_end and watermark."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/late").select(*columns, "window_end", "watermark")
