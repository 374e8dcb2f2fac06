"""Windowed token counts on a stream, written once per window when it closes.

``windowed_word_counts`` declares the query: event-time watermark, tumbling (or sliding)
windows, tokens, and a per-(window, word) count. In append mode Spark keeps one state row per
open (window, word), emits a window once the watermark passes its end, then forgets it; rows
for a closed window are dropped and reported as ``numRowsDroppedByWatermark``.

``start_word_count_files`` writes the ``word,n`` lines of every window into its own folder
``window_start=<epoch seconds>``, through the exactly-once file sink and a checkpoint, so a
restart resumes without repeating or losing a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import text_format as tf
from tessera.operators.debug import debug_tap
from tessera.operators.tokens import TokenizerSpec, explode_tokens


def windowed_word_counts(
    stream: DataFrame,
    window: str = "10 seconds",
    slide: str | None = None,
    delay: str | None = "0 seconds",
    tokenizer: TokenizerSpec = "space",
    time_col: str = "ts",
    line_col: str = "line",
    debug: bool = False,
) -> DataFrame:
    """(window_start, window_end, word, n, csv_line) per closed window and token.

    ``delay`` declares the watermark; pass None when ``stream`` already carries one (for
    example after an event-time deduplication).
    """
    marked = stream.withWatermark(time_col, delay) if delay is not None else stream
    words = explode_tokens(marked, tokenizer, line_col, keep=[time_col], token_col="word")
    w = F.window(time_col, window, slide) if slide else F.window(time_col, window)
    counts = words.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n",
        tf.csv_pair(F.col("word"), F.col("n")).alias("csv_line"),
    )
    return debug_tap(counts, enabled=debug, label="windowed_word_count")


def start_word_count_files(
    counts: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write each closed window's ``csv_line`` rows to ``output_dir/window_start=<epoch s>``."""
    out = counts.select("csv_line", F.unix_seconds("window_start").alias("window_start"))
    writer = (
        out.writeStream.format("text")
        .outputMode("append")
        .partitionBy("window_start")
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start(output_dir)


def start_parquet(
    df: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True, mode: str = "append"
) -> StreamingQuery:
    """Write a stream's rows to Parquet through the exactly-once file sink."""
    writer = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)
