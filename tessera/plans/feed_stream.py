"""Streaming queries over the message subscription, run as real Structured Streaming jobs.

Each function streams ``feed_messages`` from its folder, runs the job until the available input
is processed (``availableNow``), and returns the job's output read back from its sink. Outputs
and checkpoints go to fresh folders under the session's checkpoint root. Windowed jobs append
an end-of-stream marker so that the last windows close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import top_k_per_group, words_by_count
from tessera.operators.tokens import explode_tokens
from tessera.plans.tables import read_table
from tessera.session import scratch_path
from tessera.sources import replay
from tessera.sources.messages import table_stream
from tessera.streaming import arrival, bursts, dedup, live, ranking, silences, upsert
from tessera.streaming.runner import end_marker, run_available, run_replay, run_until_idle
from tessera.streaming.windowed import start_parquet

TABLE = "feed_messages"
# What identifies a message.
MESSAGE = ["subscription", "msg_id"]


def _run_to_parquet(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    out, ckpt = scratch_path(spark, f"{label}-out"), scratch_path(spark, f"{label}-ckpt")
    run_available(start_parquet(df, out, ckpt))
    return spark.read.parquet(out)


def read_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ts, line): every delivery's publish time and payload, NULL payload as empty string."""
    stream = table_stream(spark, tables_dir, TABLE)
    return _run_to_parquet(spark, stream, "messages").select("ts", "line")


def sliding_window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-token counts per 60-second window sliding by 10 seconds, from the stream.

    Every micro-batch's counts are merged into a count table keyed by 10-second slot and word, so
    no row is ever dropped as late and no streaming state is held. Each slot's counts are then
    added to the six windows that hold it.
    """
    stream = table_stream(spark, tables_dir, TABLE)
    words = explode_tokens(stream, "space", "line", keep=["ts"], token_col="word")
    keyed = words.select(F.window("ts", "10 seconds").start.alias("slot"), "word")
    table, ckpt = scratch_path(spark, "sliding-table"), scratch_path(spark, "sliding-ckpt")
    run_available(upsert.start_count_upsert(keyed, table, ["slot", "word"], ckpt))
    slots = upsert.read_count_table(spark, table, ["slot", "word"])
    windows = slots.select(F.window("slot", "60 seconds", "10 seconds").alias("w"), "word", "n")
    counts = windows.groupBy("w", "word").agg(F.sum("n").alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")


def stream_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(rank, word, n): the running top k space tokens after the last micro-batch."""
    stream = table_stream(spark, tables_dir, TABLE)
    out, ckpt = scratch_path(spark, "top-words-out"), scratch_path(spark, "top-words-ckpt")
    run_available(ranking.start_running_top_k(ranking.running_word_counts(stream), out, ckpt, k))
    return ranking.read_latest_ranking(spark, out)


def windowed_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window_start, word, n): a count table merged from every micro-batch, late rows included."""
    stream = table_stream(spark, tables_dir, TABLE)
    words = explode_tokens(stream, "space", "line", keep=["ts"], token_col="word").select(
        F.window("ts", "10 seconds").start.alias("window_start"), "word"
    )
    table, ckpt = scratch_path(spark, "upsert-table"), scratch_path(spark, "upsert-ckpt")
    run_available(upsert.start_count_upsert(words, table, ["window_start", "word"], ckpt))
    return upsert.read_count_table(spark, table, ["window_start", "word"])


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (subscription, msg_id) with its first delivery and number of deliveries.

    The stream passes each message on once, at its first delivery, and counts deliveries apart;
    both are brought together here.
    """
    folder = _first_deliveries(spark, tables_dir)
    first = dedup.read_first_deliveries(spark, folder).withColumn("deliveries", F.lit(0).cast("bigint"))
    counts = dedup.read_deliveries(spark, folder, MESSAGE)
    both = first.withColumn("row", F.struct("ts", "data", "ingest_ts")).unionByName(counts, allowMissingColumns=True)
    joined = both.groupBy(*MESSAGE).agg(F.any_value("row", True).alias("row"), F.sum("deliveries").alias("deliveries"))
    return joined.select(
        *MESSAGE, F.col("row.ts").alias("publish_ts"), "row.data", F.col("row.ingest_ts").alias("first_ingest_ts"), "deliveries"
    )


def _first_deliveries(spark: SparkSession, tables_dir: str) -> str:
    """Run the deduplicating stream over the table and return its folder."""
    stream = table_stream(spark, tables_dir, TABLE, keep=[*MESSAGE, "ingest_ts", "data"])
    out, ckpt = scratch_path(spark, "dedup-out"), scratch_path(spark, "dedup-ckpt")
    run_available(dedup.start_first_deliveries(stream, MESSAGE, "ingest_ts", out, ckpt))
    return out


def stream_redelivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(subscription, msg_id, ingest_ts, first_ingest_ts, delay_us): every redelivery, with its message's first delivery."""
    stream = table_stream(spark, tables_dir, TABLE, keep=[*MESSAGE, "ingest_ts"])
    out, ckpt = scratch_path(spark, "redeliveries-out"), scratch_path(spark, "redeliveries-ckpt")
    run_available(dedup.start_redeliveries(stream.withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp")), MESSAGE, "ingest_ts", out, ckpt))
    delay = F.unix_micros("ingest_ts") - F.unix_micros("first_ingest_ts")
    return dedup.read_redeliveries(spark, out).select(*MESSAGE, "ingest_ts", "first_ingest_ts", delay.alias("delay_us"))


def subscription_silences(spark: SparkSession, tables_dir: str, gap_seconds: float = 300) -> DataFrame:
    """(subscription, silence_start, silence_end): where a subscription published nothing for over ``gap_seconds``."""
    stream = table_stream(spark, tables_dir, TABLE, keep=["subscription"])
    out, ckpt = scratch_path(spark, "silences-out"), scratch_path(spark, "silences-ckpt")
    run_available(silences.start_silences(stream, "subscription", "ts", gap_seconds, out, ckpt))
    return silences.read_silences(spark, out).where("silence_end IS NOT NULL").withColumnRenamed("key", "subscription")


def message_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 30) -> DataFrame:
    """(subscription, burst_start, burst_end, deliveries, messages, tokens): messages less than ``gap_seconds`` apart."""
    stream = table_stream(spark, tables_dir, TABLE, keep=["subscription", "msg_id"])
    table, ckpt = scratch_path(spark, "bursts-table"), scratch_path(spark, "bursts-ckpt")
    run_available(bursts.start_burst_counts(stream, "subscription", "msg_id", "ts", "line", gap_seconds, table, ckpt))
    return bursts.read_bursts(spark, table, gap_seconds).withColumnRenamed("key", "subscription")


def stream_in_arrival_order(spark: SparkSession, tables_dir: str, batches: int = 8) -> DataFrame:
    """(position, batch, subscription, msg_id, ingest_ts, publish_ts, data): the deliveries as they arrived, in equal micro-batches."""
    columns = ["subscription", "msg_id", "ingest_ts", "publish_ts", "data"]
    log, out, ckpt = (scratch_path(spark, f"replay-{part}") for part in ("log", "out", "ckpt"))
    deliveries = replay.write_replay_log(read_table(spark, tables_dir, TABLE, columns), ["ingest_ts", "subscription", "msg_id"], log)
    stream = replay.read_replay(spark, log, max(1, -(-deliveries // batches)))

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{out}/id={batch_id}")

    keep(spark.createDataFrame([], stream.schema), -1)
    run_until_idle(stream.writeStream.foreachBatch(keep).option("checkpointLocation", ckpt).start())
    return spark.read.parquet(out).select("position", "batch", *columns)


def stream_word_count_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second window word counts counting every message once, however often delivered."""
    first = dedup.read_first_deliveries(spark, _first_deliveries(spark, tables_dir))
    words = explode_tokens(first, "space", "line", keep=["ts"], token_col="word")
    counts = words.groupBy(F.window("ts", "10 seconds").alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")


def windowed_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(window_start, rank, word, n): the top k letter words of every 10-second window.

    The stream merges each micro-batch's letter-word counts into a table keyed by (window,
    word), so every row counts however late it arrives; the ranking is read from that table
    with a per-window top-k that keeps at most k rows per window and partition before its
    shuffle.
    """
    raw = table_stream(spark, tables_dir, TABLE, keep=["data"])
    words = explode_tokens(raw, "letters", "data", keep=["ts"], token_col="word")
    keyed = words.select(F.window("ts", "10 seconds").start.alias("window_start"), "word")
    table, ckpt = scratch_path(spark, "window-top-table"), scratch_path(spark, "window-top-ckpt")
    run_available(upsert.start_count_upsert(keyed, table, ["window_start", "word"], ckpt))
    counts = upsert.read_count_table(spark, table, ["window_start", "word"])
    return top_k_per_group(counts, ["window_start"], k, words_by_count()).select("window_start", "rank", "word", "n")


def stream_word_count_live(spark: SparkSession, tables_dir: str, idle: str = "2 seconds", delay: str = "2 days") -> DataFrame:
    """Live windowed word counts whose windows close when the watermark passes or when idle.

    Runs on a processing-time trigger until the input is read and every window has closed. A window
    stays open for ``delay`` behind the latest row; rows that come later still are added to its counts.
    Columns: window_start, window_end, word, n, closed_by ("watermark" or "idle").
    """
    stream = table_stream(spark, tables_dir, TABLE)
    counts = live.live_windowed_word_counts(stream, "10 seconds", idle=idle, delay=delay)
    out, ckpt = scratch_path(spark, "live-out"), scratch_path(spark, "live-ckpt")
    query = (
        counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ckpt)
        .trigger(processingTime="1 second").start(out)
    )
    live.run_until_drained(query)
    return live.merge_closings(spark.read.parquet(out))


def stream_word_count(spark: SparkSession, tables_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    """Word count per 10-second window from the stream, late rows dropped in arrival order.

    Streams the deliveries (event time publish_ts, arrival ingest_ts), writes each window's
    ``word,n`` lines once when it closes, and returns the closed windows:
    window_start, window_end, word, n, csv_line.
    """
    stream = table_stream(spark, tables_dir, TABLE, keep=["ingest_ts"])
    out, state, ckpt = (scratch_path(spark, f"arrival-{p}") for p in ("out", "state", "ckpt"))
    start = lambda rows: arrival.start_arrival_word_count(
        rows, out, state, ckpt, 10, delay_seconds, event_col="ts", arrival_col="ingest_ts", line_col="line"
    )
    run_replay(start, stream, ("ts", "ingest_ts"))
    return arrival.read_closed_windows(spark, state)


def late_message_audit(spark: SparkSession, tables_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    """Late deliveries found by the arrival-ordered stream, with the watermark that dropped them.

    Columns: msg_id, subscription, publish_ts, ingest_ts, window_end, watermark. The stream's
    per-batch late counts are kept with its progress (``arrival.late_rows``).
    """
    stream = table_stream(spark, tables_dir, TABLE, keep=["msg_id", "subscription", "publish_ts", "ingest_ts"])
    out, state, ckpt = (scratch_path(spark, f"audit-{p}") for p in ("out", "state", "ckpt"))
    audit = ("msg_id", "subscription", "publish_ts", "ingest_ts")
    run_available(
        arrival.start_arrival_word_count(
            stream, out, state, ckpt, 10, delay_seconds, event_col="ts", arrival_col="ingest_ts", line_col="line",
            audit_cols=audit, count_words=False,
        )
    )
    return arrival.read_late_rows(spark, state, audit)


def stream_unknown_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n, first_publish_ts, subscriptions) of the letter words in messages that no corpus line holds.

    The corpus words are written once. Every micro-batch leaves them out and merges the rest into
    a table by word and subscription, which is complete after each batch.
    """
    known = scratch_path(spark, "known-words")
    explode_tokens(read_table(spark, tables_dir, "corpus_lines", ["line"]), "letters", token_col="word").distinct().write.parquet(known)
    stream = table_stream(spark, tables_dir, TABLE, keep=["data", "subscription"])
    words = explode_tokens(stream, "letters", "data", keep=["ts", "subscription"], token_col="word")
    unknown = words.join(spark.read.parquet(known), "word", "left_anti")
    table, ckpt, keys = scratch_path(spark, "unknown-words"), scratch_path(spark, "unknown-ckpt"), ["word", "subscription"]
    run_available(upsert.start_count_upsert(unknown, table, keys, ckpt, least=["ts"]))
    return upsert.read_count_table(spark, table, keys, least=["ts"]).groupBy("word").agg(
        F.sum("n").alias("n"), F.min("ts").alias("first_publish_ts"), F.count(F.lit(1)).alias("subscriptions")
    )


def stream_word_count_batches(spark: SparkSession, tables_dir: str, batches: int = 8, folder: str | None = None) -> DataFrame:
    """(window_start, word, n, batch): the windowed word count, with the micro-batch that closed each window.

    The table's time of arrival is cut into ``batches`` equal spans, and each lands as one
    micro-batch of a stream that is stopped after it and resumed for the next. Landed rows, window
    files, state and checkpoint lie in ``folder``: a run that broke off goes on from there.
    """
    root = folder or scratch_path(spark, "word-count-batches")
    rows = read_table(spark, tables_dir, TABLE, ["publish_ts", "ingest_ts", "data"]).select(
        F.col("publish_ts").cast("timestamp").alias("ts"), F.col("ingest_ts").cast("timestamp").alias("arrival"),
        F.coalesce("data", F.lit("")).alias("line"),
    )
    first, last = rows.agg(F.min(F.unix_micros("arrival")), F.max(F.unix_micros("arrival"))).first()
    starts = [(first or 0) - (i * ((first or 0) - (last or 0))) // batches for i in range(batches)]
    for i, start in enumerate([*starts, None]):
        if start is None:
            span = end_marker(spark, rows.schema, ("ts", "arrival"))
        else:
            span = rows.where(F.col("arrival") >= F.timestamp_micros(F.lit(start)))
            if i + 1 < batches:
                span = span.where(F.col("arrival") < F.timestamp_micros(F.lit(starts[i + 1])))
        if not upsert.is_written(spark, f"{root}/landed/span={i}"):
            span.write.mode("overwrite").parquet(f"{root}/landed/span={i}")
        landed = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{root}/landed")
        run_available(arrival.start_arrival_word_count(landed, f"{root}/windows", f"{root}/state", f"{root}/checkpoint", whole_arrivals=True))
    closed = arrival.read_closed_windows(spark, f"{root}/state", "batch_id")
    return closed.select("window_start", "word", "n", F.least("batch_id", F.lit(batches - 1)).cast("int").alias("batch"))
