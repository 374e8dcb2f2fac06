"""Batch queries over ``feed_messages``: deliveries of a text-message subscription.

Columns: msg_id, subscription, publish_ts (event time), ingest_ts (arrival), ordering_key,
attributes and data (one line of text, NULL for attribute-only messages). A message may be
delivered more than once; copies share msg_id, publish_ts and data.

The windowed counts here are what the streaming jobs in ``tessera.streaming`` produce once
their input is complete; ``stream_word_count`` and the late-data reports apply the stream's
arrival-order watermark exactly, through ``tessera.operators.lateness``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text_format as tf
from tessera.operators import sketches, summaries
from tessera.operators.aggregate import top_k, top_k_per_group, words_by_count
from tessera.operators.lateness import mark_late
from tessera.operators.tokens import TokenizerSpec, explode_tokens, token_counts
from tessera.operators.windows import sliding, tumbling
from tessera.plans.tables import read_spread
from tessera.session import scratch_path

TABLE = "feed_messages"
WINDOW = "10 seconds"
WINDOW_SECONDS = 10


def messages(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_spread(spark, tables_dir, TABLE, columns)


def payload(data: str = "data") -> Column:
    """The message text, with a NULL payload read as the empty string."""
    return F.coalesce(F.col(data), F.lit(""))


def windowed_token_counts(
    df: DataFrame, window: Column, tokenizer: TokenizerSpec = "space", line: Column | None = None
) -> DataFrame:
    """(window_start, window_end, word, n) over the windows a row's event time falls in."""
    line = payload() if line is None else line
    rows = df.select(window.alias("w"), line.alias("line"))
    words = explode_tokens(rows, tokenizer, "line", keep=["w"], token_col="word")
    return words.groupBy(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word"
    ).agg(F.count(F.lit(1)).alias("n"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, ingest_ts, publish_ts, window_start, window_end) for every delivery."""
    df = messages(spark, tables_dir, ["msg_id", "ingest_ts", "publish_ts"])
    w = tumbling("publish_ts", WINDOW)
    return df.select("msg_id", "ingest_ts", "publish_ts", w.start.alias("window_start"), w.end.alias("window_end"))


def windowed_word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-token counts per 10-second event-time window over every delivery."""
    df = messages(spark, tables_dir, ["publish_ts", "data"])
    return windowed_token_counts(df, tumbling("publish_ts", WINDOW))


def sliding_window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-token counts per 60-second window sliding every 10 seconds (six windows per row)."""
    df = messages(spark, tables_dir, ["publish_ts", "data"])
    return windowed_token_counts(df, sliding("publish_ts", "60 seconds", "10 seconds"))


def windowed_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(subscription, window_start, window_end, deliveries, messages, null_payloads)."""
    df = messages(spark, tables_dir, ["subscription", "msg_id", "publish_ts", "data"])
    w = tumbling("publish_ts", WINDOW)
    return df.groupBy("subscription", w.start.alias("window_start"), w.end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("msg_id").alias("messages"),
        F.count_if(F.col("data").isNull()).alias("null_payloads"),
    )


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(subscription, deliveries, p50_ms, p90_ms, p99_ms) of ingest minus publish time."""
    df = messages(spark, tables_dir, ["subscription", "publish_ts", "ingest_ts"])
    lag = ((F.unix_micros("ingest_ts") - F.unix_micros("publish_ts")) / F.lit(1000.0)).alias("lag_ms")
    q = sketches.quantiles(F.col("lag_ms"), [0.5, 0.9, 0.99])
    stats = df.select("subscription", lag).groupBy("subscription").agg(
        F.count(F.lit(1)).alias("deliveries"), q.alias("q")
    )
    return stats.select(
        "subscription", "deliveries", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])]
    )


def late_rows(spark: SparkSession, tables_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    """Every delivery with its window end, the arrival-order watermark and whether it is late."""
    df = messages(spark, tables_dir)
    return mark_late(df, "publish_ts", "ingest_ts", WINDOW_SECONDS, delay_seconds)


def delivery_lateness(spark: SparkSession, tables_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    """(msg_id, subscription, publish_ts, ingest_ts, window_end, watermark, late) for every delivery."""
    marked = late_rows(spark, tables_dir, delay_seconds)
    return marked.select("msg_id", "subscription", "publish_ts", "ingest_ts", "window_end", "watermark", "late")


def late_message_audit(spark: SparkSession, tables_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    """(msg_id, subscription, publish_ts, ingest_ts, window_end, watermark) of every late delivery.

    The number of late rows is also published as the observed metric ``late_rows`` (in the query
    listener's metrics, or a stream's progress when the audit runs on a stream).
    """
    marked = late_rows(spark, tables_dir, delay_seconds)
    audit = marked.where("late").select("msg_id", "subscription", "publish_ts", "ingest_ts", "window_end", "watermark")
    return audit.observe("late_rows", F.count(F.lit(1)).alias("late_rows"))


def stream_late_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour_start, deliveries, late, late_share) per UTC hour of event time."""
    marked = late_rows(spark, tables_dir)
    return (
        marked.groupBy(utc_hour(F.col("publish_ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("late").alias("late"))
        .withColumn("late_share", F.col("late") / F.col("deliveries"))
    )


def stream_word_count(spark: SparkSession, tables_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    """Final output of the windowed stream word count over a replay in arrival order.

    Rows the stream drops as late (window end at or before the arrival-order watermark) are
    left out; all windows are closed at the end. Columns: window_start, window_end, word, n,
    csv_line (``word,n``).
    """
    kept = late_rows(spark, tables_dir, delay_seconds).where(~F.col("late"))
    counts = windowed_token_counts(kept, tumbling("publish_ts", WINDOW))
    return counts.withColumn("csv_line", tf.csv_pair(F.col("word"), F.col("n")))


def first_deliveries(df: DataFrame) -> DataFrame:
    """One row per (subscription, msg_id): its first delivery's fields and its delivery count."""
    first = F.min_by(F.struct("publish_ts", "data"), "ingest_ts")
    return df.groupBy("subscription", "msg_id").agg(
        first.alias("f"), F.min("ingest_ts").alias("first_ingest_ts"), F.count(F.lit(1)).alias("deliveries")
    ).select(
        "subscription", "msg_id", F.col("f.publish_ts").alias("publish_ts"), F.col("f.data").alias("data"),
        "first_ingest_ts", "deliveries",
    )


def message_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(rank, word, n): the k most frequent space tokens over every delivery."""
    words = explode_tokens(messages(spark, tables_dir, ["data"]).select(payload().alias("line")), "space", token_col="word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, words_by_count()).select("rank", "word", "n")


def windowed_top_words_batch(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(window_start, rank, word, n): the k most frequent letter words of each 10-second window."""
    df = messages(spark, tables_dir, ["publish_ts", "data"])
    counts = windowed_token_counts(df, tumbling("publish_ts", WINDOW), "letters", line=F.col("data"))
    return top_k_per_group(counts, ["window_start"], k, words_by_count()).select("window_start", "rank", "word", "n")


def attribute_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(subscription, key, deliveries, distinct_values, null_values) per message attribute key.

    Deliveries with a NULL or empty attribute list contribute nothing; a key present twice in
    one delivery counts twice.
    """
    df = messages(spark, tables_dir, ["subscription", "attributes"])
    attrs = df.select("subscription", F.explode("attributes").alias("a")).where(F.col("a").isNotNull())
    return attrs.groupBy("subscription", F.col("a.key").alias("key")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("a.value").alias("distinct_values"),
        F.count_if(F.col("a.value").isNull()).alias("null_values"),
    )


def subscription_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(subscription, hour_start, deliveries, messages, redeliveries, null_payloads) per UTC hour of publish time."""
    df = messages(spark, tables_dir, ["subscription", "msg_id", "publish_ts", "data"])
    return (
        df.groupBy("subscription", utc_hour(F.col("publish_ts")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("msg_id").alias("messages"),
            F.count_if(F.col("data").isNull()).alias("null_payloads"),
        )
        .select("subscription", "hour_start", "deliveries", "messages",
                (F.col("deliveries") - F.col("messages")).alias("redeliveries"), "null_payloads")
    )


def beside_hour_before(counts: DataFrame, *keys: str) -> DataFrame:
    """(hour_start, keys..., n, previous_n): every hour's ``n`` with that of the hour directly before, 0 where there is none."""
    none = F.lit(0).cast("bigint")
    twice = F.array(
        F.struct("hour_start", F.col("n"), none.alias("previous_n")),
        F.struct((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), none.alias("n"), F.col("n").alias("previous_n")),
    )
    return counts.select(*keys, F.inline(twice)).groupBy("hour_start", *keys).agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))


def trending_words_hourly(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(hour_start, rank, word, n, previous_n, rise): the ``k`` letter words whose share of an hour's text rose most.

    Shares of one hour have the same two denominators, so they are ranked by whole numbers.
    """
    df = messages(spark, tables_dir, ["publish_ts", "data"]).select(utc_hour(F.col("publish_ts")).alias("hour_start"), "data")
    counts = token_counts(df, "letters", "data", keys=["hour_start"])
    totals = beside_hour_before(counts.groupBy("hour_start").agg(F.sum("n").alias("n")))
    totals = totals.select("hour_start", F.col("n").alias("total"), F.greatest("previous_n", F.lit(1)).alias("previous_total"))
    words = beside_hour_before(counts, "word").where(F.col("n") > 0).join(totals, "hour_start")
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    gain = whole("n") * whole("previous_total") - whole("previous_n") * whole("total")
    ranked = top_k_per_group(words.withColumn("gain", gain).where("gain > 0"), ["hour_start"], k, words_by_count(n="gain"))
    rise = F.col("n") / F.col("total") - F.col("previous_n") / F.col("previous_total")
    return ranked.select("hour_start", "rank", "word", "n", "previous_n", rise.alias("rise"))


def word_sketches_by_hour(spark: SparkSession, tables_dir: str, hours: int = 24, k: int = 5) -> DataFrame:
    """(range_start, range_end, rank, word, n_est, tokens, distinct_words) of the ``hours`` up to each hour that has a word.

    Each hour is summarised once, in a table; every range is answered from there.
    """
    table = scratch_path(spark, "hourly-words")
    summaries.add_hours(explode_tokens(messages(spark, tables_dir), "letters", "data", keep=["publish_ts"], token_col="word"), table, "publish_ts")
    end = (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("range_end")
    ranges = spark.read.parquet(table).select((F.col("hour") - F.make_dt_interval(hours=F.lit(hours - 1))).alias("range_start"), end)
    return summaries.words_of_ranges(ranges, table, k)
