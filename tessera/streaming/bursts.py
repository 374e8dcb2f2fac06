"""Bursts of messages, each ended by a gap without one, that late messages may lengthen or join.

Two messages in the same slot, a stretch of time as long as the gap, always belong to one burst. So
the stream only keeps counts by key and slot, to which late rows are added like any other, and bursts
are put together from slots. No task has to hold the messages of a busy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.tokens import token_total
from tessera.streaming.upsert import read_count_table, start_count_upsert

_KEYS, _TIMES = ["key", "slot", "id", "tokens"], ["first_us", "minus_last_us"]


def start_burst_counts(
    stream: DataFrame, key_col: str, id_col: str, time_col: str, line_col: str, gap_seconds: int, table_dir: str, checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the counts that ``read_bursts`` puts together; a replayed micro-batch adds nothing twice."""
    us = F.unix_micros(F.col(time_col))
    rows = stream.select(
        F.col(key_col).alias("key"), F.floor(us / (gap_seconds * 1_000_000)).alias("slot"), F.col(id_col).alias("id"),
        token_total(line_col, "space").cast("long").alias("tokens"), us.alias("first_us"), (-us).alias("minus_last_us"),
    )
    return start_count_upsert(rows, table_dir, _KEYS, checkpoint_dir, available_now=available_now, least=_TIMES)


def read_bursts(spark: SparkSession, table_dir: str, gap_seconds: int) -> DataFrame:
    """(key, burst_start, burst_end, deliveries, messages, tokens) of every burst so far.

    Messages exactly ``gap_seconds`` apart are in different bursts.
    """
    counts = read_count_table(spark, table_dir, _KEYS, least=_TIMES)
    slots = counts.groupBy("key", "slot").agg(F.min("first_us").alias("first"), (-F.min("minus_last_us")).alias("last"))
    in_time = Window.partitionBy("key").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) >= gap_seconds * 1_000_000, F.lit(True))
    slots = slots.withColumn("begins", F.when(begins, F.col("first"))).withColumn("start", F.last("begins", ignorenulls=True).over(in_time))
    slots = slots.select(F.struct("key", "slot").alias("at"), "start", "last")
    per_message = counts.withColumn("at", F.struct("key", "slot")).join(slots, "at").groupBy("key", "start", "id").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("tokens")).alias("tokens"), F.max("last").alias("last")
    )
    bursts = per_message.groupBy("key", "start").agg(
        F.max("last").alias("last"), F.sum("n").alias("deliveries"), F.count("id").alias("messages"), F.sum("tokens").alias("tokens")
    )
    return bursts.select("key", F.timestamp_micros("start").alias("burst_start"), F.timestamp_micros("last").alias("burst_end"), "deliveries", "messages", "tokens")
