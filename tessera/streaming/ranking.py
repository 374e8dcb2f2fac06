"""A running top-k over a stream, updated after every micro-batch.

The stream keeps one count per word (update mode emits only the words whose count changed in a
batch). Counts only grow, so the new ranking is the top k of the previous ranking merged with
the changed words: a word that was not ranked and did not change cannot enter. Each batch's
ranking is written under ``batch_id=<n>``; a replayed batch rewrites its own ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.aggregate import top_k, words_by_count
from tessera.operators.tokens import TokenizerSpec, explode_tokens


def running_word_counts(stream: DataFrame, tokenizer: TokenizerSpec = "space", line_col: str = "line") -> DataFrame:
    """(word, n) counts over the whole stream so far (one state row per distinct word)."""
    words = explode_tokens(stream, tokenizer, line_col, token_col="word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def start_running_top_k(counts: DataFrame, output_dir: str, checkpoint_dir: str, k: int = 5,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain the top ``k`` of an update-mode (word, n) stream under ``output_dir``."""
    root = output_dir.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = batch.select("word", "n")
        if batch_id > 0:
            previous = spark.read.parquet(f"{root}/batch_id={batch_id - 1}").select("word", "n")
            merged = previous.unionByName(merged).groupBy("word").agg(F.max("n").alias("n"))
        ranked = top_k(merged, k, words_by_count()).select("rank", "word", "n")
        ranked.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest_ranking(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ranking after the last processed micro-batch: (rank, word, n)."""
    all_batches = spark.read.parquet(output_dir)
    last = all_batches.agg(F.max("batch_id").alias("b"))
    return all_batches.where(F.col("batch_id") == last.scalar()).select("rank", "word", "n")
