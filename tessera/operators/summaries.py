"""Word summaries kept in tables, so that later questions are answered without the text.

* Sketches per hour: number of words, and sketches of the distinct and of the frequent ones.
  Those of any hours merge into the answer for all of them, with the same relative errors.
* Bitmaps per file: words are numbered once, and each file keeps which numbers it holds. The
  union of any files' bitmaps gives the exact size of their common vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words that a frequency sketch tracks: counts are wrong by at most 3.5 / TRACKED_WORDS of all words.
TRACKED_WORDS = 8192
#: A distinct-count sketch keeps up to 2^16 hashes: exact below, standard error 0.4 % beyond.
DISTINCT_LOG = 16


def add_hours(words: DataFrame, table: str, time_col: str = "ts", word_col: str = "word") -> None:
    """Write the summary of every hour of ``words`` to the folder ``table``; other hours there stay as they are.

    An hour that is given again replaces its earlier summary, so it must be given whole. Rows with
    a NULL time or word are left out.
    """
    hour = F.date_trunc("hour", F.col(time_col).cast("timestamp")).alias("hour")
    rows = words.select(hour, F.col(word_col).alias("word")).where("hour IS NOT NULL AND word IS NOT NULL")
    summaries = rows.groupBy("hour").agg(
        F.count("*").alias("tokens"),
        F.theta_sketch_agg("word", DISTINCT_LOG).alias("distinct"),
        F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("frequent"),
    )
    by_hour = summaries.withColumn("hour_number", F.expr("unix_seconds(hour) div 3600"))
    by_hour.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_number").parquet(table)


def words_of_ranges(ranges: DataFrame, table: str, k: int = 5) -> DataFrame:
    """(range_start, range_end, rank, word, n_est, tokens, distinct_words) of ranges of whole hours, the end exclusive.

    The ``k`` words with the highest estimated counts, ties by word. Ranges without a word give no
    row, and a range that is given twice counts once. Only the summaries are read.
    """
    summaries = ranges.sparkSession.read.parquet(table).drop("hour_number")
    hours = F.explode(F.sequence("range_start", F.col("range_end") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
    asked = ranges.where("range_end > range_start").distinct().select("range_start", "range_end", hours.alias("hour"))
    merged = asked.join(summaries, "hour").groupBy("range_start", "range_end").agg(
        F.sum("tokens").alias("tokens"),
        F.theta_sketch_estimate(F.theta_union_agg("distinct", DISTINCT_LOG)).alias("distinct_words"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent, {TRACKED_WORDS}), {TRACKED_WORDS})").alias("top"),
    )
    order = F.array_sort(F.transform("top", lambda w: F.struct((-w["count"]).alias("less"), w["item"].alias("word"))))
    found = merged.select("*", F.posexplode(F.slice(order, 1, k)).alias("place", "best"))
    return found.select(
        "range_start", "range_end", (F.col("place") + 1).alias("rank"), "best.word", (-F.col("best.less")).alias("n_est"), "tokens", "distinct_words"
    )


def add_files(spark: SparkSession, words: DataFrame, folder: str, part: int) -> None:
    """Summarise the files of ``words`` (path, word) that ``folder`` lacks; earlier summaries stay as they are.

    A file without words has one row with a NULL word, and must come whole. ``part`` numbers the
    additions from 0: a repeated one replaces itself, so a job that failed can run again.
    """
    earlier = range(part)
    words = words.distinct()
    if part:
        known = spark.read.parquet(*[f"{folder}/files/part={p}" for p in earlier]).select("path").distinct()
        words = words.join(known, "path", "left_anti")
    counted = words.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("files"))
    first = 0
    if part:
        numbers = spark.read.parquet(*[f"{folder}/words/part={p}" for p in earlier])
        counted = counted.join(numbers, "word", "left_anti")
        first = (numbers.agg(F.max("number")).first()[0] or 0) + 1
    # Common words come first, so the words of a small file share few bitmaps.
    numbered = counted.orderBy(F.desc("files"), "word").select("word", (F.monotonically_increasing_id() + F.lit(first)).alias("number"))
    numbered.write.mode("overwrite").parquet(f"{folder}/words/part={part}")

    numbers = spark.read.parquet(*[f"{folder}/words/part={p}" for p in range(part + 1)])
    held = words.join(numbers, "word", "left").groupBy("path", F.expr("bitmap_bucket_number(number)").alias("bucket"))
    bits = F.expr("bitmap_construct_agg(bitmap_bit_position(number))").alias("bits")
    held.agg(bits).write.mode("overwrite").parquet(f"{folder}/files/part={part}")


def vocabulary_of_sets(spark: SparkSession, sets: DataFrame, folder: str) -> DataFrame:
    """(set, files, distinct_words) of sets of files given as (set, path), from the stored bitmaps alone.

    Paths without a summary are not counted, and repeated rows count once.
    """
    files = spark.read.parquet(f"{folder}/files").select("path", "bucket", "bits")
    # One row of each file stands for it in the count of files.
    first = F.row_number().over(Window.partitionBy("path").orderBy("bucket")) == 1
    merged = sets.distinct().join(files.withColumn("first", first), "path").groupBy("set", "bucket").agg(
        F.count_if("first").alias("files"), F.bitmap_count(F.bitmap_or_agg("bits")).alias("words")
    )
    words = F.sum(F.when(F.col("bucket").isNotNull(), F.col("words")).otherwise(0))
    return merged.groupBy("set").agg(F.sum("files").alias("files"), words.alias("distinct_words"))
