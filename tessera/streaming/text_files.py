"""Word counts over a folder of text files, maintained as new files land.

The file stream source records every file it has read in the checkpoint, so each file is read
once across restarts; the counts are merged into a keyed count table per micro-batch (see
``tessera.streaming.upsert``), so replaying a batch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.records import strip_one_cr
from tessera.operators.tokens import TokenizerSpec, explode_tokens
from tessera.streaming.upsert import read_count_table, start_count_upsert


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of new text files in ``folder``: lines end at LF, one CR removed."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(strip_one_cr(F.col("value")).alias("line"))


def start_incremental_word_count(
    spark: SparkSession,
    folder: str,
    table_dir: str,
    checkpoint_dir: str,
    tokenizer: TokenizerSpec = "space",
    available_now: bool = True,
) -> StreamingQuery:
    """Count the tokens of every new file in ``folder`` into the count table ``table_dir``."""
    words = explode_tokens(text_line_stream(spark, folder), tokenizer, "line", token_col="word")
    return start_count_upsert(words, table_dir, ["word"], checkpoint_dir, available_now=available_now)


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """(word, n) over all files counted so far."""
    return read_count_table(spark, table_dir, ["word"])
