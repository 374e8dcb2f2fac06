"""Queries whose tokenizer is a user function: Python row function, SQL table function, JVM class.

They produce the same tables as the built-in tokenizers; what changes is where the tokenizer
runs and how it is chosen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn

from tessera.functions import udf
from tessera.functions.tokenize import Tokenizer, resolve_tokenizer
from tessera.operators.tokens import explode_tokens, token_total
from tessera.plans.corpus import corpus, top_words

APOSTROPHE_TOKENS_FUNCTION = "apostrophe_tokens"
LETTER_RUNS_FUNCTION = "letter_runs"

_APOSTROPHE_RUN = re.compile(r"[A-Za-z']+")


def apostrophe_words(line: str) -> list[str]:
    """Python version of the apostrophe rule: runs of ASCII letters and apostrophes."""
    return _APOSTROPHE_RUN.findall(line)


def user_tokenizer_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, token) from a user-written Python row function declared to yield strings."""
    tok = udf.python_tokenizer(apostrophe_words, "string", name="user_apostrophe")
    return explode_tokens(corpus(spark, tables_dir, ["line_id", "line"]), tok, keep=["line_id"], with_pos=True)


def sql_tokenizer_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, token) from SQL calling the published Python table function."""
    udf.register_python_table_function(spark, APOSTROPHE_TOKENS_FUNCTION, apostrophe_words)
    lines = corpus(spark, tables_dir, ["line_id", "line"])
    return spark.sql(
        f"SELECT c.line_id, t.pos, t.token FROM {{lines}} c, LATERAL {APOSTROPHE_TOKENS_FUNCTION}(c.line) t",
        lines=lines,
    )


class Stanzas:
    """A table function that finds the stanzas of a file, whose lines it gets one by one in order.

    A stanza is a longest series of lines that aren't blank. The function holds the current
    stanza's numbers only, so files may have any length.
    """

    @staticmethod
    def analyze(lines: AnalyzeArgument) -> AnalyzeResult:
        numbers = ("stanza", "first_line_no", "last_line_no", "lines", "words")
        schema = StructType([StructField("path", StringType()), *[StructField(name, LongType()) for name in numbers]])
        return AnalyzeResult(schema, partitionBy=[PartitioningColumn("path")], orderBy=[OrderingColumn("line_no")])

    def __init__(self):
        self.number, self.first, self.last, self.lines, self.words, self.path = 0, 0, 0, 0, 0, None

    def eval(self, row: Row):
        self.path = row["path"]
        if not row["line"].strip():
            yield from self.terminate()
            return
        if not self.lines:
            self.number, self.first = self.number + 1, row["line_no"]
        self.last, self.lines, self.words = row["line_no"], self.lines + 1, self.words + row["words"]

    def terminate(self):
        if self.lines:
            yield self.path, self.number, self.first, self.last, self.lines, self.words
        self.lines = self.words = 0


def user_table_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, stanza, first_line_no, last_line_no, lines, words): SQL calls a Python function on each file as a whole."""
    spark.udtf.register("stanzas", F.udtf(Stanzas))
    lines = corpus(spark, tables_dir, ["path", "line_no", "line_id", "line"])
    once = lines.groupBy("path", "line_no").agg(F.min_by("line", "line_id").alias("line"))
    return spark.sql("SELECT * FROM stanzas(TABLE({lines}))", lines=once.withColumn("words", token_total("line", "letters")))


def jvm_aggregate_function(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(path, rank, word, chars): the k longest distinct words of every file, by an aggregate written in Java."""
    udf.register_jvm_aggregate(spark, "longest_words", udf.LONGEST_WORDS_CLASS, k)
    found = spark.sql("SELECT path, longest_words(line) AS words FROM {lines} GROUP BY path", lines=corpus(spark, tables_dir, ["path", "line"]))
    words = found.where("words != ''").select("path", F.posexplode(F.split("words", " ")).alias("place", "word"))
    return words.select("path", (F.col("place") + 1).alias("rank"), "word", F.length("word").alias("chars"))


def jvm_tokenizer_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, token) from the JVM letter-run function, registered by class name."""
    tok = udf.register_jvm_tokenizer(spark, LETTER_RUNS_FUNCTION)
    return explode_tokens(corpus(spark, tables_dir, ["line_id", "line"]), tok, keep=["line_id"], with_pos=True)


def top_words_java_tokenizer(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(rank, word, n, line): the k most frequent words under the JVM letter-run function."""
    tok = udf.register_jvm_tokenizer(spark, LETTER_RUNS_FUNCTION)
    return top_words(corpus(spark, tables_dir, ["line"]), tok, k)


def first_available_tokenizer(spark: SparkSession, services: Sequence[str]) -> tuple[str, Tokenizer]:
    """The first of ``services`` that works here, whatever the session ran before.

    ``python`` is the apostrophe rule as a Python function, ``jvm`` the letter-run class (it needs
    a JDK or a built jar) and ``builtin`` the contraction rule, which always works.
    """
    for service in services:
        if service == "python":
            return service, udf.python_tokenizer(apostrophe_words, name="python")
        if service == "jvm":
            try:
                return service, udf.register_jvm_tokenizer(spark, LETTER_RUNS_FUNCTION)
            except (RuntimeError, OSError):
                continue
        if service == "builtin":
            break
        raise ValueError(f"no tokenizer service is called {service!r}")
    return "builtin", resolve_tokenizer("contraction")


def tokenizer_service_fallback(
    spark: SparkSession, tables_dir: str, k: int = 5, services: Sequence[str] = ("python", "jvm", "builtin")
) -> DataFrame:
    """(rank, word, n, line, tokenizer): the top k words under the first reachable tokenizer."""
    source, tok = first_available_tokenizer(spark, services)
    ranked = top_words(corpus(spark, tables_dir, ["line"]), tok, k)
    return ranked.withColumn("tokenizer", F.lit(source))
