"""Exact duplicates among documents, by digest and full text."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.joins import join_groups
from tessera.session import checkpoint_root

#: Parts into which the copies of one text are dealt before they are merged.
SALTS = 32


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) of every row; copies share ``keep_id``, the largest id among them.

    Texts are equal when identical after lower-casing A-Z; NULL equals the empty text. Copies are
    merged within each input partition, then within salted digest groups, then over all salts, so
    a text with very many copies never meets in one task. Every merge compares whole texts: a
    digest shared by different texts does not join them. Rows with a NULL id are counted and
    dropped in favour of one with an id; where a kept id repeats, all its rows are kept. Other
    columns are not read.
    """
    checkpoint_root(df.sparkSession)
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = df.select(F.col(id_col).alias("id"), text.alias("content")).withColumn("digest", digest(F.col("content")))

    salted = rows.groupBy("digest", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"), "content")
    winners = salted.agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    merged = winners.repartition("digest").groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    shared = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = merged.select("digest", F.when(shared, F.col("content")).alias("content"), "keep_id", "group_size").checkpoint()

    # Only where different texts share a digest does finding a row's group take its text. No such
    # texts are known for SHA-256, so this table is empty or tiny.
    clashes = F.broadcast(groups.where("content IS NOT NULL").select("digest").distinct().withColumn("clash", F.lit(True)))
    keyed = rows.join(clashes, "digest", "left").select("id", "digest", F.when(F.col("clash"), F.col("content")).alias("content"))
    groups = groups.select("digest", F.col("content").alias("group_content"), "keep_id", "group_size", F.col("group_size").alias("rows"))
    found = join_groups(keyed, groups, "digest", "rows", F.xxhash64("id")).where(F.col("content").eqNullSafe(F.col("group_content")))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
