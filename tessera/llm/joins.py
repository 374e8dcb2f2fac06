"""Joins of rows with what is known of their group, where one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one group that go to one task.
TASK_ROWS = 100_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: Column, how: str = "inner") -> DataFrame:
    """``rows`` joined by ``key`` with ``groups``, of which column ``size`` tells how many rows have that key.

    Rows of a large group are dealt over several tasks by the hash ``spread``, and each of these gets
    the group's row. So are rows whose key is NULL; they match nothing. ``groups`` is read twice, so
    it should be stored. ``size`` is not returned.
    """
    # One row for every TASK_ROWS rows at most: small enough for every task.
    large = groups.where(F.col(size) >= TASK_ROWS).groupBy(key).agg(F.expr(f"max(`{size}`) div {TASK_ROWS} + 1").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = F.pmod(spread, F.when(F.col(key).isNull(), 1 << 30).otherwise(parts)).alias("_part")
    left = rows.join(F.broadcast(large), key, "left").select(*rows.columns, dealt)
    right = groups.join(F.broadcast(large), key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return left.join(right.drop(size, "_parts"), [key, "_part"], how).drop("_part")
