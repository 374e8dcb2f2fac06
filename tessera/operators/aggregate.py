"""Grouping, counting and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_globally(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_per_key(df: DataFrame, key: str, value: str, name: str = "n") -> DataFrame:
    """Sum of ``value`` per ``key`` (partial and final hash aggregation)."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def count_per_element(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Occurrences of each distinct value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def count_distinct_keys(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """Exact number of distinct values (NULL counts as a value) without building the groups."""
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, with a 1-based ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition keeps its own best k
    and only those meet in one task, so there is no global sort. The rank is numbered over the
    k survivors afterwards.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, with a 1-based ``rank``.

    The row_number filter lets Spark insert a partial WindowGroupLimit before the shuffle, so each
    partition sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def words_by_count(word: str = "word", n: str = "n") -> list[Column]:
    """Ranking order: count descending, then word ascending by code points."""
    return [F.col(n).desc(), F.col(word).asc()]


def group_values(df: DataFrame, key: str, value: Column, name: str, sort: bool = True) -> DataFrame:
    """All values of each key in one array, duplicates kept, optionally sorted.

    Values are wrapped in a struct while collected so NULL values are kept. A group is one row,
    so this is meant for outputs that are small per key; counting jobs use the aggregations above.
    """
    collected = F.collect_list(F.struct(value.alias("v")))
    arr = F.sort_array(collected) if sort else collected
    return df.groupBy(key).agg(F.transform(arr, lambda s: s["v"]).alias(name))
