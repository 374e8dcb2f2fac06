"""Ranking, grouping and counting operators."""

from pyspark.sql import functions as F

from tessera.operators.aggregate import count_distinct_keys, count_globally, group_values, top_k, words_by_count
from tessera.plans.corpus import count_block


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "word string, n long")


def test_top_k_breaks_ties_by_word(spark):
    df = counts(spark, [("g", 3), ("b", 2), ("a", 2), ("f", 1), ("e", 1), ("d", 1), ("c", 1)])
    got = [(r.rank, r.word) for r in top_k(df, 5, words_by_count()).orderBy("rank").collect()]
    assert got == [(1, "g"), (2, "a"), (3, "b"), (4, "c"), (5, "d")]


def test_top_k_with_fewer_rows_and_the_block_form(spark):
    df = counts(spark, [("b", 3), ("a", 1)])
    ranked = top_k(df, 5, words_by_count()).withColumn("line", F.concat("word", F.lit(": "), "n"))
    assert ranked.count() == 2
    assert count_block(ranked).first().block == "b: 3\na: 1\n"
    empty = ranked.where(F.lit(False))
    assert count_block(empty).count() == 0


def test_top_k_plan_has_no_global_sort(spark):
    df = counts(spark, [("a", 1)])
    plan = top_k(df, 5, words_by_count())._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_count_globally_returns_zero_for_empty_input(spark):
    empty = spark.createDataFrame([], "x long")
    assert count_globally(empty).first().n == 0


def test_count_distinct_keys_counts_null_and_empty(spark):
    df = spark.createDataFrame([("a",), ("a",), ("",), (None,)], "k string")
    assert count_distinct_keys(df, "k").first().n == 3


def test_group_values_keeps_duplicates_and_nulls_sorted(spark):
    df = spark.createDataFrame([("x", 3), ("x", 3), ("x", None), ("y", 1)], "k string, v int")
    got = {r.k: r.vs for r in group_values(df, "k", F.col("v"), "vs").collect()}
    assert got == {"x": [None, 3, 3], "y": [1]}
