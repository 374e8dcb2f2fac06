"""Plan shape and laws of the queries on real tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.tokenize import BUILTIN_NAMES, tokens
from tessera.operators.tokens import token_counts
from tessera.plans import corpus, people


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [corpus.word_count, corpus.word_count_per_file, corpus.tokenize_letters,
                                   people.people_city_job, corpus.repeated_lines])
def test_built_in_queries_run_no_python(spark, small, query):
    plan = executed_plan(query(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_top_words_use_take_ordered_not_a_global_sort(spark, small):
    plan = executed_plan(corpus.top_words_apostrophe(spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1].split("Exchange")[0]


@pytest.mark.parametrize("name", BUILTIN_NAMES)
def test_counts_sum_to_token_total(spark, small, name):
    lines = spark.read.parquet(f"{small}/corpus_lines.parquet")
    total = lines.select(F.sum(F.size(tokens(F.col("line"), name))).alias("t")).first().t
    assert token_counts(lines, name).agg(F.sum("n")).first()[0] == total


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_counts_do_not_depend_on_partitioning(spark, small, parts):
    lines = spark.read.parquet(f"{small}/corpus_lines.parquet")
    base = sorted(token_counts(lines, "space").collect())
    assert sorted(token_counts(lines.repartition(parts), "space").collect()) == base


def test_city_counts_agree_on_valid_lines(spark, tmp_path):
    # Made-up valid person lines: every line parses, so both city counts must agree.
    rows = [(i, "/p", i, f"Nome {i},{i % 90},Cidade {i % 7}") for i in range(200)]
    folder = tmp_path / "people"
    spark.createDataFrame(rows, "line_id long, path string, line_no long, line string").write.parquet(
        str(folder / "people_lines.parquet"))
    by_position = people.distinct_cities_by_position(spark, str(folder)).first().n
    typed = people.distinct_cities_typed(spark, str(folder)).first().n
    assert by_position == typed == 7
