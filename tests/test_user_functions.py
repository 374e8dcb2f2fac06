"""User-supplied tokenizers equal the built-in ones."""

import re

from tessera.functions import udf
from tessera.operators.tokens import explode_tokens

# Made-up lines for the test.
LINES = ["'Tis we'll  São o'er-run 42", "", "a\U0001F600b c", "S̃o", "UPPER lower", "x"]


def table(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")


def test_python_row_function_equals_apostrophe_rule(spark):
    tok = udf.python_tokenizer(lambda s: re.findall(r"[A-Za-z']+", s))
    got = explode_tokens(table(spark), tok, keep=["line_id"], with_pos=True)
    ref = explode_tokens(table(spark), "apostrophe", keep=["line_id"], with_pos=True)
    assert sorted(got.collect()) == sorted(ref.collect())


def test_sql_table_function(spark):
    udf.register_python_table_function(spark, "test_apostrophe_tokens", lambda s: re.findall(r"[A-Za-z']+", s))
    got = spark.sql("SELECT c.line_id, t.pos, t.token FROM {t} c, LATERAL test_apostrophe_tokens(c.line) t", t=table(spark))
    ref = explode_tokens(table(spark), "apostrophe", keep=["line_id"], with_pos=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ref.collect()))


def test_sql_table_function_gets_one_array_per_line_from_python(spark):
    # Made-up rows: one comes twice, one has no text and one no tokens.
    lines = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (3, "")], "line_id long, line string")
    udf.register_python_table_function(spark, "test_pieces", lambda s: [s])
    udf.register_python_table_function(spark, "test_pieces", lambda s: iter(s.split()))
    got = spark.sql("SELECT c.line_id, t.* FROM {c} c LEFT JOIN LATERAL test_pieces(c.line) t ON t.pos > 1", c=lines)
    assert sorted(map(tuple, got.collect())) == [(1, 2, "b"), (1, 2, "b"), (2, None, None), (3, None, None)]
    rows = spark.sql("SELECT c.line_id, t.* FROM {c} c, LATERAL test_pieces(c.line) t", c=lines)
    assert sorted(map(tuple, rows.collect())) == [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, 2, "b")]
    assert rows.dtypes == [("line_id", "bigint"), ("pos", "int"), ("token", "string")]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython " in plan and "EvalPythonUDTF" not in plan and "Join" not in plan


def test_jvm_function_equals_letter_rule(spark):
    tok = udf.register_jvm_tokenizer(spark, "test_letter_runs")
    got = explode_tokens(table(spark), tok, keep=["line_id"], with_pos=True)
    ref = explode_tokens(table(spark), "letters", keep=["line_id"], with_pos=True)
    assert sorted(got.collect()) == sorted(ref.collect())
    assert udf.jvm_function_available(spark)
