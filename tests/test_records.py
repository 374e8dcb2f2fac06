"""Strict person-line parsing."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.records import person_columns

# Made-up person lines for the test, including deliberately malformed ones.
CASES = [
    ("a,21,X,extra", ("a", 21, "X", None), 4),
    ("a, 21 ,X", ("a", 21, "X", None), 3),
    ("a,21,", ("a", 21, "", None), 3),
    ("a,old,X", (None, None, None, "bad_age"), 3),
    ('"a,b",21,X', (None, None, None, "bad_age"), 4),
    ("a,21", (None, None, None, "too_few_fields"), 2),
    ("", (None, None, None, "too_few_fields"), 1),
    ("a,+7,X\r", ("a", 7, "X", None), 3),
    ("a,1_000,X", (None, None, None, "bad_age"), 3),
    ("a,١٢,X", (None, None, None, "bad_age"), 3),
    ("a,99999999999999999999,X", (None, None, None, "bad_age"), 3),
    ("a,-9223372036854775808,X", ("a", -9223372036854775808, "X", None), 3),
    ("a,12\u0085,X", (None, None, None, "bad_age"), 3),
    ("a,4.5,X", (None, None, None, "bad_age"), 3),
]


@pytest.mark.parametrize("line, expected, n_fields", CASES)
def test_person_line(spark, line, expected, n_fields):
    cols = person_columns(F.col("line"))
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(cols["nome"], cols["idade"], cols["cidade"], cols["error"], cols["n_fields"]).first()
    assert tuple(row)[:4] == expected
    assert row[4] == n_fields


def test_bad_age_is_rejected_even_when_only_the_city_is_read(spark):
    cols = person_columns(F.col("line"))
    df = spark.createDataFrame([("a,old,X",), ("b,3,Y",)], "line string")
    assert [r.c for r in df.select(cols["cidade"].alias("c")).where(F.col("c").isNotNull()).collect()] == ["Y"]
