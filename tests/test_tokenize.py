"""Tokenizer rules on hand-made lines, including blank, tab, CR, decomposed and non-BMP text."""

import re

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.tokenize import BUILTIN_NAMES, WHITESPACE, tokens
from tessera.operators.tokens import explode_tokens

LINE = "'Tis we'll  São o'er-run 42"


def tokens_of(spark, line, name):
    df = spark.createDataFrame([(line,)], "line string")
    return df.select(tokens(F.col("line"), name).alias("t")).first().t


@pytest.mark.parametrize(
    "name, expected",
    [
        ("space", ["'Tis", "we'll", "", "São", "o'er-run", "42"]),
        ("apostrophe", ["'Tis", "we'll", "S", "o", "o'er", "run"]),
        ("contraction", ["Tis", "we'l", "l", "S", "o", "o'e", "r", "run"]),
        ("letters", ["Tis", "we", "ll", "São", "o", "er", "run"]),
    ],
)
def test_rules_disagree_on_one_line(spark, name, expected):
    assert tokens_of(spark, LINE, name) == expected


@pytest.mark.parametrize(
    "line, expected",
    [("", [""]), ("a  b ", ["a", "", "b", ""]), ("\ta\tb\t", ["a\tb"]), ("x\r", ["x"]), (" y　", ["y"])],
)
def test_space_rule_keeps_empty_tokens_and_strips_all_python_white_space(spark, line, expected):
    assert tokens_of(spark, line, "space") == expected


def test_letters_split_at_combining_marks_and_keep_non_bmp_letters(spark):
    assert tokens_of(spark, "São", "letters") == ["Sa", "o"]
    assert tokens_of(spark, "a\U00010400b c", "letters") == ["a\U00010400b", "c"]


def test_whitespace_set_is_pythons_strip_set():
    python_ws = {chr(c) for c in range(0x110000) if chr(c).strip() == "" and chr(c) != ""}
    assert set(WHITESPACE) == python_ws


# Made-up lines for the test: odd spacing, tabs, CR, marks, symbols and non-BMP characters.
ODD_LINES = [
    "", " ", "  two  spaces ", "tab\there", "cr at end\r", "lone\rcr", "we'll o'er 'tis", "São Paulo",
    "﻿bom", "zero​width", "emoji \U0001F600 here", "fiﬁ lig", "UPPER lower Title",
]

PYTHON_RULES = {
    "space": lambda s: [p.strip() for p in s.split(" ")],
    "apostrophe": lambda s: re.findall(r"[A-Za-z']+", s),
    "contraction": lambda s: re.findall(r"[a-zA-Z]+(?:'[a-z])?", s),
    "letters": lambda s: regex.findall(r"\p{L}+", s),
}


@pytest.mark.parametrize("name", BUILTIN_NAMES)
def test_token_table_matches_python_rule_with_positions(spark, name):
    df = spark.createDataFrame(list(enumerate(ODD_LINES)), "line_id long, line string")
    got = sorted(tuple(r) for r in explode_tokens(df, name, keep=["line_id"], with_pos=True).collect())
    expected = sorted(
        (i, pos, tok) for i, line in enumerate(ODD_LINES) for pos, tok in enumerate(PYTHON_RULES[name](line), start=1)
    )
    assert got == expected


@pytest.mark.parametrize("name", BUILTIN_NAMES)
def test_tokens_never_add_characters(spark, name):
    df = spark.createDataFrame(list(enumerate(ODD_LINES)), "line_id long, line string")
    rows = explode_tokens(df, name, keep=["line_id"], with_pos=True).collect()
    for r in rows:
        assert set(r.token) <= set(ODD_LINES[r.line_id])


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert explode_tokens(df, "space").count() == 0


SPACEY = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab'é​")), max_size=14)


@settings(max_examples=5, deadline=None)
@given(st.lists(SPACEY, min_size=1, max_size=60))
def test_space_rule_array_equals_python_split_and_strip(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [r.t for r in df.select(tokens(F.col("line"), "space").alias("t")).collect()]
    assert got == [[p.strip() for p in v.split(" ")] for v in lines]
