"""Delimited-record expressions: split a line into fields and type them strictly.

A line is split at every delimiter with no quoting and no trimming, so a quoted delimiter still
splits and a blank line is one empty field. Typing follows a person layout (name, age, city):
a line parses when it has at least three fields and its second field, after trimming ASCII white
space, is an optional sign and ASCII digits that fit a signed 64-bit integer. Extra fields are
ignored. The checks are part of every typed column, so a query that reads only the city still
rejects a line with a bad age.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed around the age: space, TAB, LF, VT, FF and CR.
ASCII_WHITESPACE = " \t\n\u000b\u000c\r"

INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

TOO_FEW_FIELDS = "too_few_fields"
BAD_AGE = "bad_age"


def strip_one_cr(line: Column) -> Column:
    """Remove one CR at the very end of a line (the remains of a CRLF line end)."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """All pieces between delimiters, empty ones included; no quoting or trimming."""
    return F.split(line, re.escape(delimiter) if len(delimiter) == 1 else "\\Q" + delimiter + "\\E", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), NULL when the line is shorter."""
    return F.get(fields, i)


def strict_bigint(text: Column) -> Column:
    """An optional sign and ASCII digits after trimming ASCII white space, as bigint; else NULL."""
    t = F.btrim(text, F.lit(ASCII_WHITESPACE))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def person_columns(line: Column, delimiter: str = ",", min_fields: int = 3) -> dict[str, Column]:
    """Typed person columns of a raw line: fields, n_fields, nome, idade, cidade and error.

    ``error`` is NULL for a line that parses, else ``too_few_fields`` or ``bad_age``; the typed
    columns are NULL for rejected lines.
    """
    fields = split_fields(strip_one_cr(line), delimiter)
    n_fields = F.size(fields)
    age = F.when(n_fields >= min_fields, strict_bigint(field(fields, 1)))
    error = F.when(n_fields < min_fields, F.lit(TOO_FEW_FIELDS)).when(age.isNull(), F.lit(BAD_AGE))
    ok = error.isNull()
    return {
        "fields": fields,
        "n_fields": n_fields,
        "nome": F.when(ok, field(fields, 0)),
        "idade": F.when(ok, age),
        "cidade": F.when(ok, field(fields, 2)),
        "error": error,
    }
