"""Tokenizers as Column expressions.

Four rules are built in; each keeps case and code points as they are:

* ``space``       - split at every U+0020, keep empty pieces, then strip white space from both ends
                    of each piece. A blank line gives one empty token.
* ``apostrophe``  - maximal runs of ASCII letters and the apostrophe; any other character separates,
                    so accented letters split words.
* ``contraction`` - left to right, a maximal run of ASCII letters followed, if present, by an
                    apostrophe and one lower-case ASCII letter ("we'll" gives "we'l", "l").
* ``letters``     - maximal runs of Unicode letters (general category L); combining marks separate.

A tokenizer is a pair of expressions: ``split`` turns a line into an array of raw pieces, and an
optional ``clean`` finishes each piece. Keeping ``clean`` apart lets operators apply it after
``explode``, where it runs inside whole-stage code generation instead of a lambda over the array.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space removed around space-rule tokens: Python's str.strip() set, as code points
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000 (29 in all).
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# White space other than U+0020 that touches a space or an end of the line: exactly what
# stripping every space-separated piece removes, so deleting it and splitting at spaces gives
# the space rule's tokens in one pass of built-in expressions.
_EDGE_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE if c != " ") + "]"
SPACE_EDGE_PATTERN = f"(?<=^| ){_EDGE_CLASS}+|{_EDGE_CLASS}+(?= |\\z)"

# Java regular expressions of the three pattern tokenizers; group 0 is always the token.
APOSTROPHE_PATTERN = "[A-Za-z']+"
CONTRACTION_PATTERN = "[a-zA-Z]+('[a-z])?"
LETTERS_PATTERN = "\\p{L}+"


@dataclass(frozen=True)
class Tokenizer:
    """A named tokenizer: ``split`` gives raw pieces, ``clean`` (optional) finishes one piece.

    ``whole`` (optional) gives the finished array in one expression, used instead of applying
    ``clean`` to every element with a lambda.
    """

    name: str
    split: Callable[[Column], Column]
    clean: Callable[[Column], Column] | None = None
    whole: Callable[[Column], Column] | None = None

    def array(self, line: Column) -> Column:
        """The finished tokens of ``line`` as one array<string> column."""
        if self.whole is not None:
            return self.whole(line)
        pieces = self.split(line)
        if self.clean is None:
            return pieces
        return F.transform(pieces, self.clean)


def strip_whitespace(token: Column) -> Column:
    """Remove the WHITESPACE code points from both ends of a string."""
    return F.btrim(token, F.lit(WHITESPACE))


def is_blank(line: Column) -> Column:
    """True when a string is empty or made only of WHITESPACE code points."""
    return strip_whitespace(line) == F.lit("")


def _extract(pattern: str) -> Callable[[Column], Column]:
    def split(line: Column) -> Column:
        return F.regexp_extract_all(line, F.lit(pattern), F.lit(0))

    return split


def _space_split(line: Column) -> Column:
    return F.split(line, " ", -1)


def _space_tokens(line: Column) -> Column:
    return F.split(F.regexp_replace(line, SPACE_EDGE_PATTERN, ""), " ", -1)


SPACE = Tokenizer("space", _space_split, strip_whitespace, _space_tokens)
APOSTROPHE = Tokenizer("apostrophe", _extract(APOSTROPHE_PATTERN))
CONTRACTION = Tokenizer("contraction", _extract(CONTRACTION_PATTERN))
LETTERS = Tokenizer("letters", _extract(LETTERS_PATTERN))

BUILTIN = {t.name: t for t in (SPACE, APOSTROPHE, CONTRACTION, LETTERS)}
BUILTIN_NAMES = tuple(BUILTIN)


def resolve_tokenizer(spec: str | Tokenizer | Callable[[Column], Column]) -> Tokenizer:
    """Turn a tokenizer choice into a Tokenizer.

    ``spec`` is a built-in name, a Tokenizer, or any ``Column -> array<string> Column`` callable,
    such as a registered JVM or Python function wrapped with ``F.call_function``.
    """
    if isinstance(spec, Tokenizer):
        return spec
    if isinstance(spec, str):
        try:
            return BUILTIN[spec]
        except KeyError:
            raise ValueError(f"unknown tokenizer {spec!r}; built-in ones are {BUILTIN_NAMES}") from None
    if callable(spec):
        return Tokenizer(getattr(spec, "__name__", "custom"), spec)
    raise TypeError(f"not a tokenizer: {spec!r}")


def tokens(line: Column, tokenizer: str | Tokenizer | Callable[[Column], Column] = "space") -> Column:
    """The tokens of ``line`` under ``tokenizer`` as an array<string> column."""
    return resolve_tokenizer(tokenizer).array(line)
