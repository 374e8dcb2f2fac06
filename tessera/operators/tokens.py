"""Token tables: one row per token, built with ``explode`` so no row passes through Python."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.tokenize import Tokenizer, resolve_tokenizer

TokenizerSpec = str | Tokenizer | Callable[[Column], Column]


def _line(line_col: str | Column) -> Column:
    return F.col(line_col) if isinstance(line_col, str) else line_col


def explode_tokens(
    df: DataFrame,
    tokenizer: TokenizerSpec = "space",
    line_col: str | Column = "line",
    keep: Sequence[str] = (),
    with_pos: bool = False,
    token_col: str = "token",
) -> DataFrame:
    """One row per token of ``line_col``: the ``keep`` columns, optional 1-based ``pos``, token.

    A NULL line gives no rows. The tokenizer's per-piece clean step runs after the explode.
    """
    tok = resolve_tokenizer(tokenizer)
    keep = list(keep)
    if with_pos:
        exploded = df.select(*keep, F.posexplode(tok.split(_line(line_col))).alias("_pos", "_piece"))
        pos = [(F.col("_pos") + 1).cast("int").alias("pos")]
    else:
        exploded = df.select(*keep, F.explode(tok.split(_line(line_col))).alias("_piece"))
        pos = []
    piece = F.col("_piece")
    token = tok.clean(piece) if tok.clean is not None else piece
    return exploded.select(*keep, *pos, token.alias(token_col))


def token_counts(
    df: DataFrame,
    tokenizer: TokenizerSpec = "space",
    line_col: str | Column = "line",
    keys: Sequence[str] = (),
    word_col: str = "word",
    count_col: str = "n",
) -> DataFrame:
    """Occurrences of every distinct token, per ``keys`` if given: (keys..., word, n).

    Spark aggregates partially before the shuffle, so a hot word or key costs one partial row per
    partition, not one row per occurrence.
    """
    tokens = explode_tokens(df, tokenizer, line_col, keep=keys, token_col=word_col)
    return tokens.groupBy(*keys, word_col).agg(F.count(F.lit(1)).alias(count_col))


def token_total(line_col: str | Column, tokenizer: TokenizerSpec = "space") -> Column:
    """Number of tokens of a line, as a Column (the size of its piece array; 0 for NULL)."""
    return F.coalesce(F.size(resolve_tokenizer(tokenizer).split(_line(line_col))), F.lit(0))
