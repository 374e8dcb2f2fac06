"""Approximate aggregates whose size does not grow with the data.

* ``distinct_estimate``  - distinct count by a theta sketch, exact for small numbers.
* ``heavy_hitters``      - frequent items: every item above a share of the total, with counts of
                           bounded error.
* ``quantiles``          - Greenwald-Khanna percentiles via ``percentile_approx``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, col: str, log_entries: int = 16) -> DataFrame:
    """One row: ``tokens`` (exact row count) and ``distinct_words`` (estimated distinct values).

    A theta sketch of fixed size holds up to 2^``log_entries`` hash values, so smaller numbers are
    exact and larger ones have a standard error of 2^-(``log_entries`` / 2), here 0.4 %.
    """
    distinct = F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), log_entries))
    return df.agg(F.count(F.lit(1)).alias("tokens"), distinct.alias("distinct_words"))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.001, error_share: float = 0.0005) -> DataFrame:
    """Items whose count is at least ``share`` of all rows: (word, n_est, tokens).

    A frequent-items sketch tracks a fixed number of items and misjudges a count by at most 3.5
    rows in that number. With this error below half of ``error_share``, reporting estimates of at
    least ``share - error_share / 2`` of the total keeps every item of true share ``share`` and
    none below ``share - error_share``.
    """
    margin = error_share / 2
    least = share - margin
    tracked = 1 << math.ceil(math.log2(3.5 / margin) + 2)
    most = math.ceil(1 / (least - margin))
    top = F.call_function("approx_top_k", F.col(col), F.lit(most), F.lit(tracked))
    found = df.agg(F.count(F.lit(1)).alias("tokens"), top.alias("top")).select("tokens", F.inline("top").alias("word", "n_est"))
    return found.where(F.col("n_est") >= F.col("tokens") * least).select("word", "n_est", "tokens")


def quantiles(values: Column, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Approximate percentiles (values that occur), rank error at most 1/accuracy of the rows."""
    return F.percentile_approx(values, probabilities, accuracy)
