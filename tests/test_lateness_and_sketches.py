"""Arrival-order watermarks against brute force; sketch error bounds against exact answers."""

import collections
import datetime
import random

from pyspark.sql import functions as F

from tessera.operators import sketches
from tessera.operators.lateness import mark_late, with_arrival_watermark

EPOCH = datetime.datetime(2026, 3, 2, 23, 59, 58, tzinfo=datetime.timezone.utc)


def made_up_deliveries(n, seed):
    """Made-up deliveries around a day boundary, with ties in arrival time and late rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        arrival = EPOCH + datetime.timedelta(microseconds=rng.choice([0, 1, 2]) * 700_000 + rng.randrange(0, 5) * 1_000_000)
        lag = datetime.timedelta(seconds=rng.choice([0.1, 0.5, 20, 3600]))
        rows.append((i, arrival - lag, arrival))
    return rows


def test_arrival_watermark_equals_brute_force(spark):
    rows = made_up_deliveries(300, 7)
    df = spark.createDataFrame(rows, "id long, event timestamp, arrival timestamp")
    got = {r.id: r.watermark for r in with_arrival_watermark(df, "event", "arrival", 2.0).collect()}
    for i, _, arrival in rows:
        earlier = [e for _, e, a in rows if a < arrival]
        expected = max(earlier) - datetime.timedelta(seconds=2) if earlier else None
        assert got[i] == (expected.astimezone(datetime.timezone.utc).replace(tzinfo=None) if expected else None)


def test_late_flag_uses_window_end(spark):
    rows = [(0, "1970-01-01 00:00:00", "1970-01-01 00:00:00"),
            (1, "1970-01-01 00:00:10", "1970-01-01 00:00:01"),
            (2, "1970-01-01 00:00:03", "1970-01-01 00:00:02"),
            (3, "1970-01-01 00:00:12", "1970-01-01 00:00:03"),
            (4, "1970-01-01 00:00:09", "1970-01-01 00:00:03")]
    df = spark.createDataFrame(rows, "id long, e string, a string").select(
        "id", F.to_timestamp("e").alias("event"), F.to_timestamp("a").alias("arrival"))
    got = {r.id: r.late for r in mark_late(df, "event", "arrival", 10).collect()}
    assert got == {0: False, 1: False, 2: True, 3: False, 4: True}


def skewed_words(n, seed):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(5000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(vocab))]
    words = rng.choices(vocab, weights, k=n)
    words += ["hot"] * (n // 3)
    return words


def test_heavy_hitters_bounds(spark):
    words = skewed_words(60_000, 3)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    got = {r.word: r.n_est for r in sketches.heavy_hitters(df, "word", 0.001, 0.0005).collect()}
    exact = collections.Counter(words)
    total = len(words)
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0005 * total for w in got)


def test_distinct_estimate_exact_when_small_and_close_when_large(spark):
    small = spark.createDataFrame([(f"v{i % 700}",) for i in range(5000)], "word string")
    assert sketches.distinct_estimate(small, "word").first().distinct_words == 700
    big = spark.createDataFrame([(f"v{i}",) for i in range(40_000)], "word string").repartition(5)
    row = sketches.distinct_estimate(big, "word").first()
    assert row.tokens == 40_000 and abs(row.distinct_words - 40_000) <= 0.02 * 40_000


def test_quantiles_are_values_within_rank_error(spark):
    values = [int(random.Random(5).paretovariate(1.5)) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    q = df.agg(sketches.quantiles(F.col("v"), [0.5, 0.9, 0.99]).alias("q")).first().q
    ordered = sorted(values)
    for p, got in zip([0.5, 0.9, 0.99], q):
        assert got in set(values)
        lo, hi = ordered.index(got), len(ordered) - ordered[::-1].index(got)
        target = p * len(values)
        assert lo - 0.005 * len(values) <= target <= hi + 0.005 * len(values)
