"""Streams that correct what they reported when late messages come, over restarts and batches of made-up messages."""

import datetime
import random

import pytest

from tessera.streaming import bursts, dedup, silences
from tessera.streaming.runner import run_available

T0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
SCHEMA = "sub string, id string, ts timestamp, arrival timestamp, line string"


def at(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


class Feed:
    """Each landed list of (sub, id, event second, arrival second) is a micro-batch of its own."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.landed = spark, folder, 0

    def land(self, rows):
        table = self.spark.createDataFrame([(sub, i, at(ts), at(arrival), "a b") for sub, i, ts, arrival in rows], SCHEMA)
        table.coalesce(1).write.parquet(f"{self.folder}/b{self.landed}")
        self.landed += 1

    def stream(self):
        return self.spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(self.folder)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path / "in"))


def seconds(value):
    return None if value is None else round((value.replace(tzinfo=value.tzinfo or datetime.timezone.utc) - T0).total_seconds(), 3)


def test_each_redelivery_is_written_once_with_the_first_delivery(spark, feed, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run = lambda: run_available(dedup.start_redeliveries(feed.stream(), ["sub", "id"], "arrival", out, ckpt), 120)
    feed.land([("s", "a", 0, 0), ("s", "a", 0, 0), ("s", "b", 0, 1), ("s", "b", 0, 5), ("t", "a", 0, 5)])
    feed.land([("s", "b", 0, 5), ("s", "c", 0, 6), (None, None, 0, 7)])  # the first is a copy of one in the batch before
    run()
    feed.land([("s", "a", 0, 200_000), ("s", "a", 0, 200_001), (None, None, 0, 200_002)])
    run()
    rows = dedup.read_redeliveries(spark, out).selectExpr("sub", "id", "unix_seconds(arrival) AS a", "unix_seconds(first_arrival) AS f").collect()
    start = int(T0.timestamp())
    assert sorted(((r.sub, r.id, r.a - start, r.f - start) for r in rows), key=repr) == sorted(
        [("s", "b", 5, 1), ("s", "a", 200_000, 0), ("s", "a", 200_001, 0), (None, None, 200_002, 7)], key=repr)


def reported(spark, out):
    rows = silences.read_silences(spark, out).selectExpr("key", "unix_seconds(silence_start) AS a", "unix_seconds(silence_end) AS b").collect()
    start = int(T0.timestamp())
    return sorted((r.key, r.a - start, None if r.b is None else r.b - start) for r in rows)


def test_silences_are_reported_while_they_last_and_corrected(spark, feed, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run = lambda: run_available(silences.start_silences(feed.stream(), "sub", "ts", 300, out, ckpt), 120)
    feed.land([("s", "1", 0, 0), ("t", "2", 0, 0), ("t", "3", 300, 300), ("t", "4", 601, 601)])
    run()
    assert reported(spark, out) == [("s", 0, None), ("t", 300, 601)]  # t's messages show that s is silent
    feed.land([("s", "5", 2000, 2000)])
    feed.land([("s", "6", 1000, 2001), ("t", "7", 450, 2002)])  # late: splits one silence, removes another
    run()
    assert reported(spark, out) == [("s", 0, 1000), ("s", 1000, 2000), ("t", 601, None)]
    feed.land([("s", "8", 1000, 2001), ("t", "9", 5000, 5000)])
    run()
    assert reported(spark, out) == [("s", 0, 1000), ("s", 1000, 2000), ("s", 2000, None), ("t", 601, 5000)]


def test_silences_do_not_depend_on_the_order_of_arrival(spark, feed, tmp_path):
    rng = random.Random(5)
    times = {sub: [rng.randrange(40_000) for _ in range(90)] for sub in "st"}
    rows = [(sub, "m", t, 0) for sub, some in times.items() for t in some]
    rng.shuffle(rows)
    for start in range(0, len(rows), 45):
        feed.land(rows[start : start + 45])
    run_available(silences.start_silences(feed.stream(), "sub", "ts", 300, str(tmp_path / "out"), str(tmp_path / "ckpt")), 120)
    expected = [(sub, a, b) for sub, some in times.items() for a, b in zip(sorted(some), sorted(some)[1:], strict=False) if b - a > 300]
    assert [r for r in reported(spark, str(tmp_path / "out")) if r[2] is not None] == sorted(expected)


def test_a_late_message_joins_two_bursts(spark, feed, tmp_path):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    run = lambda: run_available(bursts.start_burst_counts(feed.stream(), "sub", "id", "ts", "line", 30, table, ckpt), 120)
    found = lambda: sorted((r.key, r.a - int(T0.timestamp()), r.b - int(T0.timestamp()), r.deliveries, r.messages, r.tokens) for r in bursts.read_bursts(
        spark, table, 30).selectExpr("*", "unix_seconds(burst_start) AS a", "unix_seconds(burst_end) AS b").collect())
    feed.land([("s", "1", 0, 0), ("s", "2", 29, 0), ("s", "2", 29, 0), ("s", "3", 59, 0), ("t", "1", 40, 0)])
    run()
    assert found() == [("s", 0, 29, 3, 2, 6), ("s", 59, 59, 1, 1, 2), ("t", 40, 40, 1, 1, 2)]
    feed.land([("s", "4", 45, 100)])
    run()
    assert found() == [("s", 0, 59, 5, 4, 10), ("t", 40, 40, 1, 1, 2)]


def test_the_first_deliveries_of_a_batch_are_not_gathered_in_python(spark, feed, tmp_path, monkeypatch):
    """Made-up deliveries; the rows of a micro-batch must be able to spill to disk."""
    monkeypatch.delattr(type(spark.range(1)), "mapInArrow")
    out = str(tmp_path / "out")
    feed.land([("s", "a", 3, 9), ("s", "a", 0, 2), ("s", "a", 3, 9), (None, "a", 1, 4)])
    run_available(dedup.start_first_deliveries(feed.stream(), ["sub", "id"], "arrival", out, str(tmp_path / "ckpt")), 120)
    first = dedup.read_first_deliveries(spark, out).selectExpr("sub", "id", "unix_seconds(ts) AS ts").collect()
    assert {(r.sub, r.id, r.ts - int(T0.timestamp())) for r in first} == {("s", "a", 0), (None, "a", 1)}
    assert {tuple(r) for r in dedup.read_deliveries(spark, out, ["sub", "id"]).collect()} == {("s", "a", 3), (None, "a", 1)}


def test_the_redeliveries_of_a_batch_are_not_gathered_in_python(spark, feed, tmp_path, monkeypatch):
    """Made-up deliveries; the rows of a micro-batch must be able to spill to disk."""
    monkeypatch.delattr(type(spark.range(1)), "mapInArrow")
    out = str(tmp_path / "out")
    feed.land([("s", "a", 0, 9), ("s", "a", 0, 2), ("s", "a", 0, 9), (None, "a", 0, 4)])
    run_available(dedup.start_redeliveries(feed.stream(), ["sub", "id"], "arrival", out, str(tmp_path / "ckpt")), 120)
    rows = dedup.read_redeliveries(spark, out).selectExpr("sub", "id", "unix_seconds(arrival) - unix_seconds(first_arrival) AS late").collect()
    assert [tuple(r) for r in rows] == [("s", "a", 7)]


def test_state_stores_share_bounded_memory_and_settings_return(spark):
    name = "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage"
    before = spark.conf.get(name, None)
    with dedup.state_on_disk(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name, None) == before
