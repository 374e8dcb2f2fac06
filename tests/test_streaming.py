"""Structured Streaming jobs on small replays written one file per micro-batch."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tessera.sources.messages import read_message_stream
from tessera.streaming import ranking, upsert
from tessera.streaming.runner import dropped_by_watermark, run_available, run_replay
from tessera.streaming.windowed import start_word_count_files, windowed_word_counts

SCHEMA = "ts timestamp, line string"


def at(seconds):
    return datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=seconds)


class Replay:
    """Messages landed as one Parquet file per arrival, processed one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n = spark, folder, 0
        os.makedirs(folder, exist_ok=True)

    def land(self, rows):
        df = self.spark.createDataFrame([(at(t), line) for t, line in rows], SCHEMA)
        df.coalesce(1).write.parquet(os.path.join(self.folder, f"arrival-{self.n:05d}"))
        self.n += 1

    def stream(self):
        return read_message_stream(
            self.spark, self.folder, "parquet", "line", "ts", schema=SCHEMA,
            options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"},
        )


def windows_written(spark, out):
    if not os.path.exists(out):
        return {}
    df = spark.read.text(out)
    got = {}
    for r in df.select("value", "window_start").collect():
        got.setdefault(r.window_start, set()).add(r.value)
    return got


def run_once(spark, replay, out, ckpt, flush=False, delay="0 seconds"):
    def start(stream):
        return start_word_count_files(windowed_word_counts(stream, "10 seconds", delay=delay), out, ckpt)

    return run_replay(start, replay.stream()) if flush else run_available(start(replay.stream()), 120)


def test_one_window_sums_a_repeated_word(spark, tmp_path):
    replay = Replay(spark, str(tmp_path / "in"))
    replay.land([(0, "dois mais dois")])
    run_once(spark, replay, str(tmp_path / "out"), str(tmp_path / "ckpt"), flush=True)
    assert windows_written(spark, str(tmp_path / "out")) == {0: {"dois,2", "mais,1"}}


def test_counts_restart_per_window(spark, tmp_path):
    replay = Replay(spark, str(tmp_path / "in"))
    replay.land([(0, "dois mais")])
    replay.land([(10, "dois")])
    run_once(spark, replay, str(tmp_path / "out"), str(tmp_path / "ckpt"), flush=True)
    assert windows_written(spark, str(tmp_path / "out")) == {0: {"dois,1", "mais,1"}, 10: {"dois,1"}}


def test_late_rows_are_dropped_and_reported_and_restart_resumes(spark, tmp_path):
    replay = Replay(spark, str(tmp_path / "in"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    replay.land([(0, "a b")])
    replay.land([(10, "a")])
    replay.land([(15, "c")])
    q1 = run_once(spark, replay, out, ckpt)
    assert windows_written(spark, out) == {0: {"a,1", "b,1"}}
    replay.land([(3, "late")])
    replay.land([(12, "ooo")])
    q2 = run_once(spark, replay, out, ckpt)
    assert dropped_by_watermark(q1) + dropped_by_watermark(q2) == 1
    replay.land([(1000, None)])
    run_once(spark, replay, out, ckpt)
    assert windows_written(spark, out) == {0: {"a,1", "b,1"}, 10: {"a,1", "c,1", "ooo,1"}}


def test_window_boundaries(spark):
    df = spark.createDataFrame([(-1,), (0,), (9_999_999,), (10_000_000,)], "us long")
    w = F.window(F.timestamp_micros("us"), "10 seconds")
    got = [r.s for r in df.select(F.unix_seconds(w.start).alias("s")).collect()]
    assert got == [-10, 0, 0, 10]


def test_upsert_table_adds_each_batch_once(spark, tmp_path):
    replay = Replay(spark, str(tmp_path / "in"))
    replay.land([(0, "a b a")])
    replay.land([(100, "a")])
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def words(stream):
        return stream.select(F.explode(F.split("line", " ")).alias("word"))

    run_available(upsert.start_count_upsert(words(replay.stream()), table, ["word"], ckpt), 120)
    # Replaying batch 1 (as after a failure before its commit) rewrites its own delta only.
    batch = spark.createDataFrame([("a",)], "word string")
    batch.groupBy("word").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{table}/delta/batch_id=1")
    replay.land([(5, "b")])
    run_available(upsert.start_count_upsert(words(replay.stream()), table, ["word"], ckpt), 120)
    got = {r.word: r.n for r in upsert.read_count_table(spark, table, ["word"]).collect()}
    assert got == {"a": 3, "b": 2}


def test_running_top_k_follows_each_batch(spark, tmp_path):
    replay = Replay(spark, str(tmp_path / "in"))
    replay.land([(0, "x x y z")])
    replay.land([(1, "y y w")])
    out, ckpt = str(tmp_path / "rank"), str(tmp_path / "ckpt")
    run_available(ranking.start_running_top_k(ranking.running_word_counts(replay.stream()), out, ckpt, k=2), 120)
    got = [(r.rank, r.word, r.n) for r in ranking.read_latest_ranking(spark, out).orderBy("rank").collect()]
    assert got == [(1, "y", 3), (2, "x", 2)]
    first = spark.read.parquet(f"{out}/batch_id=0").orderBy("rank").collect()
    assert [(r.word, r.n) for r in first] == [("x", 2), ("y", 1)]


@pytest.mark.parametrize("flush", [False, True])
def test_last_window_closes_only_with_the_end_marker(spark, tmp_path, flush):
    replay = Replay(spark, str(tmp_path / "in"))
    replay.land([(0, "p")])
    replay.land([(20, "q")])
    run_once(spark, replay, str(tmp_path / "out"), str(tmp_path / "ckpt"), flush=flush)
    got = windows_written(spark, str(tmp_path / "out"))
    assert got == ({0: {"p,1"}, 20: {"q,1"}} if flush else {0: {"p,1"}})


def test_upsert_snapshots_keep_the_same_totals(spark, tmp_path):
    replay = Replay(spark, str(tmp_path / "in"))
    for i in range(5):
        replay.land([(i, "a b" if i % 2 else "a")])
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def words(stream):
        return stream.select(F.explode(F.split("line", " ")).alias("word"))

    run_available(upsert.start_count_upsert(words(replay.stream()), table, ["word"], ckpt, compact_every=2), 120)
    assert sorted(os.listdir(f"{table}/snapshot")) == ["upto=1", "upto=3"]
    got = {r.word: r.n for r in upsert.read_count_table(spark, table, ["word"]).collect()}
    assert got == {"a": 5, "b": 2}


def test_live_counts_close_idle_windows(spark, tmp_path):
    from tessera.streaming.live import live_windowed_word_counts, run_until_drained

    replay = Replay(spark, str(tmp_path / "in"))
    replay.land([(0, "a b a"), (5, "b"), (12, "c")])
    counts = live_windowed_word_counts(replay.stream(), "10 seconds", idle="1 second", delay="1 hour")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    query = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ckpt).trigger(
        processingTime="500 milliseconds").start(out)
    run_until_drained(query, 120)
    got = sorted((r.window_start.timestamp() if r.window_start.tzinfo else r.window_start.replace(tzinfo=datetime.timezone.utc).timestamp(),
                  r.word, r.n, r.closed_by) for r in spark.read.parquet(out).collect())
    assert got == [(0.0, "a", 2, "idle"), (0.0, "b", 2, "idle"), (10.0, "c", 1, "idle")]


def test_live_counts_hold_late_rows_in_one_row_per_window_and_word(spark, tmp_path, monkeypatch):
    from tessera.plans import feed_stream

    replay = Replay(spark, str(tmp_path / "in"))
    for rows in ([(0, "a b a")], [(1000, "c")], [(2000, "d")], [(3, "a late")], [(4, "a")]):
        replay.land(rows)
    monkeypatch.setattr(feed_stream, "table_stream", lambda *_: replay.stream())
    counts = feed_stream.stream_word_count_live(spark, str(tmp_path), idle="1 second", delay="0 seconds")
    got = sorted((r.n, r.word) for r in counts.collect())
    assert got == [(1, "b"), (1, "c"), (1, "d"), (1, "late"), (4, "a")]
