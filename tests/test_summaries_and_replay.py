"""Stored word summaries, similar names and replayed tables, against plain Python."""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions import udf
from tessera.operators import summaries
from tessera.operators.similar import likely_names
from tessera.sources.replay import read_replay, write_replay_log
from tessera.streaming.runner import run_until_idle

T0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2])
def test_likely_names_equal_comparing_all_pairs(spark, distance):
    rng = random.Random(distance)
    names = {"", "x" * 3000, "x" * 2999 + "y", "abababababab", "babababababa", "são josé", "sao jose", "𝒳yz", "yz"}
    names |= {"".join(rng.choices("abcdé", k=rng.randrange(1, 12))) for _ in range(250)}
    names |= {"".join(rng.choices("ab", k=rng.randrange(6, 11))) for _ in range(60)}
    counts = {name: rng.randrange(1, 9) for name in sorted(names)}
    expected = []
    for name, n in counts.items():
        near = [(edits(name, other), -m, other) for other, m in counts.items() if m > n and abs(len(name) - len(other)) <= distance]
        best = min((found for found in near if found[0] <= distance), default=None)
        if best:
            expected.append((name, n, best[2], -best[1], best[0]))
    table = spark.createDataFrame([*counts.items(), (None, 1), (None, 5)], "name string, n long")
    assert sorted(map(tuple, likely_names(table, distance).collect())) == sorted(expected)


def test_new_hours_are_added_and_ranges_stay_within_the_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(summaries, "TRACKED_WORDS", 512)
    rng, table = random.Random(3), str(tmp_path / "hours")
    words = [(T0 + datetime.timedelta(minutes=rng.randrange(360)), f"w{int(rng.paretovariate(0.6)) % 5000}") for _ in range(30_000)]
    early = [w for w in words if w[0] < T0 + datetime.timedelta(hours=3)]
    late = [w for w in words if w[0] >= T0 + datetime.timedelta(hours=3)]
    for some in (early, late, late):  # the last addition replaces the same hours
        summaries.add_hours(spark.createDataFrame([*some, (None, "x"), (T0, None)][: len(some) + (some is late)], "ts timestamp, word string"), table)
    hour = lambda h: T0 + datetime.timedelta(hours=h)
    ranges = [(hour(0), hour(6)), (hour(2), hour(4)), (hour(2), hour(4)), (hour(8), hour(9)), (hour(3), hour(3))]
    found = summaries.words_of_ranges(spark.createDataFrame(ranges, "range_start timestamp, range_end timestamp"), table, k=5)
    rows = found.withColumn("from", (F.unix_seconds("range_start") - int(T0.timestamp())) / 3600).collect()
    assert sorted((r["from"], r["rank"]) for r in rows) == [(h, rank) for h in (0, 2) for rank in range(1, 6)]
    for start, end in ((0, 6), (2, 4)):
        held = Counter(w for t, w in words if hour(start) <= t < hour(end))
        total, own = sum(held.values()), [r for r in rows if r["from"] == start]
        error = 3.5 / 512 * total
        assert all(r.tokens == total and abs(r.distinct_words - len(held)) <= 0.02 * len(held) for r in own)
        assert all(abs(r.n_est - held[r.word]) <= error for r in own)
        assert max(n for w, n in held.items() if w not in {r.word for r in own}) <= min(held[r.word] for r in own) + 2 * error


def test_new_files_are_added_to_the_vocabulary(spark, tmp_path):
    folder = str(tmp_path / "files")
    # Made-up words of files; /b/empty has none, and /a/1 comes again with the second part.
    parts = [
        [("/a/1", "x"), ("/a/1", "x"), ("/a/1", "y"), ("/b/empty", None), *[("/a/2", f"w{i}") for i in range(40_000)]],
        [("/a/1", "x"), ("/a/3", "y"), ("/a/3", "new"), ("/a/3", "w7")],
    ]
    for part in (0, 1, 1):  # the last one repeats a job that was run before
        summaries.add_files(spark, spark.createDataFrame(parts[part], "path string, word string"), folder, part)
    sets = [("all", p) for p in ("/a/1", "/a/2", "/a/3", "/b/empty", "/b/empty", "/unknown")] + [("some", "/a/1"), ("some", "/a/3"), ("none", "/b/empty")]
    found = summaries.vocabulary_of_sets(spark, spark.createDataFrame(sets, "set string, path string"), folder)
    assert sorted(map(tuple, found.collect())) == [("all", 4, 40_003), ("none", 1, 0), ("some", 2, 4)]


def test_a_stopped_replay_goes_on_with_the_next_row(spark, tmp_path):
    log, out, ckpt = (str(tmp_path / name) for name in ("log", "out", "ckpt"))
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(9)]), T0 + datetime.timedelta(seconds=i), [i, None], None if i % 7 else f"é{i}") for i in range(100)]
    table = spark.createDataFrame(rows, "k int, t timestamp, list array<int>, text string").repartition(4)
    assert write_replay_log(table, ["k", "t"], log, file_rows=9) == 100

    def run(batch_rows, stop_after=None):
        def keep(batch, batch_id):
            if batch_id == stop_after:
                raise RuntimeError("stopped for the test")
            batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/id={batch_id}")

        run_until_idle(read_replay(spark, log, batch_rows).writeStream.foreachBatch(keep).option("checkpointLocation", ckpt).start())

    with pytest.raises(Exception, match="stopped for the test"):
        run(30, stop_after=2)
    run(30)
    run(30)  # nothing is left
    found = spark.read.parquet(out).orderBy("position").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.position, r.batch) for r in found] == [(i, i // 30) for i in range(100)]
    assert [(r.k, r.list, r.text) for r in found] == [(k, items, text) for k, _, items, text in ordered]
    with pytest.raises(ValueError):
        read_replay(spark, log, 0)


def test_a_replay_stopped_between_micro_batches(spark, tmp_path):
    log, out, ckpt = (str(tmp_path / name) for name in ("log", "out", "ckpt"))
    write_replay_log(spark.range(100), ["id"], log)
    sizes = []
    for _ in range(5):  # with availableNow each run is one micro-batch
        writer = read_replay(spark, log, 30).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
        writer.option("checkpointLocation", ckpt).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [30, 30, 30, 10]
    assert write_replay_log(spark.range(0), ["id"], str(tmp_path / "none")) == 0


def test_jvm_aggregate_with_any_grouping(spark):
    longest = udf.register_jvm_aggregate(spark, "longest_two", udf.LONGEST_WORDS_CLASS, 2)
    lines = spark.createDataFrame([(1, "aa bb cc-aa"), (1, "𝒳𝒳 ﬁﬁ"), (1, None), (2, "..."), (None, "zz zzz")], "g int, line string").repartition(3)
    assert sorted(map(tuple, lines.groupBy("g").agg(longest("line")).collect()), key=repr) == [(1, "aa bb"), (2, ""), (None, "zzz zz")]
    lines.createOrReplaceTempView("some_lines")
    assert spark.sql("SELECT longest_two(line) FROM some_lines").first()[0] == "zzz aa"


def test_long_names_are_not_repeated_for_each_character(spark, capsys):
    likely_names(spark.createDataFrame([("x" * 30, 1), ("y" * 30, 2)], "name string, n long")).explain()
    windows = [line for line in capsys.readouterr().out.splitlines() if "Window [" in line]
    assert windows and not any("name#" in line for line in windows)
