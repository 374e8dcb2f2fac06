"""The arrival-ordered stream count equals the per-arrival rule for any micro-batch boundaries."""

import collections
import datetime
import os
import random

from tessera.functions.tokenize import WHITESPACE
from tessera.streaming import arrival
from tessera.streaming.runner import run_available

SCHEMA = "ts timestamp, arrival timestamp, line string"
T0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def made_up_arrivals(n, seed):
    """Made-up deliveries in arrival order: mostly prompt, some late, ties in arrival time."""
    rng = random.Random(seed)
    words = ["a", "b", "c", " ", "d e", "a  a"]
    rows, clock = [], 0.0
    for _ in range(n):
        clock += rng.choice([0.0, 0.4, 1.3])
        lag = rng.choice([0.1, 0.2, 0.5, 12.0, 35.0])
        rows.append((T0 + datetime.timedelta(seconds=clock - lag), T0 + datetime.timedelta(seconds=clock),
                     rng.choice(words)))
    return rows


def expected_counts(rows):
    out = collections.Counter()
    for ts, arr, line in rows:
        earlier = [t for t, a, _ in rows if a < arr]
        start = ts.timestamp() // 10 * 10
        if earlier and start + 10 <= max(earlier).timestamp():
            continue
        for piece in line.split(" "):
            out[(start, piece.strip(WHITESPACE))] += 1
    return out


def test_replay_in_several_batches_with_a_restart(spark, tmp_path):
    rows = made_up_arrivals(120, 11)
    src, out, state, ckpt = (str(tmp_path / p) for p in ("in", "out", "state", "ckpt"))
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    ordered = [groups[k] for k in sorted(groups)]

    def land(chunks, start):
        for i, chunk in enumerate(chunks):
            rows_ = [r for group in chunk for r in group]
            spark.createDataFrame(rows_, SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"f{start + i:04d}"))

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(src)
        run_available(arrival.start_arrival_word_count(stream, out, state, ckpt, arrival_col="arrival"), 300)

    chunks = [ordered[i:i + 9] for i in range(0, len(ordered), 9)]
    half = len(chunks) // 2
    land(chunks[:half], 0)
    run()
    # The end of the replay: far-future rows with no text close the remaining windows.
    far = datetime.datetime(2200, 1, 1, tzinfo=datetime.timezone.utc)
    land(chunks[half:] + [[[(far, far, None), (far, far + datetime.timedelta(seconds=1), None)]]], half)
    run()

    got = collections.Counter()
    for r in arrival.read_closed_windows(spark, state).collect():
        got[(r.window_start.timestamp(), r.word)] += r.n
    assert got == expected_counts(rows)
    late = sum(1 for ts, arr, _ in rows
               if any(a < arr for _, a, _ in rows)
               and ts.timestamp() // 10 * 10 + 10 <= max(t for t, a, _ in rows if a < arr).timestamp())
    assert arrival.late_rows(spark, state) == late
    texts = spark.read.text(out).collect()
    assert sorted(r.value for r in texts) == sorted(f"{w},{n}" for (_, w), n in got.items())
