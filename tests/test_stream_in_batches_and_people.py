"""The word count replayed in micro-batches, the person-file job's folders, and matching people with customers."""

import collections
import os

import pyarrow.parquet as pq

from tessera.functions.tokenize import WHITESPACE
from tessera.plans import corpus, feed_stream, people
from tests.oracle import rows


def replayed(folder, batches):
    """Word counts of kept deliveries, and the batch that closes each window, in plain Python."""
    columns = ["publish_ts", "ingest_ts", "data"]
    table = pq.read_table(os.path.join(folder, "feed_messages.parquet"), columns=columns)
    micros = lambda name: table[name].cast("timestamp[us]" if table[name].type.tz is None else table[name].type).cast("int64").to_pylist()
    deliveries = sorted(zip(micros("ingest_ts"), micros("publish_ts"), table["data"].to_pylist(), strict=True), key=lambda d: d[:2])
    first, last = deliveries[0][0], deliveries[-1][0]
    counts, latest, highest, arrived = collections.Counter(), [None] * batches, None, []
    for at, event, data in deliveries:
        if arrived and arrived[-1][0] < at:
            highest = max([e for _, e in arrived] + ([highest] if highest is not None else []))
            arrived = []
        arrived.append((at, event))
        batch = min(batches - 1, batches * (at - first) // max(1, last - first))
        latest[batch] = max(event, latest[batch] or event)
        end = event // 10_000_000 * 10_000_000 + 10_000_000
        if highest is None or end > highest:
            counts.update((end, piece.strip(WHITESPACE)) for piece in (data or "").split(" "))
    closed_by = lambda end: next((b for b in range(batches) if latest[b] is not None and latest[b] >= end), batches - 1)
    return {(end // 1_000_000 - 10, word, n, closed_by(end)) for (end, word), n in counts.items()}


def test_word_count_in_micro_batches(spark, odd, tmp_path):
    folder = str(tmp_path / "run")
    read = lambda df: {tuple(r) for r in df.selectExpr("unix_seconds(window_start)", "word", "n", "batch").collect()}
    expected = replayed(odd, 8)
    assert read(feed_stream.stream_word_count_batches(spark, odd, folder=folder)) == expected
    # Once more over the same folder: nothing is repeated.
    assert read(feed_stream.stream_word_count_batches(spark, odd, folder=folder)) == expected


def test_a_speech_runs_on_over_blocks_of_lines(spark, small, monkeypatch):
    whole = rows(corpus.speaker_speech_stats(spark, small).collect())
    monkeypatch.setattr(corpus, "SPEECH_BLOCK", 7)
    assert rows(corpus.speaker_speech_stats(spark, small).collect()) == whole
