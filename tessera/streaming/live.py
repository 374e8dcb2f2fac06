"""Windowed word counts on a live stream whose windows also close after idle processing time.

An event-time watermark only moves when new rows arrive, so on a quiet subscription the last
windows would stay open. Here the word counts of a window are keyed state with a
processing-time timeout, emitted either when a row arrives after the watermark has passed the
window's end, or when no row for it has arrived for ``idle`` of wall-clock time. No row is dropped
as late: one that arrives after its window was emitted opens it again, and its counts follow as
further rows, which ``merge_closings`` adds to the earlier ones. A window's words are
spread over ``buckets`` keys by a hash of the word, so a busy window is split across tasks
while each key still holds many words (few Python calls, small state rows).
"""

from __future__ import annotations

import math
import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.operators.tokens import TokenizerSpec, explode_tokens

OUTPUT_SCHEMA = "window_start timestamp, window_end timestamp, word string, n long, closed_by string"
STATE_SCHEMA = "words array<string>, counts array<long>"


def _interval_ms(text: str) -> int:
    value, unit = text.split()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000}[unit.rstrip("s")]
    return int(float(value) * scale)


def _closer(window_ms: int, idle_ms: int):
    def step(key, batches, state):
        window_start = key[0]
        window_end = window_start + pd.Timedelta(milliseconds=window_ms)

        def emit(counts: pd.Series, why: str) -> pd.DataFrame:
            size = len(counts)
            return pd.DataFrame(
                {
                    "window_start": [window_start] * size,
                    "window_end": [window_end] * size,
                    "word": list(counts.index),
                    "n": counts.values.astype("int64"),
                    "closed_by": [why] * size,
                }
            )

        if state.hasTimedOut:
            words, counts = state.get
            state.remove()
            yield emit(pd.Series(list(counts), index=list(words), dtype="int64"), "idle")
            return
        if state.exists:
            words, counts = state.get
            total = pd.Series(list(counts), index=list(words), dtype="int64")
        else:
            total = pd.Series(dtype="int64")
        for batch in batches:
            total = total.add(batch["word"].value_counts(), fill_value=0).astype("int64")
        watermark_ms = state.getCurrentWatermarkMs()
        if watermark_ms > 0 and window_end.value // 1_000_000 <= watermark_ms:
            state.remove()
            yield emit(total, "watermark")
            return
        state.update((list(total.index), [int(v) for v in total.values]))
        state.setTimeoutDuration(idle_ms)

    return step


def live_windowed_word_counts(
    stream: DataFrame,
    window: str = "10 seconds",
    idle: str = "30 seconds",
    delay: str = "0 seconds",
    tokenizer: TokenizerSpec = "space",
    time_col: str = "ts",
    line_col: str = "line",
    buckets: int = 8,
) -> DataFrame:
    """(window_start, window_end, word, n, closed_by) emitted each time a window closes, with the counts since it last did."""
    marked = stream.withWatermark(time_col, delay)
    words = explode_tokens(marked, tokenizer, line_col, keep=[time_col], token_col="word")
    keyed = words.select(
        F.window(time_col, window).start.alias("window_start"),
        F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket"),
        "word",
        time_col,
    )
    return keyed.groupBy("window_start", "bucket").applyInPandasWithState(
        _closer(_interval_ms(window), _interval_ms(idle)),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


def merge_closings(counts: DataFrame) -> DataFrame:
    """One row per window and word of the emitted ``counts``, however often its window closed.

    ``closed_by`` is "watermark" where any of the closings was.
    """
    merged = counts.groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"), F.max("closed_by").alias("closed_by"))
    return merged.select("window_start", "window_end", "word", "n", "closed_by")


def run_until_drained(query: StreamingQuery, timeout_seconds: float | None = None, poll_seconds: float = 0.5) -> StreamingQuery:
    """Stop a live query once it has read its input and holds no more state."""
    deadline = math.inf if timeout_seconds is None else time.time() + timeout_seconds
    seen_input = False
    while time.time() < deadline:
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        for progress in query.recentProgress:
            seen_input = seen_input or int(progress.get("numInputRows", 0) or 0) > 0
        last = query.lastProgress
        if seen_input and last is not None:
            ops = last.get("stateOperators") or []
            if ops and all(int(op.get("numRowsTotal", 0)) == 0 for op in ops) and int(last.get("numInputRows", 0)) == 0:
                settle = time.time() + 5.0
                while query.status.get("isTriggerActive") and time.time() < settle:
                    time.sleep(0.05)
                query.stop()
                return query
        time.sleep(poll_seconds)
    query.stop()
    raise TimeoutError("live stream did not drain in time")
