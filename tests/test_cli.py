"""The command line runs the jobs end to end."""

import datetime
import re
import subprocess
import sys

from tessera.__main__ import main


def test_word_count_command(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "t.txt").write_text("a b a\n", encoding="utf-8")
    assert main(["word-count", "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]) == 0
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == ["('a', 2)", "('b', 1)"]


def test_stream_word_count_command(spark, tmp_path):
    t0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    far = datetime.datetime(2200, 1, 1, tzinfo=datetime.timezone.utc)
    # Made-up landed messages: two on time, one late, and a far-future marker closing the windows.
    rows = [
        (t0, t0, "x y"),
        (t0 + datetime.timedelta(seconds=15), t0 + datetime.timedelta(seconds=15), "x"),
        (t0 + datetime.timedelta(seconds=2), t0 + datetime.timedelta(seconds=16), "late"),
        (far, far, None),
    ]
    spark.createDataFrame(rows, "publish_ts timestamp, ingest_ts timestamp, data string").coalesce(1).write.parquet(
        str(tmp_path / "msgs"))
    args = ["stream-word-count", "--messages", str(tmp_path / "msgs"), "--output", str(tmp_path / "out"),
            "--state", str(tmp_path / "state"), "--checkpoint", str(tmp_path / "ckpt"), "--once", "--debug"]
    assert main(args) == 0
    lines = spark.read.text(str(tmp_path / "out")).collect()
    assert sorted((r.window_start, r.value) for r in lines) == sorted(
        [(int(t0.timestamp()), "x,1"), (int(t0.timestamp()), "y,1"), (int(t0.timestamp()) + 10, "x,1")]
    )


def test_debug_logs_every_row_once(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "t.txt").write_text("a b a\n\nç b\n", encoding="utf-8")
    command = [sys.executable, "-m", "tessera", "word-count", "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out"), "--debug"]
    log = subprocess.run(command, capture_output=True, text=True, check=True, timeout=300).stderr
    assert sorted(re.findall(r"row type=(\w+) value=(.+)", log)) == sorted(
        ("tuple", row) for row in ("('a', 2)", "('b', 2)", "('ç', 1)", "('', 1)"))
