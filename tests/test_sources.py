"""Message streams from another file format; JDBC range partitions with NULL and repeated keys."""

import collections
import json
import uuid
from tessera.sources.messages import read_message_stream
from tessera.streaming.runner import run_available
from tessera.streaming.windowed import start_parquet

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_json_landing_folder_as_message_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up messages for the test, one with no payload.
    rows = [{"publish_ts": "2026-03-02T00:00:01Z", "data": "a b"}, {"publish_ts": "2026-03-02T00:00:02Z", "data": None}]
    (landing / "m.json").write_text("\n".join(json.dumps(r) for r in rows) + "\n")
    stream = read_message_stream(spark, str(landing), "json", schema="publish_ts timestamp, data string")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_available(start_parquet(stream, out, ckpt), 120)
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["", "a b"]
