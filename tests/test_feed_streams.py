"""Stream queries over a table held in one file or in several, and copies that arrive very late."""

import datetime

import pytest

from tessera.plans import feed_stream
from tessera.streaming import arrival, dedup
from tessera.streaming.runner import run_available
from tests.oracle import rows

QUERIES = ["read_message_stream", "sliding_window_word_count", "stream_dedup_messages", "stream_word_count", "late_message_audit"]
T0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("name", QUERIES)
def test_a_table_of_several_files_gives_the_same_result(spark, small, tmp_path, name):
    query = getattr(feed_stream, name)
    spark.read.parquet(f"{small}/feed_messages.parquet").repartitionByRange(3, "ingest_ts").write.parquet(f"{tmp_path}/feed_messages.parquet")
    assert rows(query(spark, str(tmp_path)).collect()) == rows(query(spark, small).collect())


def test_an_empty_table_gives_no_rows(spark, small, tmp_path):
    spark.read.parquet(f"{small}/feed_messages.parquet").limit(0).write.parquet(f"{tmp_path}/feed_messages.parquet")
    assert feed_stream.stream_word_count(spark, str(tmp_path)).collect() == []
    assert feed_stream.stream_dedup_messages(spark, str(tmp_path)).collect() == []


def _stream(spark, folder, schema, batches, start):
    """Made-up deliveries, each list a micro-batch of its own."""
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{folder}/b{start + i}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_a_copy_thirty_hours_late_is_recognised_after_a_restart(spark, tmp_path):
    schema, hours = "id string, ts timestamp, arrival timestamp", lambda n: T0 + datetime.timedelta(hours=n)
    out, ckpt, folder = (str(tmp_path / p) for p in ("out", "ckpt", "in"))
    first = [[("a", T0, hours(0)), (None, T0, hours(0))], [("b", hours(1), hours(1)), ("b", hours(1), hours(2))]]
    for batches, start in ((first, 0), ([[("a", T0, hours(30)), (None, T0, hours(31)), ("c", hours(30), hours(31))]], 2)):
        run_available(dedup.start_first_deliveries(_stream(spark, folder, schema, batches, start), ["id"], "arrival", out, ckpt), 120)
    got = {(r.id, r.arrival) for r in dedup.read_first_deliveries(spark, out).selectExpr("id", "unix_seconds(arrival) AS arrival").collect()}
    second = lambda n: int(hours(n).timestamp())
    assert got == {("a", second(0)), (None, second(0)), ("b", second(1)), ("c", second(31))}
    assert {(r.id, r.deliveries) for r in dedup.read_deliveries(spark, out, ["id"]).collect()} == {("a", 2), (None, 2), ("b", 2), ("c", 1)}


def test_rows_that_arrive_together_in_two_batches_do_not_make_each_other_late(spark, tmp_path):
    at = lambda s: T0 + datetime.timedelta(seconds=s)
    out, state, ckpt, folder = (str(tmp_path / p) for p in ("out", "state", "ckpt", "in"))
    batches = [[(at(0), at(1), "x"), (at(25), at(30), "y")], [(at(14), at(30), "z"), (at(3), at(40), "late")]]
    stream = _stream(spark, folder, "ts timestamp, arrival timestamp, line string", batches, 0)
    run_available(arrival.start_arrival_word_count(stream, out, state, ckpt), 120)
    assert arrival.late_rows(spark, state) == 1
