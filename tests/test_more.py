"""Debug tap, streaming dedup with restart, Unicode folding laws and record text on odd tables."""

import os
import unicodedata

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tessera.plans import corpus, people
from tessera.streaming.dedup import first_deliveries
from tessera.streaming.runner import run_available
from tessera.streaming.windowed import start_parquet


def test_first_delivery_emitted_once_across_batches_and_restart(spark, tmp_path):
    schema = "subscription string, msg_id string, ts timestamp, data string"
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def land(i, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/b{i}")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
        run_available(start_parquet(first_deliveries(stream, ["subscription", "msg_id"], "ts", "1 hour"), out, ckpt), 120)

    import datetime
    t0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    # Made-up messages: m1 delivered three times, m2 twice, one copy after a restart.
    land(0, [("s", "m1", t0, "x"), ("s", "m2", t0, None)])
    land(1, [("s", "m1", t0, "x")])
    run()
    land(2, [("s", "m1", t0, "x"), ("s", "m2", t0, None), ("t", "m1", t0, "y")])
    run()
    got = sorted((r.subscription, r.msg_id) for r in spark.read.parquet(out).collect())
    assert got == [("s", "m1"), ("s", "m2"), ("t", "m1")]


def test_case_folded_counts_ignore_case_and_composition(spark, tmp_path):
    # Made-up corpus lines: the same words in upper, title and decomposed forms.
    base = [(1, "/a", 1, "São paulo são"), (2, "/a", 2, "Mar")]
    changed = [(1, "/a", 1, "SÃO Paulo são"), (2, "/a", 2, "MAR")]
    results = []
    for i, rows in enumerate([base, changed]):
        folder = tmp_path / f"t{i}"
        spark.createDataFrame(rows, "line_id long, path string, line_no long, line string").write.parquet(
            str(folder / "corpus_lines.parquet"))
        results.append(sorted(corpus.case_folded_word_count(spark, str(folder)).collect()))
    assert results[0] == results[1] == [("mar", 1), ("paulo", 1), ("são", 2)]


def test_record_text_equals_python_repr_on_odd_tables(spark, odd):
    got = {r.line_id: r.record_text for r in people.people_record_dump(spark, odd).collect()}
    table = pq.read_table(os.path.join(odd, "people_lines.parquet")).to_pylist()
    for row in table:
        if row["line_id"] in got:
            nome, idade, cidade = [f for f in row["line"].removesuffix("\r").split(",")][:3]
            expected = f"Pessoa(nome={nome!r}, idade={int(idade.strip(' \t\n\v\f\r'))}, cidade={cidade!r})"
            assert got[row["line_id"]] == expected


def test_city_keys_group_spellings(spark, odd):
    got = {r.city_key: (r.variants, r.lines) for r in people.people_city_normalized_count(spark, odd).collect()}
    from tessera.functions.tokenize import WHITESPACE
    table = pq.read_table(os.path.join(odd, "people_lines.parquet")).to_pylist()
    expected, variants = {}, {}
    for row in table:
        fields = row["line"].removesuffix("\r").split(",")
        if len(fields) < 3:
            continue
        key = unicodedata.normalize("NFC", unicodedata.normalize("NFC", fields[2].strip(WHITESPACE)).lower())
        expected[key] = expected.get(key, 0) + 1
        variants.setdefault(key, set()).add(fields[2])
    assert got == {k: (len(variants[k]), n) for k, n in expected.items()}


def test_hourly_and_window_columns_do_not_depend_on_the_session_time_zone(spark, small):
    from tessera.plans import feed

    before = sorted(feed.stream_late_rate_hourly(spark, small).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(feed.stream_late_rate_hourly(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert all(r.hour_start.minute == 0 for r in before)


def test_event_time_from_epoch_seconds(spark):
    from tessera.operators.windows import with_event_time

    df = with_event_time(spark.createDataFrame([(0.0,), (10.5,)], "s double"), "s")
    got = [r.w for r in df.select(F.unix_micros("ts").alias("w")).collect()]
    assert got == [0, 10_500_000]
