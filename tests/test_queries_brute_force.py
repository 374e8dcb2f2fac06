"""Queries without a SQL statement, checked against plain Python over the odd tables."""

import collections
import os
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

from tessera.functions.tokenize import WHITESPACE
from tessera.plans import corpus, feed

LETTERS = regex.compile(r"\p{L}+")


def column(folder, table, name):
    return pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=[name]).column(name).to_pylist()


def space_counts(lines):
    return collections.Counter(p.strip(WHITESPACE) for line in lines for p in line.split(" "))


def test_word_count_tuple_lines(spark, odd):
    expected = {(w, n, repr((w, n))) for w, n in space_counts(column(odd, "corpus_lines", "line")).items()}
    assert {tuple(r) for r in corpus.word_count(spark, odd).collect()} == expected


def test_case_folded_word_count(spark, odd):
    expected = collections.Counter()
    for line in column(odd, "corpus_lines", "line"):
        for token in LETTERS.findall(unicodedata.normalize("NFC", line)):
            expected[unicodedata.normalize("NFC", token.lower())] += 1
    assert dict((r.word, r.n) for r in corpus.case_folded_word_count(spark, odd).collect()) == dict(expected)


def test_approx_distinct_words(spark, odd):
    counts = space_counts(column(odd, "corpus_lines", "line"))
    row = corpus.approx_distinct_words(spark, odd).first()
    assert row.tokens == sum(counts.values())
    exact = len(counts)
    assert abs(row.distinct_words - exact) <= 0.02 * exact or (exact < 1000 and row.distinct_words == exact)


def test_approx_top_words(spark, odd):
    counts = collections.Counter(t for line in column(odd, "corpus_lines", "line") for t in LETTERS.findall(line))
    total = sum(counts.values())
    got = {r.word: (r.n_est, r.tokens) for r in corpus.approx_top_words(spark, odd).collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(got)
    for word, (n_est, tokens) in got.items():
        assert tokens == total and counts[word] >= 0.0005 * total and abs(n_est - counts[word]) <= 0.0005 * total


def rank_ok(values, got, q, tolerance):
    ordered = sorted(values)
    lo = ordered.index(got)
    hi = len(ordered) - ordered[::-1].index(got)
    return lo - tolerance * len(values) <= q * len(values) <= hi + tolerance * len(values)


def test_line_length_quantiles(spark, odd):
    lengths = [len(line.removesuffix("\r")) for line in column(odd, "corpus_lines", "line")]
    row = corpus.line_length_quantiles(spark, odd).first()
    assert (row.lines, row.max_len) == (len(lengths), max(lengths))
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert got in lengths and rank_ok(lengths, got, q, 0.005)


def test_ingest_lag_quantiles(spark, odd):
    table = pq.read_table(os.path.join(odd, "feed_messages.parquet"), columns=["subscription", "publish_ts", "ingest_ts"])
    lags = collections.defaultdict(list)
    for sub, pub, ing in zip(*(table.column(c).to_pylist() for c in ("subscription", "publish_ts", "ingest_ts"))):
        lags[sub].append((ing - pub).total_seconds() * 1000.0)
    rows = {r.subscription: r for r in feed.ingest_lag_quantiles(spark, odd).collect()}
    assert set(rows) == set(lags)
    for sub, values in lags.items():
        r = rows[sub]
        assert r.deliveries == len(values)
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            match = min(values, key=lambda v: abs(v - got))
            assert abs(match - got) < 1e-6 and rank_ok(values, match, q, 0.01)


def test_write_text_lines_round_trip(spark, odd):
    expected = collections.Counter(line.removesuffix("\r") for line in column(odd, "corpus_lines", "line"))
    assert collections.Counter(r.line for r in corpus.write_text_lines(spark, odd).collect()) == expected


def test_tokens_never_add_characters_on_real_lines(spark, small, odd):
    for folder in (small, odd):
        lines = {r["line_id"]: set(r["line"]) for r in
                 pq.read_table(os.path.join(folder, "corpus_lines.parquet"), columns=["line_id", "line"]).to_pylist()}
        for query in (corpus.tokenize_space, corpus.tokenize_apostrophe, corpus.tokenize_contraction, corpus.tokenize_letters):
            by_line = collections.defaultdict(list)
            for r in query(spark, folder).collect():
                by_line[r.line_id].append((r.pos, r.token))
            for line_id, toks in by_line.items():
                assert [p for p, _ in sorted(toks)] == list(range(1, len(toks) + 1))
                assert set("".join(t for _, t in sorted(toks))) <= lines[line_id]


def test_words_per_file_are_shared_by_more_tasks_as_the_table_grows(spark, tmp_path):
    rows = [(path, no, f"w{chr(97 + no % 26)} every {chr(97 + no // 26 % 26)}{chr(97 + no % 26)}{path}")
            for path in "abcdefgh" for no in range(0, 60_000, 60)]
    folder = tmp_path / "corpus_lines.parquet"
    folder.mkdir()
    for part in range(8):
        some = rows[part::8]
        table = pa.table({"line_id": range(part, len(rows), 8), "path": [r[0] for r in some],
                          "line_no": [r[1] for r in some], "line": [r[2] for r in some]})
        pq.write_table(table, folder / f"{part}.parquet")
    expected = collections.Counter((path, word) for path, _, line in rows for word in line.split(" "))
    counts = corpus.word_count_per_file(spark, str(tmp_path))
    found = counts.withColumn("task", F.spark_partition_id()).collect()
    assert {(r.path, r.word): r.n for r in found} == expected and len(found) == len(expected)
    held = collections.Counter(r.task for r in found)
    assert max(held.values()) < len(found) / 4
