"""Search results against scores computed for every document."""

import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.types import StructType

from tessera.llm.top_k_search import _MARKS, B, K1, _search_block, build_index, search


def expected(rows, queries, k):
    words = {n: [w for w in (x.lower().strip(_MARKS) for x in (text or "").split()) if w] for n, (_, text) in enumerate(rows)}
    mean = max(1, sum(len((text or "").split()) for _, text in rows) / max(1, len(rows)))
    found, count = set(), Counter(w for own in words.values() for w in set(own))
    for query, text in queries:
        scores = []
        terms = {w for w in (x.lower().strip(_MARKS) for x in (text or "").split()) if w}
        for n, (doc, _) in enumerate(rows):
            score = 0.0
            for term in terms & set(words[n]):
                tf = words[n].count(term)
                score += math.log1p((len(rows) - count[term] + 0.5) / (count[term] + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words[n]) / mean))
            if score:
                scores.append((-round(score, 4), doc))
        found |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_finds_the_same_documents_as_scoring_all(spark):
    random.seed(3)
    vocabulary = [f"w{int(random.paretovariate(0.7))}" for _ in range(3000)]
    rows = [(i, " ".join(random.choices(vocabulary, k=random.randint(0, 60)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "W1, w1! (w2)"), (203, "w1 w1 w2"), (204, "?! --")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    queries = [r for r in rows if r[0] % 10 == 0]
    got = search(df, df.where("doc_id % 10 = 0"), k=5).collect()
    assert {(r.query_id, r["rank"], r.doc_id, round(r.score, 4)) for r in got} == expected(rows, queries, 5)


def test_search_over_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string, score int")
    assert search(df, df).collect() == []


def test_rows_between_stages_do_not_grow_with_the_shards(spark):
    df = spark.createDataFrame([(i, f"common w{i % 7}") for i in range(400)], "doc_id long, text string")
    index = build_index(df.repartition(20), 2.0, "doc_id", "text").localCheckpoint()
    queries = pa.table({"query_id": [1, 2], "text": ["common w1", "w2"]})
    found = _search_block(index, queries, 400, 5, StructType.fromDDL("query_id long, doc_id long, score double"))
    assert found.count() <= spark.sparkContext.defaultParallelism * 5 * 2


def test_equal_texts_in_different_shards_tie(spark):
    random.seed(5)
    text = " ".join(f"w{random.randint(0, 99)}" for _ in range(300))
    others = [(i, " ".join(f"w{random.randint(0, 199)}" for _ in range(50))) for i in range(100, 160)]
    df = spark.createDataFrame([(i, text) for i in range(40)] + others, "doc_id long, text string").repartition(8)
    got = search(df, df.where("doc_id = 7"), k=10).orderBy("rank").collect()
    assert [r.doc_id for r in got] == list(range(10)) and len({r.score for r in got}) == 1
