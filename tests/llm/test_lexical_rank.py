"""Ranks of documents for queries, against scoring every pair one by one."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import lexical_rank

SCHEMA = "doc_id long, text string, item string, length int"
# Made-up documents with ties, repeated rows, odd characters and texts without a term.
DOCS = [
    (1, "The cat sat."), (2, "the CAT sat!"), (3, "a dog"), (3, "a dog"), (4, None), (5, ""), (6, "..."), (None, "the cat sat"),
    (7, "cat " * 40_000 + "dog"), (8, "Ünï cat x9"), (9, "the the the dog"), *[(100 + i, "cat and dog") for i in range(30)],
]
ITEMS = [(1, "cat cat dog"), (2, "ünï Ünï the"), (3, None), (4, "unheard"), (5, "dog"), (5, "dog"), (None, "sat")]


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    held = [(i, Counter(terms(text)), len(terms(text))) for i, text in docs if terms(text)]
    count, total = len(held), sum(n for _, _, n in held)
    found = []
    for item, text in set(items):
        scores = []
        for i, tf, n in held:
            norm = 100 - 25 + (25 * n * count) // total
            score = 0
            for term in terms(text):
                rarity = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in c for _, c, _ in held) + 1)))
                score += rarity * ((1_000_000_000 * tf[term]) // (1000 * tf[term] + 12 * norm))
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("tile", [(512, 4096, 256), (3, 2, 2)])
def test_ranks_equal_scoring_every_pair(spark, monkeypatch, tile):
    monkeypatch.setattr(lexical_rank, "TILE_DOCUMENTS", tile[0])
    monkeypatch.setattr(lexical_rank, "TILE_TERMS", tile[1])
    monkeypatch.setattr(lexical_rank, "QUERIES", tile[2])
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in DOCS], SCHEMA).repartition(3)
    got = lexical_rank.rank_documents(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), k=20).collect()
    assert sorted(map(tuple, got), key=repr) == expected(DOCS, ITEMS, 20)


def test_weights_too_large_for_one_product_are_split():
    most = (2**53 - 1) // lexical_rank._MOST_IMPACT
    item, term, weight = np.array([0, 0, 1]), np.array([0, 1, 0]), np.array([2 * most + 5, 7, 3])
    tiles = lexical_rank.query_tiles(item, term, weight, 2)
    assert all(rows.sum(axis=1).max(initial=0) <= most for _, rows in tiles)
    total = np.zeros((2, 2))
    for columns, rows in tiles:
        np.add.at(total.T, columns, rows.T)
    assert total.tolist() == [[2 * most + 5, 7], [3, 0]]


def test_no_documents_or_no_queries(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_rank.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_rank.rank_documents(docs, items.limit(0)).collect() == []
