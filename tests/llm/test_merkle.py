"""Digests and proofs of small trees, against building them in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.merkle import folded, hex_text, merkle_proofs, siblings_text

SCHEMA = "doc_id long, lang string, text string, node string, size int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """(root, siblings of each node from the bottom up) of a list of digests."""
    above = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in members[i]:
                    above[member] += [nodes[j] for j in run if j != i]
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], above


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [d for _, _, d in sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in groups[lang])] for lang in order}
    trees = {lang: tree(leaves[lang]) for lang in order}
    root, tops = tree([trees[lang][0] for lang in order])
    return sorted((d, trees[lang][0], root, digest(*own, *top)) for lang, top in zip(order, tops, strict=True) for d, own in zip(leaves[lang], trees[lang][1], strict=True))


MADE_UP = {
    "several languages": [(i, ("de", "en", "en", "én", None)[i % 5], f"text {i}") for i in range(300)] + [(7, "xx", None), (None, "en", ""), (None, "en", "")],
    "one language": [(i, "en", "x") for i in range(9)],
    "one row": [(1, None, None)],
    "a language for each row": [(i, f"l{i}", "y" * i) for i in range(70)],
    "a run": [(i, "en", "x") for i in range(8)],
}


@pytest.mark.parametrize("rows", MADE_UP.values(), ids=MADE_UP)
def test_digests_and_proofs_equal_a_plain_tree(spark, rows):
    table = spark.createDataFrame([(*row, "clash", 5) for row in rows], SCHEMA).repartition(3)
    found = merkle_proofs(table, ["doc_id", "lang", "text"], "lang", "doc_id", keep=["doc_id"])
    got = found.select(*[hex_text(F.col(c)) for c in ("leaf", "subroot", "root")], F.sha2(siblings_text(F.col("proof")), 256)).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert found.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_no_rows(spark):
    assert merkle_proofs(spark.createDataFrame([], SCHEMA), ["doc_id", "text"], "lang", "doc_id", keep=["doc_id"]).collect() == []
