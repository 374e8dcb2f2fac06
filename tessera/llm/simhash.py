"""Near-duplicate documents by the distance of their SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.batches import map_identified
from tessera.llm.components import components
from tessera.llm.joins import join_groups
from tessera.session import checkpoint_root

HASH_SEED = 42
#: Distinct fingerprints with one half in common beyond which their other halves are cut as well.
CROWDED_HALF = 1000


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each 1 where over half of the text's shingle hashes have it; 0 without words.

    Words lie between ASCII white space, with A-Z in lower case. A text of fewer words than a
    shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(run, HASH_SEED) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # one byte for every bit: kept small for long texts
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) of every row; ``fp`` holds the 64 bits as a signed long. NULL and empty texts give 0."""

    def work(texts: pa.StringArray) -> list[pa.Array]:
        found = [fingerprint(text, shingle) for text in texts.cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return map_identified(df, id_col, text_col, work, "fp long").withColumnRenamed(id_col, "id")


def close_pairs(fps: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values of column ``fp`` that differ in at most 3 bits.

    Of two 32-bit halves, one differs in at most one bit. Every half is therefore indexed 32
    times, each time with one bit left out, and values meet where an index entry is equal. Where
    many values share a half, entries also hold one of four bytes of the other half, of which at
    least one must be equal, so that no entry gathers a large group.
    """
    halves = fps.select("fp", F.posexplode(F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF))).alias("side", "half"))
    # Entries of a crowded half: its own, and with one bit left out those of its 32 neighbours.
    crowded = halves.groupBy("side", "half").count().where(F.col("count") >= CROWDED_HALF)
    near = crowded.select("side", "half", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("i"))
    near = near.selectExpr("side", "IF(i = 32, half, half ^ shiftleft(1L, i)) AS half", "IF(i = 32, 4294967295L, shiftleft(1L, i)) AS bits")
    halves = halves.join(near.groupBy("side", "half").agg(F.bit_or("bits").alias("crowded")), ["side", "half"], "left")

    entries = halves.select("*", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("bit"))
    other = F.expr("IF(side = 0, fp & 4294967295L, shiftrightunsigned(fp, 32))")
    parts = F.when(
        F.expr("shiftright(crowded, bit) & 1 = 1"),
        F.array(*[F.shiftrightunsigned(other, 8 * i).bitwiseAND(255).bitwiseOR((4 + i) << 8) for i in range(4)]),
    ).otherwise(F.array(F.lit(0).cast("long")))
    left_out = F.expr("shiftleft(CAST(side * 32 + bit AS LONG), 32) | (half & ~shiftleft(1L, bit))").alias("entry")
    entries = entries.select("fp", left_out, F.explode(parts).alias("part"))
    entries = entries.select("fp", F.shiftleft("entry", 11).bitwiseOR(F.col("part")).alias("entry"))
    a, b = entries.withColumnRenamed("fp", "a"), entries.withColumnRenamed("fp", "b")
    return a.join(b, "entry").where("a < b AND bit_count(a ^ b) <= 3").select("a", "b").distinct()


def near_duplicates(df: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row: near-duplicates share a component.

    Rows are linked when their fingerprints differ in at most 3 bits. ``component_id`` is the
    smallest id reachable over links, the row's own included. Texts without words (NULL and empty
    ones too) all have fingerprint zero and are linked like any other. Repeated rows each give a
    row; a NULL id stays NULL. Other columns are not read.
    """
    checkpoint_root(df.sparkSession)
    rows = fingerprints(df, shingle, id_col, text_col).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("id").alias("least"), F.count("*").alias("rows")).checkpoint()
    roots = components(close_pairs(distinct.select("fp")))
    grouped = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", "rows", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    known = grouped.join(least, "root").select("fp", "rows", "component_id").checkpoint()
    text = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return join_groups(rows, known, "fp", "rows", F.xxhash64("id")).select(F.col("id").alias(id_col), text, "component_id")
