"""Ranked lexical search by dense matrix products.

The terms of all queries make a compact vocabulary. Documents become rows of term impacts over it,
and a block of documents is scored against all queries by one matrix product for each tile of the
vocabulary. All numbers are whole and every product's sums stay below 2^53, so float64 is exact and
equal documents tie exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tessera.llm.batches import encoded, map_texts
from tessera.session import scratch_path

#: Documents that are scored together, and terms of one tile of the vocabulary.
TILE_DOCUMENTS, TILE_TERMS = 512, 4096
#: Characters and number of queries that are answered in one pass over the documents.
QUERY_CHARS, QUERIES = 128 << 10, 256

#: No term's impact on a document exceeds this.
_MOST_IMPACT = 1_000_000
_EXACT = 2**53
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """(text, term, distinct terms) of every term: longest runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    folded = data[int(ends[0]) : int(ends[-1])].to_pybytes().translate(_FOLD) if data else b""
    own = pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(folded))
    offsets, codes, terms = encoded(pc.ascii_split_whitespace(own))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    kept = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[codes]
    return text[kept], codes[kept], terms


def term_postings(df: DataFrame, vocabulary: pa.StringArray, id_col: str, text_col: str) -> DataFrame:
    """(id, length, terms, times) of every text with a term: how often it holds each term of the ``vocabulary``."""
    kind = df.schema[id_col].dataType
    schema = StructType([
        StructField("id", kind), StructField("length", LongType()),
        StructField("terms", ArrayType(IntegerType())), StructField("times", ArrayType(IntegerType())),
    ])
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def work(rows: pa.RecordBatch, texts: pa.StringArray) -> pa.RecordBatch:
        text, code, terms = terms_of(texts)
        length = np.bincount(text, minlength=len(texts))
        place = pc.index_in(terms, shared.value).fill_null(-1).to_numpy()[code]
        known, size = place >= 0, max(1, len(shared.value))
        pair, times = np.unique(text[known] * size + place[known], return_counts=True)
        ends = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) * size).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pair % size, times)]
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(length), *lists], schema.names).filter(pa.array(length > 0))

    return map_texts(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")), "_text", work, schema)


def query_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray, items: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The queries as dense tiles: (terms of the tile's columns, weights by query and column).

    A tile's weights add up to at most ``2^53 / _MOST_IMPACT`` for each query, so no partial sum of
    a product with impacts reaches 2^53. A weight beyond that is split over several columns.
    """
    most = (_EXACT - 1) // _MOST_IMPACT
    rows = np.zeros((items, TILE_TERMS))
    tiles, columns, sums = [], [], np.zeros(items, np.int64)
    order = np.argsort(term, kind="stable")
    for run in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
        left = weight[run].astype(np.int64)
        while len(run) and left.any():
            part = np.minimum(left, most)
            if len(columns) == TILE_TERMS or (sums[item[run]] + part > most).any():
                tiles.append((np.array(columns), rows[:, : len(columns)].copy()))
                rows[:], columns, sums = 0, [], np.zeros(items, np.int64)
            rows[item[run], len(columns)] = part
            sums[item[run]] += part
            columns.append(int(term[run[0]]))
            left = left - part
    return [*tiles, (np.array(columns, np.int64), rows[:, : len(columns)].copy())]


def best_rows(rows: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    """The k rows of each item with the highest scores, ties by id, and the rank of each from 0."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("item", "ascending"), ("score", "descending"), ("id", "ascending")]))
    item = rows["item"].to_numpy()
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return rows.filter(pa.array(rank < k)), rank[rank < k]


def rank_documents(
    df: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """(item, rank, id, score) of the ``k`` best rows of ``df`` for every row of ``items``.

    A document scores, for each term of the query with repeats, the term's rarity times its impact,
    which grows with the term's occurrences and falls with the document's length; all whole numbers.
    Only scores above 0 count, and ties go to the smaller id (NULL last). NULL and empty texts match
    nothing. Repeated rows of ``df`` are documents of their own; texts of ``items`` with the same id
    are one query, in which equal texts count once. Queries are taken in blocks of bounded size, each
    with a pass over all documents. Other columns are not read.
    """
    spark, folder = df.sparkSession, scratch_path(df.sparkSession, "lexical-rank")
    asked = items.groupBy(F.col(item_col).alias("item")).agg(F.array_join(F.array_sort(F.collect_set(text_col)), " ").alias("text"))
    count, chars = asked.agg(F.count("*"), F.sum(F.length("text"))).first()
    blocks = 1 + max((chars or 0) // QUERY_CHARS, count // QUERIES)
    schema = StructType([StructField("item", items.schema[item_col].dataType), StructField("id", df.schema[id_col].dataType), StructField("score", LongType())])
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        _rank_block(df, some, k, id_col, text_col, schema, f"{folder}/terms/block={block}").write.parquet(f"{folder}/found/block={block}")
    found = spark.read.schema(schema).parquet(*[f"{folder}/found/block={block}" for block in range(blocks)])
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last()))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _rank_block(df: DataFrame, queries: pa.Table, k: int, id_col: str, text_col: str, schema: StructType, folder: str) -> DataFrame:
    """The best documents of every partition for one block of queries."""
    spark = df.sparkSession
    item, code, vocabulary = terms_of(pa.concat_arrays([pa.array([], pa.string()), *queries["text"].cast(pa.string()).chunks]))
    term_postings(df, vocabulary, id_col, text_col).write.parquet(folder)
    postings = spark.read.parquet(folder)
    count, total = postings.agg(F.count("*"), F.sum("length")).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding = np.zeros(len(vocabulary), np.int64)
    holding[held["term"].to_numpy()] = held["count"].to_numpy()
    rarity = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(n) + 1))) for n in holding], np.int64)

    pair, times = np.unique(item * max(1, len(vocabulary)) + code, return_counts=True)
    item, term = np.divmod(pair, max(1, len(vocabulary)))
    names = pa.concat_arrays([pa.array([], queries["item"].type), *queries["item"].chunks])
    shared = spark.sparkContext.broadcast((names, query_tiles(item, term, times * rarity[term], len(names)), len(vocabulary)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tiles, size = shared.value
        best, least = None, np.ones(len(names), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                rows = batch.slice(start, TILE_DOCUMENTS)
                terms, tf = (rows.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                doc = np.repeat(np.arange(len(rows)), rows.column(2).value_lengths().to_numpy())
                norm = 100 - 25 + 25 * rows.column(1).to_numpy() * count // total
                impacts = np.zeros((size, len(rows)))
                impacts[terms, doc] = 1_000_000_000 * tf // (1000 * tf + 12 * norm[doc])
                scores = sum((weights @ impacts[columns]).astype(np.int64) for columns, weights in tiles)
                item, doc = np.nonzero(scores >= least[:, None])
                if not len(item):
                    continue
                found = pa.table({"item": item, "id": rows.column(0).take(pa.array(doc)), "score": scores[item, doc]})
                best, rank = best_rows(found if best is None else pa.concat_tables([best, found]), k)
                last = rank == k - 1
                least[best["item"].to_numpy()[last]] = best["score"].to_numpy()[last]
        if best is not None:
            for part in best.set_column(0, "item", names.take(best["item"].combine_chunks())).to_batches():
                yield part

    return postings.mapInArrow(score, schema)
