"""Exact text search: the k best documents of a corpus for each query, ranked by BM25.

Documents are indexed in shards. A shard scores many queries at once in single precision: frequent
terms as a product of two matrices, the others by their postings. Only documents that can still be
among a query's k best are then scored exactly. Shards use statistics of the whole corpus, so merging
their best documents gives the same ranks as one index would.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tessera.llm.batches import map_texts, white_space_words
from tessera.llm.lexical_rank import best_rows
from tessera.session import scratch_path

#: Saturation of repeated terms and weight of a document's length in BM25.
K1, B = 1.2, 0.75
#: A term in more than this share of a shard's documents is kept as a row of a matrix.
OFTEN = 1 / 16
#: Cells of a table by query and document, and postings that are scored exactly at once.
CELLS = 1 << 22
#: Queries that are scored at once at most.
QUERIES = 128
#: Characters of query text that are searched for in one pass over the index.
QUERY_CHARS = 32 << 20
#: Shards of one file of the index: a writer holds a file's rows in memory.
FILE_SHARDS = 2
_MARKS = ".,;:!?\"'()[]{}<>|*#$%&/\\-_=+~`"


def terms_of(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """(text, term, distinct terms) of every word: lower-cased, without marks around it."""
    offsets, codes, words = white_space_words(texts)
    terms = pc.utf8_trim(pc.utf8_lower(words), characters=_MARKS).dictionary_encode()
    code = terms.indices.to_numpy()[codes]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    kept = pc.not_equal(terms.dictionary, "").to_numpy(zero_copy_only=False)[code]
    return text[kept], code[kept], terms.dictionary


def runs(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the runs ``starts[c]:starts[c + 1]`` of the chosen, and which of the chosen each is of."""
    lengths = starts[chosen + 1] - starts[chosen]
    which = np.repeat(np.arange(len(chosen)), lengths)
    return np.arange(len(which)) + (starts[chosen] - np.cumsum(lengths) + lengths)[which], which


def build_index(df: DataFrame, mean_words: float, id_col: str, text_col: str) -> DataFrame:
    """One row for each shard: its ids, terms, number of documents of each term, and postings."""
    schema = StructType([StructField("ids", ArrayType(df.schema[id_col].dataType)), *StructType.fromDDL("terms binary, found binary, docs binary, impacts binary").fields])

    def work(rows: pa.RecordBatch, texts: pa.StringArray) -> pa.RecordBatch:
        doc, term, terms = terms_of(texts)
        # In every shard, a document's terms are added up in the same order, so equal texts get equal scores.
        order = pc.sort_indices(terms)
        term, terms = np.argsort(order)[term], terms.take(order)
        pair, times = np.unique(term * np.int64(len(texts)) + doc, return_counts=True)
        term, doc = np.divmod(pair, max(1, len(texts)))
        length = np.bincount(doc, times, len(texts))
        impact = times * (K1 + 1) / (times + K1 * (1 - B + B * length[doc] / mean_words))
        found = np.bincount(term, minlength=len(terms)).astype("<i4")
        data = [b"\n".join(terms.cast(pa.binary()).to_pylist()), found, doc.astype("<i4"), impact.astype("<f8")]
        ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), rows.column(0))
        return pa.RecordBatch.from_arrays([ids, *(pa.array([bytes(x)], pa.binary()) for x in data)], schema.names)

    return map_texts(df.select(F.col(id_col), F.col(text_col).alias("_text")), "_text", work, schema, slice_bytes=12 << 20)


@dataclass
class Shard:
    """Postings of one shard, by term and by document."""

    terms: pa.StringArray
    docs: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray  # of each term, its first posting
    often: np.ndarray  # the frequent terms
    matrix: np.ndarray  # impacts of these by document
    by_doc: np.ndarray  # term of every posting in order of documents
    doc_impacts: np.ndarray
    doc_starts: np.ndarray

    @classmethod
    def load(cls, size: int, terms: bytes, found: bytes, docs: bytes, impacts: bytes) -> Shard:
        docs, impacts, found = np.frombuffer(docs, "<i4"), np.frombuffer(impacts, "<f8"), np.frombuffer(found, "<i4")
        starts = np.append(0, np.cumsum(found, dtype=np.int64))
        often = np.flatnonzero(found > size * OFTEN)
        matrix = np.zeros((len(often), size), np.float32)
        posting, row = runs(starts, often)
        matrix[row, docs[posting]] = impacts[posting]
        order = np.argsort(docs, kind="stable")
        by_doc = np.repeat(np.arange(len(found), dtype=np.int32), found)[order]
        doc_starts = np.append(0, np.cumsum(np.bincount(docs, minlength=size)))
        return cls(pa.array(terms.decode().split("\n")), docs, impacts, starts, often, matrix, by_doc, impacts[order], doc_starts)

    def best(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, document, score) of at least the ``k`` best documents of each query that score ``least`` or more.

        Queries are numbered as ``least``; each of their terms has a weight.
        """
        count, size = len(least), len(self.doc_starts) - 1
        asked, column = np.unique(term, return_inverse=True)
        columns = np.full(len(self.terms), len(asked))  # the last one is for terms of no query
        columns[asked] = np.arange(len(asked))
        weights = np.zeros((count, len(asked) + 1))
        weights[query, column] = weight
        scores = weights[:, columns[self.often]].astype(np.float32) @ self.matrix
        rare = np.isin(term, self.often, invert=True)
        posting, of = runs(self.starts, term[rare])
        scores += np.bincount(self.docs[posting] + (query[rare] * size)[of], weight[rare][of] * self.impacts[posting], count * size).reshape(count, size)

        bound = np.maximum(least, np.partition(scores, -k)[:, -k]) if size >= k else least
        rounding = (len(self.often) + 4) * 2.0**-22
        query, doc = np.nonzero((scores > 0) & (scores >= (bound * (1 - rounding))[:, None]))
        score = np.zeros(len(doc))
        ends = np.cumsum(self.doc_starts[doc + 1] - self.doc_starts[doc])
        for some in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(ends // CELLS)) + 1):
            posting, of = runs(self.doc_starts, doc[some])
            score[some] = np.bincount(of, weights[query[some][of], columns[self.by_doc[posting]]] * self.doc_impacts[posting], len(some))
        kept = score >= least[query]
        return query[kept], doc[kept], score[kept]


def search(df: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` best rows of ``df`` for every row of ``queries``.

    Every distinct word of a query counts once; a query that is itself in ``df`` finds itself too.
    Ties go to the smaller id. NULL and empty texts find nothing and are never found, nor are rows
    without a common word. Repeated rows are documents, or queries, of their own (repeated queries
    share their id, so each of their ranks occurs once). Queries are taken in blocks of bounded
    size, each searched for in one pass over the index, and every block's result is written before
    the next.
    """
    spark, folder = df.sparkSession, scratch_path(df.sparkSession, "search")
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    count, total = df.agg(F.count("*"), F.sum(words)).first()
    build_index(df, max(1.0, (total or 0) / max(1, count)), id_col, text_col).write.option("maxRecordsPerFile", FILE_SHARDS).parquet(f"{folder}/index")
    index = _one_by_one(spark).read.parquet(f"{folder}/index")

    asked = queries.select(F.col(id_col).alias("query_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    kind = df.schema[id_col].dataType
    schema = StructType([StructField("query_id", asked.schema["query_id"].dataType), StructField(id_col, kind), *StructType.fromDDL("score double").fields])
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).distinct().toArrow()
        _search_block(index, some, count, k, schema).write.parquet(f"{folder}/found/block={block}")
    found = spark.read.schema(schema).parquet(*[f"{folder}/found/block={block}" for block in range(blocks)])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.col(id_col).asc_nulls_last()))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def _one_by_one(spark: SparkSession) -> SparkSession:
    """A session of the same cluster that reads large rows one after the other, not thousands at once."""
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    return session


def _search_block(index: DataFrame, queries: pa.Table, count: int, k: int, schema: StructType) -> DataFrame:
    """The best documents of every shard for one block of queries."""
    ids = queries["query_id"].combine_chunks()
    text, term, terms = terms_of(queries["text"].combine_chunks().cast(pa.string()))
    pairs = np.unique(text * np.int64(max(1, len(terms))) + term)
    text, term = np.divmod(pairs, max(1, len(terms)))
    context = index.sparkSession.sparkContext
    wanted = context.broadcast(terms)

    def count_terms(batches):
        for batch in batches:
            for names, found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                place = pc.index_in(wanted.value, pa.array(names.decode().split("\n")))
                known = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
                found = np.frombuffer(found, "<i4")[place.drop_null().to_numpy()] if len(known) else np.zeros(0)
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(found.astype(np.int64))], ["term", "n"])

    counts = index.select("terms", "found").mapInArrow(count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(len(terms))
    holding[counts["term"].to_numpy()] = counts["n"].to_numpy()
    shared = context.broadcast((ids, np.searchsorted(text, np.arange(len(ids) + 1)), text, term, np.log1p((count - holding + 0.5) / (holding + 0.5))))

    def search_shards(batches):
        """What earlier shards of the task found bounds the search in later ones."""
        ids, starts, text, term, weights = shared.value
        best, least = None, np.zeros(len(ids))
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.column(0)[row].values
                shard = Shard.load(len(own), *(column[row].as_py() for column in batch.columns[1:]))
                place = pc.index_in(wanted.value, shard.terms).fill_null(-1).to_numpy()
                results, step = [], max(1, min(QUERIES, CELLS // len(own)))
                for first in range(0, len(ids), step):
                    bounds = least[first : first + step]
                    asked = slice(starts[first], starts[first + len(bounds)])
                    known = place[term[asked]] >= 0
                    chosen, query = term[asked][known], text[asked][known] - first
                    query, doc, score = shard.best(query, place[chosen], weights[chosen], k, bounds)
                    results.append((query + first, doc, score))
                query, doc, score = map(np.concatenate, zip(*results, strict=True))
                if not len(doc):
                    continue
                found = pa.table({"item": query, "id": own.take(pa.array(doc)), "score": score})
                best, rank = best_rows(found if best is None else pa.concat_tables([best, found]), k)
                last = rank == k - 1
                least[best["item"].to_numpy()[last]] = best["score"].to_numpy()[last]
        if best is not None:
            yield from best.set_column(0, "query_id", ids.take(best["item"].combine_chunks())).rename_columns(schema.names).to_batches()

    # Each task returns up to k rows for every query: as many tasks as cores, however many shards there are.
    return index.coalesce(context.defaultParallelism).mapInArrow(search_shards, schema)
