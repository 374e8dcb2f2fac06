"""The operators of this subpackage applied to whole tables, each ``(spark, tables_dir) -> DataFrame``.

Tokenizer files are read from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import datetime
import hashlib
import os
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts
from tessera.llm.byte_bpe import ByteVocabulary
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.host_reputation import LONG_SUFFIXES, judge_pages, url_path
from tessera.llm.language_id import LanguageModel, fit_language_model, identify_languages
from tessera.llm.lexical_rank import rank_documents
from tessera.llm.license_scan import LICENSE_NOTICES, LICENSE_PHRASES, find_templates
from tessera.llm.merkle import folded, hex_text, leaf_digest, merkle_proofs, siblings_text
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import RuleModel, fit_quality_rules, score_quality
from tessera.llm.simhash import near_duplicates
from tessera.llm.token_count import count_tokens
from tessera.llm.top_k_search import search
from tessera.llm.warc import read_archives, with_revisits, write_archives
from tessera.plans.tables import read_table
from tessera.session import scratch_path

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048

#: Labelled documents that the quality rules are learned from, chosen by a hash of their id.
QUALITY_SAMPLE = 20_000
#: Addresses whose verdict is fixed: a host with its subdomains, and the start of a path.
URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]


def fold(doc_id: Column, folds: int) -> Column:
    """The part of a cross-validation split that a document belongs to; NULL without an id."""
    return F.crc32(doc_id.cast("string")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model(documents: DataFrame) -> LanguageModel:
    """Learn languages from the ``lang`` column of four fifths of the documents."""
    return fit_language_model(documents.where(fold(F.col("doc_id"), 5) != 0), order=F.xxhash64("doc_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, runs) of every document; ``held_out`` ones taught the model nothing."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    found = identify_languages(documents.select("doc_id", "text"), language_model(documents))
    return found.select("doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "runs")


def quality_model(documents: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn quality from a sample of the labels of two thirds of the documents."""
    known = labels.where((fold(F.col("doc_id"), 3) != 1) & F.col("quality").isNotNull()).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(QUALITY_SAMPLE)
    return fit_quality_rules(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; ``held_out`` ones taught the model nothing."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = score_quality(documents, quality_model(documents, read_table(spark, tables_dir, "labels", ["doc_id", "quality"])))
    return found.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, host, path, rule, verdict, good_share, outcomes) of every page's address.

    The outcomes that make a host's reputation are the quality labels of the documents taken from
    its pages; the last part of a page's path, with or without a slash after it, starts with the id
    of its document.
    """
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("good"))
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d+)[^/]*/?$", 1).try_cast("long")
    return judge_pages(pages.withColumn("doc_id", document).join(labels, "doc_id", "left"), URL_RULES, long_suffixes=LONG_SUFFIXES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, intact) of every page, read back from WARC files."""
    folder = scratch_path(spark, "archives")
    pages = with_revisits(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
    write_archives(pages, folder, datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    page = lambda record: F.regexp_extract(record, r"<urn:page:(\d+)>", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"), "intact"
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every document encoded to bytes-level tokens and decoded.

    The digests are of the decimal ids joined by commas and of the decoded bytes.
    """
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    vocabulary: list[ByteVocabulary] = []

    def work(rows: pa.RecordBatch, texts: pa.StringArray) -> pa.RecordBatch:
        if not vocabulary:
            vocabulary.append(ByteVocabulary(path))
        ids = vocabulary[0].encode(texts)
        decimal = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string())), ",")
        digests = [pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in data], pa.string()) for data in (decimal, vocabulary[0].decode(ids))]
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pc.list_value_length(ids).cast(pa.int64()), *digests], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        )

    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return map_texts(documents, "text", work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return pack_documents(documents, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every document: which exact copies stay."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(query_id, rank, doc_id, score): the ten best matches among all documents for every hundredth one's whole text."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return search(documents, documents.where("doc_id % 100 = 0"), k=10)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document: near-duplicates share a component."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), shingle=3)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document, against a limit of 2048 tokens."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return count_tokens(documents, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document.

    ``base`` columns tell of the verbatim places of license phrases; ``labels`` and ``score`` (the
    best share of a template's words) also cover longer notices with a few words changed.
    """
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = find_templates(documents, [*LICENSE_PHRASES, *LICENSE_NOTICES])
    found = found.withColumn("base", F.filter("spans", lambda span: (span["template"] < len(LICENSE_PHRASES)) & (span["share"] == 1)))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.col(f"{spans}.label"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"), names("base").alias("base_labels"), names("spans").alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item_id, rank, doc_id, score): the 20 documents that match each benchmark item's words best."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return rank_documents(documents, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]), k=20)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every document in a manifest by language.

    To show what a manifest reveals, a third of the documents, chosen by a hash of their id, are
    checked with their text in lower case: those whose text changes by it are not verified.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = read_table(spark, tables_dir, "documents", columns)
    changed = F.when(fold(F.col("doc_id"), 3) == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    checked = leaf_digest([*map(F.col, columns[:-1]), changed]).alias("checked")
    found = merkle_proofs(documents, columns, "lang", "doc_id", keep=["doc_id", checked])
    found = found.withColumn("folded", folded(F.col("row.checked"), F.col("proof")))
    return found.select(
        "row.doc_id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")], F.sha2(siblings_text(F.col("proof")), 256).alias("proof_sha256"),
        hex_text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
