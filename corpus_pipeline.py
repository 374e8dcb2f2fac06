"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept. Its result is written to the checkpoint
folder and read again, so a lost executor never sets a later stage back to the start. The model
of a stage is learned from the documents it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import queries
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.language_id import UNDETERMINED, identify_languages
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import score_quality
from tessera.llm.simhash import near_duplicates
from tessera.plans.tables import read_table
from tessera.session import scratch_path

#: Share of a document's words that must be in one language.
LEAST_LANGUAGE_SHARE = 0.5


def in_one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those without a main language."""
    found = identify_languages(_whole_rows(docs), queries.language_model(docs), id_col="row")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select("row.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules score below one half."""
    model = queries.quality_model(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    return score_quality(_whole_rows(docs), model, id_col="row").where("predicted = 1").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts, the one with the largest id."""
    named = _named_rows(docs)
    return _only(named, exact_duplicates(named, id_col="row").where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id."""
    named = _named_rows(docs)
    return _only(named, near_duplicates(named, shingle=3, id_col="row").where("row = component_id"))


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The texts, each with its whole row, so that an operator hands all columns on."""
    return docs.select(F.struct("*").alias("row"), "text")


def _named_rows(docs: DataFrame) -> DataFrame:
    """Every whole row and its text, named by id and digest: ids alone may repeat or be missing."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.select(F.struct("doc_id", digest.alias("digest")).alias("row"), "text", F.struct("*").alias("whole"))


def _only(named: DataFrame, kept: DataFrame) -> DataFrame:
    """One row for every name in ``kept``."""
    return named.select("row", "whole").join(kept.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("whole.*")


def into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", in_one_language),
    ("quality", of_good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
