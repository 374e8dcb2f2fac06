"""Queries over ``registry_rows`` (id, nome, cpf): a snapshot of a customer table.

No column has a constraint: ids repeat and are NULL at times, names and taxpayer numbers may be
NULL, empty or malformed. Rows compare with NULL equal to NULL and strings taken exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.tables import read_spread

TABLE = "registry_rows"

MISSING = "missing"
WELL_FORMED = "well_formed"
MALFORMED = "malformed"


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_spread(spark, tables_dir, TABLE, ["id", "nome", "cpf"])


def cpf_status(cpf):
    """missing (NULL), well_formed (exactly eleven ASCII digits) or malformed."""
    return (
        F.when(cpf.isNull(), F.lit(MISSING))
        .when(cpf.rlike("^[0-9]{11}\\z"), F.lit(WELL_FORMED))
        .otherwise(F.lit(MALFORMED))
    )


def registry_cpf_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, nome, cpf, cpf_status) for every row, repeats kept."""
    return registry(spark, tables_dir).select("id", "nome", "cpf", cpf_status(F.col("cpf")).alias("cpf_status"))


def registry_duplicate_cpfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cpf, rows, names, null_names) for taxpayer numbers held by two or more rows."""
    rows = registry(spark, tables_dir).where(F.col("cpf").isNotNull())
    return (
        rows.groupBy("cpf")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("nome").alias("names"),
            F.count_if(F.col("nome").isNull()).alias("null_names"),
        )
        .where(F.col("rows") >= 2)
    )


def registry_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, nome, cpf, copies): distinct rows with their multiplicity; NULL equals NULL."""
    return registry(spark, tables_dir).groupBy("id", "nome", "cpf").agg(F.count(F.lit(1)).alias("copies"))
