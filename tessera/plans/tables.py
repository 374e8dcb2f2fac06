"""Access to the input tables: each is a Parquet dataset named after the table in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import spread


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, pruned to ``columns`` when given."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_spread(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """``read_table`` for per-row work: a scan with fewer splits than cores is spread first."""
    return spread(read_table(spark, tables_dir, name, columns))
