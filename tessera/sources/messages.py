"""Message subscriptions as streams of (event time, text payload).

``read_message_stream`` accepts any Spark streaming source: a folder of files landed by a
subscriber (Parquet, JSON, ...), or a broker connector such as Kafka when its package is on the
classpath. The caller names the payload and event-time columns; a NULL payload reads as the
empty string, and nothing is trimmed, split or deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE_FORMATS = ("parquet", "json", "csv", "orc", "text")


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    payload_col: str = "data",
    time_col: str = "publish_ts",
    keep: Sequence[str] = (),
    schema: StructType | str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame (``keep``..., ts, line) over a message source.

    For file sources the schema is taken from the files once (or given), as streams need a fixed
    schema. ``ts`` is cast to a session-zone timestamp so watermarks accept it.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(fmt).options(**opts)
    if fmt in FILE_FORMATS:
        if schema is None:
            schema = spark.read.format(fmt).options(**opts).load(path).schema
        reader = reader.schema(schema)
    stream = reader.load(path) if path is not None else reader.load()
    return stream.select(
        *keep,
        F.col(time_col).cast("timestamp").alias("ts"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("line"),
    )


def table_stream(spark: SparkSession, tables_dir: str, table: str, **kwargs) -> DataFrame:
    """Stream a Parquet table of a folder as messages: ``<tables_dir>/<table>.parquet``, a file or a folder of files."""
    # A pattern, because a streaming source takes a plain path for a folder only.
    return read_message_stream(spark, f"{tables_dir.rstrip('/')}/{table}[.]parquet", "parquet", **kwargs)
