"""A keyed count table kept up to date from a stream by merging every micro-batch into it.

Each micro-batch's counts are aggregated per key and written as that batch's delta
(``<table>/delta/batch_id=<n>``) with overwrite, so replaying a batch after a failure replaces
its own delta and adds nothing twice. Every ``compact_every`` batches the deltas are folded into
a snapshot (``<table>/snapshot/upto=<n>``: the previous snapshot plus the deltas after it), so
a read takes the latest snapshot and only the deltas written since, however long the stream has
run. No streaming state is held, so the table absorbs rows however late they arrive. Beside the
count, a table can keep the least value of other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has finished writing ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _numbered_folders(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers n of the ``<prefix>=<n>`` sub-folders of ``folder`` (one listing, no recursion)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    head = f"{prefix}="
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(head) and is_written(spark, f"{folder}/{name}"):
            found.append(int(name[len(head):]))
    return sorted(found)


def _current(spark: SparkSession, table_dir: str, keys: Sequence[str], least: Sequence[str] = (), upto: int | None = None) -> DataFrame:
    """Latest snapshot plus later deltas (up to ``upto``), one row for each key."""
    root = table_dir.rstrip("/")
    snapshots = [n for n in _numbered_folders(spark, f"{root}/snapshot", "upto") if upto is None or n <= upto]
    base = snapshots[-1] if snapshots else None
    deltas = [n for n in _numbered_folders(spark, f"{root}/delta", "batch_id")
              if (base is None or n > base) and (upto is None or n <= upto)]
    parts = [f"{root}/snapshot/upto={base}"] if base is not None else []
    parts += [f"{root}/delta/batch_id={n}" for n in deltas]
    return _merged(spark.read.parquet(*parts), keys, least, F.sum("n"))


def _merged(rows: DataFrame, keys: Sequence[str], least: Sequence[str], amount: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(amount.cast("bigint").alias("n"), *[F.min(c).alias(c) for c in least])


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], upto: int, least: Sequence[str] = ()) -> None:
    """Fold the latest snapshot and the deltas up to batch ``upto`` into ``snapshot/upto=<upto>``."""
    _current(spark, table_dir, keys, least, upto).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/snapshot/upto={upto}")


def start_count_upsert(
    rows: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    checkpoint_dir: str,
    count_col: str | None = None,
    available_now: bool = True,
    compact_every: int = 50,
    least: Sequence[str] = (),
) -> StreamingQuery:
    """Merge each micro-batch of ``rows`` into the count table at ``table_dir``.

    ``rows`` holds the ``keys`` and, if ``count_col`` is given, a count to add; otherwise every
    row adds one. Of the columns ``least`` the table keeps the least value for each key.
    """
    keys = list(keys)
    root = table_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        amount = F.sum(count_col) if count_col else F.count(F.lit(1))
        _merged(batch, keys, least, amount).write.mode("overwrite").parquet(f"{root}/delta/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, root, keys, batch_id, least)

    # An empty delta, so that the table can be read, with its types, before the first batch.
    types = StructType([*(rows.schema[k] for k in keys), StructField("n", LongType()), *(rows.schema[c] for c in least)])
    rows.sparkSession.createDataFrame([], types).write.mode("overwrite").parquet(f"{root}/delta/batch_id=-1")
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_count_table(spark: SparkSession, table_dir: str, keys: Sequence[str], least: Sequence[str] = ()) -> DataFrame:
    """The table's current rows: (keys..., n, least...), the latest snapshot plus later deltas."""
    return _current(spark, table_dir, keys, least)
