"""Removing redelivered messages from a stream, and telling how late they come.

What a stream remembers of each message lies in Spark's state store: RocksDB on the executors' disks,
with a copy in the checkpoint folder. A micro-batch looks up its own messages only, however many
came before, memory stays bounded, and a copy is recognised however late it comes. Streams must bring
deliveries in order of arrival from one micro-batch to the next. A NULL key equals a NULL key.

``first_deliveries`` keeps recent keys only, for sources whose longest delivery lag is known.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: All stores of an executor share one bounded memory; else each partition's store has buffers of its own.
_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB; the session's own settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in _STORE}
    for name, value in _STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def first_deliveries(stream: DataFrame, keys: Sequence[str], event_col: str, delay: str) -> DataFrame:
    """Each message once, emitted on its first delivery; a copy later than ``delay`` counts as new."""
    return stream.withWatermark(event_col, delay).dropDuplicatesWithinWatermark(list(keys))


def start_first_deliveries(
    stream: DataFrame, keys: Sequence[str], arrival_col: str, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Write each message once, on its first delivery, and count its deliveries apart.

    Each micro-batch writes a folder of its own with overwrite, so replaying a batch after a failure
    repeats nothing. ``read_first_deliveries`` and ``read_deliveries`` read them.
    """
    out, spark, keys = output_dir.rstrip("/"), stream.sparkSession, list(keys)
    new = stream.select(*keys).dropDuplicates(keys).withColumn("first", F.lit(1))
    both = stream.withColumn("first", F.lit(0)).unionByName(new, allowMissingColumns=True)

    rest = [c for c in stream.columns if c not in keys]
    is_row = F.col("first") == 0
    order = F.when(is_row, F.struct(F.col(arrival_col).isNull(), arrival_col))  # a NULL arrival comes last

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("row"), F.count_if(is_row).alias("deliveries"), F.max("first").alias("first"))
        rows = found.withColumn("row", F.when(F.col("first") == 1, F.col("row"))).select(*keys, "row.*", "deliveries", "first")
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    none = spark.createDataFrame([], StructType([*stream.schema, StructField("deliveries", LongType()), StructField("first", IntegerType())]))
    none.write.mode("overwrite").parquet(f"{out}/batch_id=-1")  # so that the folder can be read before the first batch
    with state_on_disk(spark):
        return _started(both.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def _started(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_first_deliveries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every message so far, as first delivered."""
    return spark.read.parquet(output_dir).where("first = 1").drop("batch_id", "first", "deliveries")


def read_deliveries(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """(keys..., deliveries): the number of rows of every message so far."""
    return spark.read.parquet(output_dir).groupBy(*keys).agg(F.sum("deliveries").alias("deliveries"))


def start_redeliveries(
    stream: DataFrame, keys: Sequence[str], arrival_col: str, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Write every delivery of a message after its first one, when it comes: (keys..., arrival, first_arrival).

    Deliveries of a message that arrived at the same time are copies of one. The state of a message
    is its first arrival. Each micro-batch writes a folder of its own with overwrite, so a replayed
    batch repeats nothing.
    """
    out, spark, keys = output_dir.rstrip("/"), stream.sparkSession, list(keys)
    arrival, first_col = F.col(arrival_col), f"first_{arrival_col}"
    same = [*keys, arrival_col]
    known = stream.groupBy(*keys).agg(F.min(arrival_col).alias(first_col))
    both = stream.select(*same).unionByName(known, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        first = F.min(first_col).over(Window.partitionBy(*keys))
        later = batch.groupBy(*same).agg(F.min(first_col).alias(first_col)).withColumn(first_col, first).where(arrival > F.col(first_col)).persist()
        try:
            # Only what arrived at the very moment that ended an earlier batch may have been written before.
            written = batch.sparkSession.read.parquet(out).where((F.col("batch_id") < batch_id) & (arrival >= F.lit(later.agg(F.min(arrival)).first()[0])))
            again = later.alias("l").join(written.alias("w"), reduce(and_, [F.col(f"l.{c}").eqNullSafe(F.col(f"w.{c}")) for c in same]), "left_anti")
            again.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            later.unpersist()

    types = [*(stream.schema[k] for k in keys), StructField(arrival_col, stream.schema[arrival_col].dataType), StructField(first_col, stream.schema[arrival_col].dataType)]
    spark.createDataFrame([], StructType(types)).write.mode("overwrite").parquet(f"{out}/batch_id=-1")
    with state_on_disk(spark):
        return _started(both.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, available_now)


def read_redeliveries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every redelivery so far."""
    return spark.read.parquet(output_dir).drop("batch_id")
