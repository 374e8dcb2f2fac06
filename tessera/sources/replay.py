"""Replaying a table as a stream: in a given order, in micro-batches of a given number of rows.

``write_replay_log`` sorts the table once into files, and an index tells which positions each file
holds. ``read_replay`` serves them to any streaming job. An offset is the position of the next row,
so a job that stops after a micro-batch goes on with the next row, and each micro-batch is read by
one task for every file it touches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.session import local_path

#: Rows of one file of the log, which one task reads.
FILE_ROWS = 250_000


def write_replay_log(df: DataFrame, order: Sequence[str], folder: str, file_rows: int = FILE_ROWS) -> int:
    """Write the rows of ``df`` to ``folder``, ascending by the columns ``order`` (NULL first); returns their number.

    Rows that tie may stand in any order, and however many there are, they are spread over tasks.
    ``folder`` must be one that every executor can open. No column may be called ``position``.
    """
    spark = df.sparkSession
    keys = [*order, "_tie"]
    in_order = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    in_order.write.option("maxRecordsPerFile", file_rows).parquet(f"{folder}/rows")

    # Files are named by the range that they hold, then by their place in it.
    files = spark.read.schema(df.schema).parquet(f"{folder}/rows").groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("rows"))
    name = F.element_at(F.split("path", "/"), -1)
    place = F.struct(*[F.regexp_extract(name, pattern, 1).cast("long").alias(f"p{i}") for i, pattern in enumerate((r"^part-(\d+)", r"c(\d+)\."))])
    before = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    index = files.withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0))).coalesce(1)
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index").agg(F.sum("rows")).first()[0] or 0


def read_replay(spark: SparkSession, folder: str, batch_rows: int) -> DataFrame:
    """The log in ``folder`` as a stream of micro-batches of ``batch_rows`` rows, each with its ``position`` from 0.

    Use a processing-time trigger: with ``availableNow`` a run ends after one micro-batch.
    """
    if batch_rows < 1:
        raise ValueError("a micro-batch needs at least one row")
    spark.dataSource.register(Replay)
    rows = spark.read.parquet(f"{folder}/rows").schema
    schema = StructType().add("position", "long")
    for field in rows:
        schema = schema.add(field)
    return spark.readStream.format(Replay.name()).schema(schema).option("folder", folder).option("batch_rows", batch_rows).load()


class Replay(DataSource):
    @classmethod
    def name(cls) -> str:
        return "ordered_replay"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ReplayReader(self.options["folder"], int(self.options["batch_rows"]), schema)


class ReplayReader(DataSourceStreamReader):
    def __init__(self, folder: str, batch_rows: int, schema: StructType):
        self.batch_rows, self.schema = batch_rows, to_arrow_schema(schema)
        system, path = _opened(f"{folder}/index")
        self.files = pq.read_table(path, filesystem=system).sort_by("first").to_pylist()
        self.rows = sum(file["rows"] for file in self.files)
        self.next: int | None = None

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        self.next = min((self.next or 0) + self.batch_rows, self.rows)
        return {"position": self.next}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        if self.next is None:  # resumed: Spark asks for its last micro-batch before any new one
            self.next = end["position"]
        first, last = start["position"], end["position"]
        return [
            InputPartition((file["path"], file["first"], max(first, file["first"]), min(last, file["first"] + file["rows"])))
            for file in self.files
            if file["first"] < last and file["first"] + file["rows"] > first
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, at, first, last = partition.value
        system, path = _opened(path)
        with system.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches():
                start, stop = max(first - at, 0), min(last - at, len(batch))
                if start < stop:
                    rows = pa.Table.from_batches([batch.slice(start, stop - start)])
                    rows = rows.add_column(0, "position", pa.array(range(at + start, at + stop), pa.int64()))
                    yield from rows.select(self.schema.names).cast(self.schema).combine_chunks().to_batches()
                at += len(batch)


def _opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(local_path(path))
