"""Arrow batches of texts, cut into words once so that per-word work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: UTF-8 bytes of text that one call works on; longer single texts still come whole.
SLICE_BYTES = 24 << 20


def map_texts(
    df: DataFrame, text_col: str, work: Callable[[pa.RecordBatch, pa.StringArray], pa.RecordBatch], schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work(rows, texts)`` to slices of bounded text size; a NULL text arrives as empty.

    ``work`` returns the output rows of its slice. Each row belongs to exactly one slice, so memory
    follows ``slice_bytes`` and the longest single text, not the partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.string()).fill_null("")
            for start, stop in slices(texts, slice_bytes):
                yield work(batch.slice(start, stop - start), texts.slice(start, stop - start))

    return df.mapInArrow(run, schema)


def map_identified(
    df: DataFrame, id_col: str, text_col: str, work: Callable[[pa.StringArray], list[pa.Array]], columns: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """(id, *columns) of every row, where ``work`` makes the ``columns`` from the texts.

    The id may be of any type. A struct of a whole row as id carries all its columns along.
    """
    added = StructType.fromDDL(columns)
    schema = StructType([StructField(id_col, df.schema[id_col].dataType), *added.fields])

    def run(rows: pa.RecordBatch, texts: pa.StringArray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column(0), *work(texts)], schema.names)

    return map_texts(df.select(F.col(id_col), F.col(text_col).alias("_text")), "_text", run, schema, slice_bytes)


def slices(texts: pa.StringArray, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges covering ``texts``, each with at most ``slice_bytes`` of text or a single row."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start, base = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, base + slice_bytes, side="right")))
        yield start, stop
        start, base = stop, int(ends[stop - 1])


def white_space_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Words between ASCII white space as (offsets of each text, codes, distinct words)."""
    return encoded(pc.ascii_split_whitespace(texts))


def encoded(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """A list of strings per text as (offsets of each text, codes, distinct strings)."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    return offsets - offsets[0], words.indices.to_numpy(), words.dictionary


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each ``values[offsets[i]:offsets[i + 1]]``, 0 where that is empty."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def gather(values: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[starts[c]:starts[c + 1]]`` for every code ``c`` in order."""
    lengths = (starts[1:] - starts[:-1])[codes]
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    shift = np.repeat(starts[codes] - (ends - lengths), lengths)
    return values[shift + np.arange(ends[-1])]
