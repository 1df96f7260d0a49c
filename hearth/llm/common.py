"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import new_work_dir
from hearth.sources.tables import read_source


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return read_source(spark, data_dir, "documents")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to shared storage and return the written table.

    Later steps then read the table instead of computing it again, also after
    an executor is lost.  The folder is new for each call.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document's id and text.

    Rows with the same id and text share it and so are always treated alike;
    rows without an id differ by their text.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))


def remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; -1 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % divisor, F.lit(-1))


def text_slices(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with up to ``most_bytes`` of ``text`` each, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    ends, begin = np.cumsum(sizes), 0
    while begin < len(batch):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(begin, end - begin)
        begin = end
