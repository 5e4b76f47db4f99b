"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesgrid.session import scratch_path
from salesgrid.sources.tables import table_path

# Texts that a Python worker is given at a time. They can be long, and a batch is
# held several times over on its way.
TEXTS_PER_BATCH = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus at ``location``, with all its columns."""
    return spark.read.parquet(table_path(location, name))


def map_texts(texts: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for whole texts: lowers the session's batch size to ``TEXTS_PER_BATCH``.

    Workers live on after a task, so each returns the memory it no longer uses.
    """
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(_BATCH)) <= TEXTS_PER_BATCH:
        conf.set(_BATCH, str(TEXTS_PER_BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(run, schema)


@contextmanager
def _shuffles_end_with_the_job(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)


class Kept(NamedTuple):
    """An intermediate table in the shared folder."""

    table: DataFrame
    path: str

    def drop(self) -> None:
        """Remove the table's files, once nothing reads them any more."""
        spark = self.table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def keep_for_now(df: DataFrame, name: str) -> Kept:
    """Like :func:`keep`, for a table that the caller drops again."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with _shuffles_end_with_the_job(spark):
        df.write.parquet(path)
    return Kept(spark.read.schema(df.schema).parquet(path), path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later jobs neither compute ``df`` again nor depend
    on the executors that did. The job's shuffle files go when it ends. The
    table stays until the shared folder is cleared.
    """
    return keep_for_now(df, name).table


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes, end to end without a copy, and their bounds.

    Text i lies between bounds i and i + 1; a null is empty.
    """
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]
