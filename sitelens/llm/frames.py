"""Spark helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sitelens.session import ensure_checkpoint_dir, ship_package, work_dir

_SLICE = 1 << 14
_BATCH_BYTES = 4 << 20


def _return_memory() -> None:
    """Give freed memory back to the machine, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _releasing(fn):
    """``fn``, with freed memory given back when a task ends: workers live on and wait."""
    def run(batches):
        yield from fn(batches)
        _return_memory()
    return run


def map_arrow(df: DataFrame, fn, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor.

    Rows hold whole texts, so the session's Arrow batches are limited to 4 MB (or
    one row); a batch exists several times in the JVM and in Python.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))
    return df.mapInArrow(_releasing(fn), schema)


_HELD: dict = {}


def held(key, make):
    """What ``make`` returns, kept in this Python worker until another key is asked for.

    Workers live on after a job; one large helper at a time keeps their memory bounded.
    """
    if key not in _HELD:
        _HELD.clear()
        _return_memory()
        _HELD[key] = make()
    return _HELD[key]


def durable(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fold(key: Column, modulus: int) -> Column:
    """A stable remainder of a key: crc32 of its text form modulo ``modulus``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % modulus


def vector_rows(vector: np.ndarray) -> pa.RecordBatch:
    """A long vector as rows (slice number, int64 values as bytes)."""
    vector = np.ascontiguousarray(vector, np.int64)
    starts = range(0, len(vector), _SLICE)
    return pa.RecordBatch.from_arrays(
        [pa.array([s // _SLICE for s in starts], pa.int64()),
         pa.array([vector[s:s + _SLICE].tobytes() for s in starts], pa.binary())],
        names=["slice", "counts"])


VECTOR_SCHEMA = "slice long, counts binary"


def _add_slices(batches):
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(raw.as_buffer(), np.int64)
            total[k] = total[k] + values if k in total else values.copy()
    if total:
        keys = sorted(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array([total[k].tobytes() for k in keys], pa.binary())],
            names=["slice", "counts"])


def sum_vectors(rows: DataFrame, length: int) -> np.ndarray:
    """Add up the vectors that tasks emitted with ``vector_rows``.

    Slices meet in the tasks of one shuffle, which add them as they arrive; the
    driver receives one vector of ``length`` values, whatever the input size.
    """
    summed = map_arrow(rows.repartition("slice"), _add_slices, VECTOR_SCHEMA)
    out = np.zeros(length, np.int64)
    for k, raw in summed.collect():
        part = np.frombuffer(raw, np.int64)
        out[k * _SLICE:k * _SLICE + len(part)] += part
    return out


def numbered(df: DataFrame, group: str, order: list[Column], name: str, pieces: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Every group is dealt into ``pieces`` parts by a hash of its rows, so a group
    that holds most rows is numbered by several tasks; the parts' sizes give
    each part its first number.
    """
    parts = df.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    sizes = parts.groupBy(group, "_piece").agg(F.count("*").alias("_n"))
    first = sizes.withColumn("_first", F.sum("_n").over(
        W.partitionBy(group).orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)))
    ranked = parts.withColumn("_at", F.row_number().over(W.partitionBy(group, "_piece").orderBy(*order)))
    first = first.select(F.col(group).alias("_g"), F.col("_piece").alias("_p"), "_first")
    return (ranked.join(first, (F.col(group) == F.col("_g")) & (F.col("_piece") == F.col("_p")))
            .withColumn(name, F.coalesce("_first", F.lit(0)) + F.col("_at") - 1)
            .drop("_piece", "_at", "_g", "_p", "_first"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder in shared storage for intermediate tables, removed at the end."""
    folder = work_dir(spark, name)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


def written(df: DataFrame, path: str) -> DataFrame:
    """The rows, written as Parquet and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
