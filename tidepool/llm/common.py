"""Helpers shared by the text operators: reading, staging, packed exchange."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and the named extra columns."""
    table = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return table.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *columns)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Folders written by ``stage`` within the innermost function of ``as_one_table``.
_written: ContextVar[list[str] | None] = ContextVar("_written", default=None)


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once into the shared folder and return the written table.

    Later steps read the table, so neither a second use nor a lost executor
    computes ``rows`` again."""
    path = shared_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    written = _written.get()
    if written is not None:
        written.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def as_one_table(name: str) -> Callable:
    """For a function that returns a table made in many steps: write the table,
    then delete what its steps have staged on the way."""

    def wrapper(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(make)
        def made(*args, **kwargs) -> DataFrame:
            steps: list[str] = []
            outer = _written.set(steps)
            try:
                rows = make(*args, **kwargs)
            finally:
                _written.reset(outer)
            result = stage(rows, name)
            delete_folders(rows.sparkSession, steps)
            return result

        return made

    return wrapper


def delete_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that this run has written."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    for folder in folders:
        path = hadoop.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def input_splits(rows: DataFrame) -> int:
    """Number of input partitions: the measure for how many parts to deal
    work into, since each split has a bounded size."""
    return max(1, rows.rdd.getNumPartitions())


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that their ``text`` holds about ``max_bytes``;
    a longer single text stays whole.  Keeps numpy temporaries small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.array(pc.binary_length(batch["text"]).fill_null(0), np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer (xor-shift and multiply) that spreads all bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x
