"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space."""


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class BoundedMemo(dict):
    """A dictionary that computes missing values and starts anew when full.

    It bounds the memory of a Python worker however many distinct keys the
    data hold; results never depend on what it has kept.
    """

    def __init__(self, compute: Callable, limit: int, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def importable(spark: SparkSession) -> SparkSession:
    """Let Python workers on this machine find the package where the caller found it.

    On a cluster, ship the package with ``--py-files`` or install it.
    """
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    if here not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [env.get("PYTHONPATH"), here]))
    return spark


def map_batches(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with a worker that can import this package.

    Batches end at 2 MB where the session sets no other size: long texts would
    otherwise fill an executor's memory outside its heap.
    """
    spark = importable(df.sparkSession)
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "2m")
    return df.mapInArrow(run, schema)


def per_row(rows: Callable[[pa.RecordBatch], dict], schema: pa.Schema, step: int = 512):
    """A ``mapInArrow`` function that hands ``rows`` small slices of each batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                yield pa.RecordBatch.from_pydict(rows(batch.slice(at, step)), schema=schema)

    return run


def int_lists(parts: list[bytes], dtype=np.int32) -> pa.Array:
    """A list array from packed integers, one ``bytes`` for each row."""
    width = np.dtype(dtype).itemsize
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) // width for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets),
                                    pa.array(np.frombuffer(b"".join(parts), dtype=dtype)))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
