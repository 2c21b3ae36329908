"""Shared steps of the operators on vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrow import map_batches


def usual_length(df: DataFrame, column: str) -> int:
    """The length that most vectors have, 0 in a table without any."""
    sizes = df.select(F.size(column).alias("n")).where("n > 0").groupBy("n").count()
    row = sizes.orderBy(F.desc("count"), "n").first()
    return row["n"] if row else 0


def packed_vectors(df: DataFrame, change: Callable[[np.ndarray], np.ndarray], id_column: str,
                   vector_column: str) -> tuple[DataFrame, int]:
    """Ids and vectors as packed 64-bit floats, without unusable rows.

    Null vectors, vectors with null or non-finite components and vectors of an
    unusual length are left out, as are null ids. ``change`` maps a matrix of
    rows to a new one; rows that it makes non-finite are left out too. Returns
    ``id``, ``vector`` (binary) and the vectors' length.
    """
    length = usual_length(df, vector_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            flat = vectors.flatten().cast(pa.float64())
            rows = flat.to_numpy(zero_copy_only=False).reshape(-1, length)
            with np.errstate(all="ignore"):
                rows = np.where(np.isfinite(rows).all(1)[:, None], change(rows), np.nan)
            good = np.flatnonzero(np.isfinite(rows).all(1))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(good)).cast(pa.int64()),
                "vector": pa.array([r.tobytes() for r in rows[good]], pa.binary())})

    usable = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") == length) & F.lit(length > 0))
    return map_batches(usable, run, "id long, vector binary"), length


def as_matrix(vectors: Iterable[bytes], length: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(-1, length)


def sample_rows(packed: DataFrame, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``size`` rows, chosen by a hash of the id."""
    rows = packed.orderBy(F.xxhash64("id"), "id").limit(size).collect()
    return np.array([r["id"] for r in rows], np.int64), as_matrix((r["vector"] for r in rows), length)
