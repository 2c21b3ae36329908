"""Exact search for the highest inner products with a pivot-distance index.

One more coordinate gives all vectors the same norm, so that the highest inner
product is the shortest distance. Every vector is keyed by its nearest pivot
and the distance to it, and packed in that order into blocks: thin annuli
around a pivot. By the triangle inequality a block can hold a result for a
query only if the query's distance to the pivot differs from the block's by
less than the distance of the query's k-th best vector so far. Blocks beyond
that bound are never compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrow import map_batches
from tillstream.llm.vectors import as_matrix, packed_vectors, sample_rows
from tillstream.session import reliable_checkpoint

BLOCK = 1024
"""Vectors in a block, and queries in a group."""

EXACT_FLOAT = 2.0**52
"""Integers below this are exact as 64-bit floats."""


def _distances(rows: np.ndarray, last: np.ndarray, pivots: np.ndarray, pivot_last: np.ndarray) -> np.ndarray:
    """Distances to the pivots with the extra coordinate in place."""
    square = ((rows**2).sum(1) + last**2)[:, None] + ((pivots**2).sum(1) + pivot_last**2)
    return np.sqrt(np.maximum(0, square - 2 * (rows @ pivots.T + last[:, None] * pivot_last)))


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where floats are not."""
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, queries.shape[1])
    if most < EXACT_FLOAT:
        return queries @ rows.T
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def top_products(df: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, pivots: int = 24,
                 sample: int = 8192, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``df`` with the highest integer inner products for each query.

    Components become ``floor(scale * x)``. A row is no candidate for the query
    with its own id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query has fewer rows if there are
    fewer candidates. Unusable vectors (null, with null or non-finite
    components, of unusual length) take no part, neither as candidates nor as
    queries. Repeated rows are candidates each. Scores have to fit 64 bits.

    The pivots and the first bounds come from at most ``sample`` rows; every row
    is indexed, and the result never depends on the sample.
    """
    spark = df.sparkSession
    whole = lambda rows: np.floor(rows * scale)
    packed, length = packed_vectors(df, whole, id_column, vector_column)
    packed = reliable_checkpoint(packed, "products-vectors")
    asked, _ = packed_vectors(queries, whole, id_column, vector_column)
    near_ids, near = sample_rows(packed, length, sample) if length else (np.zeros(0), np.zeros((0, 1)))
    if not len(near):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def norms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch.column(1).to_pylist(), length)
            yield pa.RecordBatch.from_pydict({"most": [float((rows**2).sum(1).max(initial=0))]})

    most = map_batches(packed, norms, "most double").agg(F.max("most")).first()[0]
    centres = near[:pivots]
    centre_last = np.sqrt(most - (centres**2).sum(1))
    sent = spark.sparkContext.broadcast((near_ids, near, centres, centre_last))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, centres, centre_last = sent.value
        for batch in batches:
            rows = as_matrix(batch.column(1).to_pylist(), length)
            far = _distances(rows, np.sqrt(np.maximum(0, most - (rows**2).sum(1))), centres, centre_last)
            cell = far.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far[np.arange(len(far)), cell])],
                ["id", "vector", "cell", "distance"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows to blocks of one cell; a block ends with its batch at the latest."""
        for batch in batches:
            cell, far = (batch.column(i).to_numpy() for i in (2, 3))
            starts = np.flatnonzero(np.append(True, np.diff(cell) != 0)) if len(cell) else []
            for start, end in zip(starts, [*starts[1:], len(cell)], strict=True):
                for at in range(start, end, BLOCK):
                    part = slice(at, min(end, at + BLOCK))
                    yield pa.RecordBatch.from_pydict({
                        "cell": pa.array([cell[at]], pa.int32()), "near": [far[part][0]], "far": [far[part][-1]],
                        "ids": [batch.column(0)[part].to_numpy().tobytes()],
                        "rows": [b"".join(batch.column(1)[part].to_pylist())]})

    keyed = map_batches(packed, key, "id long, vector binary, cell int, distance double")
    blocks = reliable_checkpoint(map_batches(
        keyed.repartitionByRange(tasks, "cell", "distance", "id").sortWithinPartitions("cell", "distance", "id"),
        pack, "cell int, near double, far double, ids binary, rows binary"), "products-blocks")

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of queries with a first bound each, and the annuli they have to see."""
        near_ids, near, centres, centre_last = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids, rows = part.column(0).to_numpy(), as_matrix(part.column(1).to_pylist(), length)
                scores = _scores(rows, near).astype(np.float64)
                scores[ids[:, None] == near_ids] = -np.inf
                least = (np.partition(scores, -k, axis=1)[:, -k] if len(near) >= k
                         else np.full(len(ids), -np.inf))
                radius = np.sqrt(np.maximum(0, (rows**2).sum(1) + most - 2 * least)) * (1 + 1e-9) + 1e-6
                far = _distances(rows, np.zeros(len(rows)), centres, centre_last)
                yield pa.RecordBatch.from_pydict({
                    "asked": [ids.tobytes()], "queries": [rows.tobytes()], "least": [least.tobytes()],
                    "from": [(far - radius[:, None]).min(0).tolist()],
                    "to": [(far + radius[:, None]).max(0).tolist()]})

    groups = map_batches(asked, ask, "asked binary, queries binary, least binary, from array<double>, "
                                     "to array<double>")
    # Blocks are dealt out evenly, so a crowded cell is no heavy task; each group of
    # queries visits all shares but only the blocks within its bounds.
    shares = groups.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    dealt = blocks.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int"))
    place = F.col("cell") + 1
    pairs = dealt.join(shares, "share").where(
        (F.col("far") >= F.element_at("from", place)) & (F.col("near") <= F.element_at("to", place)))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, asked, queries, least in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, asked = np.frombuffer(ids, np.int64), np.frombuffer(asked, np.int64)
                least = np.frombuffer(least, np.float64)
                order = np.argsort(ids, kind="stable")  # ties go to the smaller id
                scores = _scores(np.frombuffer(queries, np.float64).reshape(-1, length),
                                 np.frombuffer(rows, np.float64).reshape(-1, length)[order])
                fits = (scores >= least[:, None]) & (asked[:, None] != ids[order])
                query, row = np.nonzero(fits)
                score = scores[query, row]
                best = np.lexsort((row, -score, query))
                query, row, score = query[best], row[best], score[best]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                keep = rank < k
                yield pa.RecordBatch.from_pydict({
                    "query_id": asked[query[keep]], "vec_id": ids[order][row[keep]],
                    "score": score[keep].astype(np.int64)})

    found = map_batches(pairs.select("ids", "rows", "asked", "queries", "least"), compare,
                        "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
