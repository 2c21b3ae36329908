"""Places and running sums in a global order, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm.arrow import map_batches
from tillstream.session import reliable_checkpoint


def _sum_in_task(size_at: int):
    """A running sum over one sorted partition, before each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            sizes = np.asarray(batch.column(size_at))
            ends = total + np.cumsum(sizes, dtype=np.int64)
            if len(ends):
                total = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ends - sizes), pa.array(np.full(len(sizes), part, np.int64))],
                names=[*batch.schema.names, "_before", "_part"])

    return run


def place_rows(df: DataFrame, order: list[str], size: str, group: str | None = None) -> DataFrame:
    """Add ``at``, the sum of ``size`` over all earlier rows in ``order``, and ``total``, the sum of all.

    With ``group``, both are taken within each group; ``order`` then has to begin
    with it. ``size`` is a column of whole numbers without nulls, and ``group`` has no
    nulls. Rows are dealt to tasks by ranges of the whole order, so a group of any
    size is shared out as long as ``order`` tells its rows apart. Tables of one row
    for each task and for each group carry the sums from range to range. ``df`` is
    read twice and should be a written table.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("_before", T.LongType()),
                           T.StructField("_part", T.LongType())])
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = reliable_checkpoint(
        map_batches(ordered, _sum_in_task(df.columns.index(size)), schema), "places")
    parts = placed.groupBy("_part").agg(F.sum(size).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = reliable_checkpoint(parts.select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")), "places")
    placed = placed.join(parts, "_part").withColumn("at", F.col("_before") + F.col("_start"))
    key = group or "_all"
    placed = placed if group else placed.withColumn(key, F.lit(0))
    groups = reliable_checkpoint(
        placed.groupBy(key).agg(F.min("at").alias("_first"), F.sum(size).alias("total")), "places")
    return placed.join(groups, key).select(
        *df.columns, (F.col("at") - F.col("_first")).alias("at"), "total")
