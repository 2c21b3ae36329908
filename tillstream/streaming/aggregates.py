"""Streaming forms of the totals: state that never expires, no watermark.

Sales count however late they are, so no watermark is set and aggregation
state lives for the life of the query. Update mode emits only the keys a
micro-batch changed; the writers merge them into the result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.totals import first_seen


def _sums():
    return [F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("lines")]


def total_updates(lines: DataFrame) -> DataFrame:
    """Overall quantity, amount and line count (update mode)."""
    return lines.agg(*_sums())


def product_updates(lines: DataFrame) -> DataFrame:
    """Per product: first name, quantity, amount (update mode)."""
    return lines.groupBy("product_id").agg(first_seen("product_name").alias("product_name"),
                                           *_sums())


def store_updates(lines: DataFrame) -> DataFrame:
    """Per store: quantity, amount (update mode)."""
    return lines.groupBy("store_id").agg(*_sums())
