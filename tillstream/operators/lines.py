"""Sales lines: one counted sale projected to what the totals need.

``sales_lines`` normalises a source (the decoded archive or decoded topic
messages) to one schema: arrival position, product, store, quantity and the
exact line amount. Every aggregate and running total reads this shape, so
they work the same on any source, in batch and in streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import MONEY_SCALE, line_amount
from tillstream.functions.ordering import ARCHIVE_ORDER, LINE_ORDER
from tillstream.operators.validate import is_countable


def sales_lines(sales: DataFrame, order: tuple[str, ...] = ARCHIVE_ORDER,
                scale: int = MONEY_SCALE) -> DataFrame:
    """Counted sales as lines.

    Columns: arrival_time, arrival_partition, arrival_offset, product_id,
    product_name, store_id, quantity (bigint), amount (exact decimal).
    Rows that cannot be counted are dropped; copies are kept.
    """
    t, p, o = order
    return (sales.filter(is_countable())
            .select(F.col(t).alias(LINE_ORDER[0]),
                    F.col(p).alias(LINE_ORDER[1]),
                    F.col(o).alias(LINE_ORDER[2]),
                    F.col("productId").alias("product_id"),
                    F.col("productName").alias("product_name"),
                    F.col("storeId").alias("store_id"),
                    F.col("productQuantity").cast("bigint").alias("quantity"),
                    line_amount("productQuantity", "productPrice", scale).alias("amount")))


def _given_lines(sales: DataFrame) -> DataFrame:
    """Counted sales with their revenue as given: quantity times price in double precision."""
    return sales.filter(is_countable()).select(
        "kafkaPartition", "kafkaOffset", F.col("productId").alias("product_id"),
        F.col("productName").alias("product_name"), F.col("storeId").alias("store_id"),
        F.col("productQuantity").cast("bigint").alias("quantity"),
        (F.col("productQuantity").cast("double") * F.col("productPrice")).alias("revenue"))


def line_totals(sales: DataFrame) -> DataFrame:
    """Per counted sale: its position, line revenue and quantity."""
    return _given_lines(sales).select("kafkaPartition", "kafkaOffset", "revenue", "quantity")


def product_lines(sales: DataFrame) -> DataFrame:
    """Per counted sale: product id and name as given, quantity and revenue."""
    return _given_lines(sales).select("kafkaPartition", "kafkaOffset", "product_id", "product_name",
                                      "quantity", "revenue")


def store_lines(sales: DataFrame) -> DataFrame:
    """Per counted sale: store id as given, quantity and revenue."""
    return _given_lines(sales).select("kafkaPartition", "kafkaOffset", "store_id", "quantity", "revenue")
