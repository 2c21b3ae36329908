"""Seeded synthetic sales transactions at any scale.

Each row is a pure function of (seed, row number): every random choice is a
64-bit hash of the seed, the row number and the field, so the same n and
seed give the same rows whatever the partitioning. Products are drawn
uniformly from the catalog and carry its name, brand, category and price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.schemas import TRANSACTION_FIELDS

PAYMENT_METHODS = ("credit_card", "debit_card", "online_transfer")

# Largest catalog joined by broadcast; larger catalogs use a shuffle join.
BROADCAST_CATALOG_ROWS = 1_000_000


def _draw(seed: int, field: str, n: int | Column) -> Column:
    """Uniform integer in [0, n) for the current row and ``field``."""
    size = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), size)


def _uuid4(seed: int) -> Column:
    """A version-4 UUID text from md5(seed, row number)."""
    h = F.md5(F.concat_ws(":", F.lit("txn"), F.lit(seed), F.col("id").cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)),
                       F.substring(h, 21, 12))


def generate_transactions(spark: SparkSession, catalog: DataFrame, n: int, seed: int,
                          stores: int = 5, customers: int = 10) -> DataFrame:
    """``n`` transactions drawn from ``catalog`` (productId, name, brand, category, price)."""
    return transactions_of(spark.range(n), catalog, seed, stores, customers)


def stream_transactions(spark: SparkSession, catalog: DataFrame, n: int, seed: int, rows_per_batch: int,
                        stores: int = 5, customers: int = 10) -> DataFrame:
    """The same ``n`` transactions as a stream that makes ``rows_per_batch`` of them in each micro-batch.

    The stream does not end: batches after the last transaction are empty.
    """
    numbers = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
               .select(F.col("value").alias("id")).filter(F.col("id") < n))
    return transactions_of(numbers, catalog, seed, stores, customers)


def transactions_of(numbers: DataFrame, catalog: DataFrame, seed: int, stores: int = 5,
                    customers: int = 10) -> DataFrame:
    """The transaction of each row number in ``id``; ``numbers`` may be a stream."""
    products = catalog.count()
    indexed = catalog.select(
        (F.row_number().over(Window.orderBy("productId")) - 1).alias("_pidx"),
        "productId", "productName", "productBrand", "productCategory", "productPrice")
    if products <= BROADCAST_CATALOG_ROWS:
        indexed = F.broadcast(indexed)
    methods = F.array(*[F.lit(m) for m in PAYMENT_METHODS])
    draws = numbers.select(
        "id",
        _draw(seed, "product", products).alias("_pidx"),
        (_draw(seed, "quantity", 10) + 1).cast("int").alias("productQuantity"),
        F.concat(F.lit("customer_"), (_draw(seed, "customer", customers) + 1).cast("string"))
        .alias("customerId"),
        F.element_at(methods, (_draw(seed, "payment", len(PAYMENT_METHODS)) + 1).cast("int"))
        .alias("paymentMethod"),
        F.concat(F.lit("store_"), (_draw(seed, "store", stores) + 1).cast("string")).alias("storeId"),
        _uuid4(seed).alias("transactionId"),
        F.current_timestamp().alias("transactionDate"))
    return draws.join(indexed, "_pidx").select("id", *TRANSACTION_FIELDS)
