"""Versions of a key's attributes over time: a new one wherever a value changes.

Both the last known value and the comparison with the row before look back over a
key's rows without limit. A plain window would sort all sales of a popular product in
one task. Here rows are dealt into buckets by key and arrival order; windows work
inside a bucket, and a table with one row per bucket and key carries over what the
next bucket has to know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import line_amount, to_revenue
from tillstream.functions.ordering import ARCHIVE_ORDER
from tillstream.session import reliable_checkpoint


def into_buckets(rows: DataFrame, key: str, order: tuple[str, ...], buckets: int | None = None) -> DataFrame:
    """``rows`` as a written table with ``_bucket``, a range of (key, order); by default their size decides how many."""
    ranged = rows.repartitionByRange(buckets, key, *order) if buckets else rows.repartitionByRange(key, *order)
    return reliable_checkpoint(ranged.withColumn("_bucket", F.spark_partition_id()), "buckets")


def carry_last(rows: DataFrame, key: str, order: tuple[str, ...], values: dict[str, Column],
               with_current: bool = False) -> DataFrame:
    """Add, for each name in ``values``, the latest earlier non-null value of its column in the key.

    ``rows`` come from ``into_buckets``. With ``with_current``, a row's own value counts as well.
    """
    given = rows.select("*", *(v.alias(f"_own_{name}") for name, v in values.items()))
    inside = Window.partitionBy("_bucket", key).orderBy(*order)
    inside = inside.rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)
    last_of_bucket = [F.max_by(f"_own_{name}", F.when(F.col(f"_own_{name}").isNotNull(), F.struct(*order))).alias(f"_own_{name}")
                      for name in values]
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = given.groupBy("_bucket", key).agg(*last_of_bucket).select(
        "_bucket", key, *(F.last(f"_own_{name}", ignorenulls=True).over(earlier).alias(f"_past_{name}") for name in values))
    local = given.select(*rows.columns, *(
        F.last(f"_own_{name}", ignorenulls=True).over(inside).alias(f"_near_{name}") for name in values))
    return local.join(carried, ["_bucket", key]).select(
        *rows.columns, *(F.coalesce(f"_near_{name}", f"_past_{name}").alias(name) for name in values))


def number_changes(rows: DataFrame, key: str, order: tuple[str, ...], new: Column) -> DataFrame:
    """Add ``version``, how many rows up to this one were ``new`` in the key."""
    given = rows.withColumn("_new", F.when(new, 1).otherwise(0).cast("bigint"))
    inside = Window.partitionBy("_bucket", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = given.groupBy("_bucket", key).agg(F.sum("_new").alias("_sum")).select(
        "_bucket", key, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    return (given.withColumn("_near", F.sum("_new").over(inside)).join(before, ["_bucket", key])
            .select(*rows.columns, (F.col("_before") + F.col("_near")).alias("version")))


def product_versions(sales: DataFrame, order: tuple[str, ...] = ARCHIVE_ORDER,
                     buckets: int | None = None) -> DataFrame:
    """Each product's names and prices over time, with the units and revenue sold under each.

    ``sales`` hold every sale once, with product, price and quantity present. A sale
    without a name has the product's latest earlier one. A version begins with the
    product's first sale and wherever name or price differs from the sale before;
    one that returns later is a new version.
    """
    rows = into_buckets(sales.select(
        F.col("productId").alias("product_id"), "productName", "productPrice", *order,
        F.col("productQuantity").cast("bigint").alias("quantity"),
        line_amount("productQuantity", "productPrice").alias("amount")), "product_id", order, buckets)
    named = carry_last(rows, "product_id", order, {"product_name": F.col("productName")}, with_current=True)
    now = F.struct("product_name", F.col("productPrice").alias("price"))
    before = carry_last(named, "product_id", order, {"previous": now})
    changed = (F.col("previous").isNull() | ~F.col("previous.product_name").eqNullSafe(F.col("product_name"))
               | (F.col("previous.price") != F.col("productPrice")))
    versions = reliable_checkpoint(
        number_changes(before, "product_id", order, changed).groupBy("product_id", "version").agg(
            F.first("product_name").alias("product_name"), F.first("productPrice").alias("price"),
            F.min(order[0]).alias("valid_from"), F.sum("quantity").alias("quantity"),
            to_revenue(F.sum("amount")).alias("revenue")), "versions")
    following = versions.select("product_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["product_id", "version"], "left").select(
        "product_id", "version", "product_name", "price", "valid_from", "valid_to", "quantity", "revenue")
