"""All-time totals: overall, per product and per store.

Each function takes sales lines (``operators.lines.sales_lines``) and works
unchanged on a streaming DataFrame. Sums use partial (map-side) aggregation,
so a hot store or product sends one partial row per task to the shuffle, not
its events. Amounts are summed exactly and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import to_revenue
from tillstream.functions.ordering import LINE_ORDER


def first_seen(value: str, order: tuple[str, ...] = LINE_ORDER) -> Column:
    """The value on the earliest row in ``order``, kept even when null.

    ``first()`` depends on which task a row lands in after a shuffle; ordering
    by the arrival key makes the choice deterministic.
    """
    return F.min_by(F.col(value), F.struct(*[F.col(c) for c in order]))


def _sums() -> list[Column]:
    return [F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("lines")]


def total_sales(lines: DataFrame) -> DataFrame:
    """One row of all-time revenue and quantity; no row without lines."""
    return (lines.agg(*_sums())
            .filter(F.col("lines") > 0)
            .select(to_revenue("amount").alias("revenue"), "quantity"))


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product id: first name, quantity and revenue.

    Grouped on the id alone; names are not unique across products.
    """
    return (lines.groupBy("product_id")
            .agg(first_seen("product_name").alias("product_name"), *_sums())
            .select("product_id", "product_name", "quantity",
                    to_revenue("amount").alias("revenue")))


def store_sales(lines: DataFrame) -> DataFrame:
    """Per store id (exact string): quantity and revenue."""
    return (lines.groupBy("store_id").agg(*_sums())
            .select("store_id", "quantity", to_revenue("amount").alias("revenue")))


def product_first_name(lines: DataFrame) -> DataFrame:
    """Per product id: the name on its first counted sale, even when null."""
    return lines.groupBy("product_id").agg(first_seen("product_name").alias("product_name"))


def sales_grouping_sets(lines: DataFrame) -> DataFrame:
    """Overall, per-product and per-store totals in one aggregation.

    One grouping-sets aggregate (one shuffle) computes all three levels.
    Columns: level ('total', 'product', 'store'), key_id, quantity, revenue.
    """
    agg = (lines.groupingSets([[], ["product_id"], ["store_id"]], "product_id", "store_id")
           .agg(F.grouping_id().alias("gid"), *_sums()))
    level = (F.when(F.col("gid") == 3, F.lit("total"))
             .when(F.col("gid") == 1, F.lit("product"))
             .otherwise(F.lit("store")))
    key = (F.when(F.col("gid") == 1, F.col("product_id"))
           .when(F.col("gid") == 2, F.col("store_id")))
    return (agg.filter(F.col("lines") > 0)
            .select(level.alias("level"), key.alias("key_id"), "quantity",
                    to_revenue("amount").alias("revenue")))


def result_report(total: DataFrame | None, products: DataFrame | None,
                  stores: DataFrame | None) -> DataFrame:
    """The three results as one report: result, key_id, product_name, quantity, revenue."""
    parts = []
    if total is not None:
        parts.append(total.select(F.lit("total").alias("result"),
                                  F.lit(None).cast("string").alias("key_id"),
                                  F.lit(None).cast("string").alias("product_name"),
                                  F.col("quantity").cast("bigint").alias("quantity"),
                                  F.col("revenue").cast("double").alias("revenue")))
    if products is not None:
        parts.append(products.select(F.lit("product").alias("result"),
                                     F.col("product_id").alias("key_id"),
                                     "product_name",
                                     F.col("quantity").cast("bigint").alias("quantity"),
                                     F.col("revenue").cast("double").alias("revenue")))
    if stores is not None:
        parts.append(stores.select(F.lit("store").alias("result"),
                                   F.col("store_id").alias("key_id"),
                                   F.lit(None).cast("string").alias("product_name"),
                                   F.col("quantity").cast("bigint").alias("quantity"),
                                   F.col("revenue").cast("double").alias("revenue")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
