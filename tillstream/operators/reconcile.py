"""Consistency checks between stored results and recomputed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import money_type, to_revenue

RELATIVE_TOLERANCE = 1e-9


def revenue_differs(a: Column, b: Column, tol: float = RELATIVE_TOLERANCE) -> Column:
    """True when two revenues differ by more than a relative ``tol`` (or one is null)."""
    both = a.isNotNull() & b.isNotNull()
    far = F.abs(a - b) > F.lit(tol) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both, far).otherwise(~(a.isNull() & b.isNull()))


def totals_drift(stored: DataFrame, computed: DataFrame, key: str) -> DataFrame:
    """Keys whose stored totals differ from computed ones, or exist on one side only.

    ``computed`` has key, quantity and revenue. Stored rows with a null key
    are ignored.
    """
    s = stored.filter(F.col(key).isNotNull()).select(
        key, F.col("quantity").alias("stored_quantity"), F.col("revenue").alias("stored_revenue"))
    c = computed.select(key, F.col("quantity").alias("computed_quantity"),
                        F.col("revenue").alias("computed_revenue"))
    j = s.withColumn("_s", F.lit(True)).join(
        c.withColumn("_c", F.lit(True)), key, "full_outer")
    in_s, in_c = F.col("_s").isNotNull(), F.col("_c").isNotNull()
    differs = (~F.col("stored_quantity").eqNullSafe(F.col("computed_quantity"))) | revenue_differs(
        F.col("stored_revenue"), F.col("computed_revenue"))
    status = (F.when(in_s & ~in_c, F.lit("missing_in_events"))
              .when(~in_s & in_c, F.lit("missing_in_table"))
              .when(differs, F.lit("different")))
    return (j.select(key, "stored_quantity", "stored_revenue", "computed_quantity",
                     "computed_revenue", status.alias("status"))
            .filter(F.col("status").isNotNull()))


def reconcile_result_totals(history: DataFrame, products: DataFrame,
                            stores: DataFrame) -> DataFrame:
    """One row comparing the last history row with the product and store sums.

    One aggregation over the union of the three tables; sums are exact.
    """
    u = (history.select(F.lit("h").alias("src"), "id", "quantity", "revenue")
         .unionByName(products.select(F.lit("p").alias("src"), F.lit(None).cast("bigint").alias("id"),
                                      "quantity", "revenue"))
         .unionByName(stores.select(F.lit("s").alias("src"), F.lit(None).cast("bigint").alias("id"),
                                    "quantity", "revenue")))

    def total(src: str, col: str):
        value = F.col(col) if col == "quantity" else F.col(col).cast(money_type())
        return F.sum(F.when(F.col("src") == src, value))

    agg = u.agg(
        F.max_by(F.struct("quantity", "revenue"),
                 F.when(F.col("src") == "h", F.col("id"))).alias("h"),
        total("p", "quantity").alias("product_quantity"),
        total("p", "revenue").alias("product_amount"),
        total("s", "quantity").alias("store_quantity"),
        total("s", "revenue").alias("store_amount"))
    out = agg.select(
        F.col("h.quantity").cast("bigint").alias("history_quantity"),
        F.col("h.revenue").cast("double").alias("history_revenue"),
        F.col("product_quantity").cast("bigint").alias("product_quantity"),
        to_revenue("product_amount").alias("product_revenue"),
        F.col("store_quantity").cast("bigint").alias("store_quantity"),
        to_revenue("store_amount").alias("store_revenue"))
    q_ok = (F.col("history_quantity").isNotNull()
            & (F.col("history_quantity") == F.col("product_quantity"))
            & (F.col("history_quantity") == F.col("store_quantity")))
    r_ok = (~revenue_differs(F.col("history_revenue"), F.col("product_revenue"))
            & ~revenue_differs(F.col("history_revenue"), F.col("store_revenue"))
            & ~revenue_differs(F.col("product_revenue"), F.col("store_revenue"))
            & F.col("history_revenue").isNotNull())
    return out.select("*", F.coalesce(q_ok & r_ok, F.lit(False)).alias("consistent"))
