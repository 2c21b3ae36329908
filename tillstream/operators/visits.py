"""Customers who buy in several stores within a short time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
"""Microseconds in a minute."""


def is_purchase() -> Column:
    """A dated sale of at least one unit to a known customer."""
    return ((F.col("productQuantity") > 0) & F.col("transactionDate").isNotNull()
            & F.col("customerId").isNotNull() & (F.col("customerId") != ""))


def other_store_visits(purchases: DataFrame, minutes: int = 60, new: Column | None = None) -> DataFrame:
    """Purchases whose customer also bought at other stores at that instant or up to ``minutes`` before.

    Adds ``other_stores``, the number of those stores. With ``new``, a condition on
    ``purchases``, only rows are returned that are new or have a new purchase in their
    time span. Time is cut into slots as long as the span, and each purchase also
    stands in the slot after its own: a window never holds more than two slots of one
    customer, however much they buy in all.
    """
    if minutes < 1:
        raise ValueError("minutes must be 1 or more")
    span = minutes * MINUTE
    timed = purchases.withColumn("_at", F.unix_micros("transactionDate"))
    slot = F.expr(f"(_at - pmod(_at, {span}L)) div {span}L")
    visits = (timed.groupBy("customerId", "storeId", "_at")
              .agg(F.max(F.lit(True) if new is None else new).alias("_new"))
              .select("*", slot.alias("_own"))
              .withColumn("_slot", F.explode(F.array(F.col("_own"), F.col("_own") + 1))))
    recent = Window.partitionBy("customerId", "_slot").orderBy("_at").rangeBetween(-span, 0)
    found = (visits.select("customerId", "storeId", "_at", "_slot", "_own",
                           (F.size(F.collect_set("storeId").over(recent)) - 1).cast("bigint").alias("other_stores"),
                           F.max("_new").over(recent).alias("_touched"))
             .filter((F.col("_slot") == F.col("_own")) & (F.col("other_stores") > 0) & F.col("_touched"))
             .select("customerId", "storeId", "_at", "other_stores"))
    return timed.join(found, ["customerId", "storeId", "_at"]).select(*purchases.columns, "other_stores")
