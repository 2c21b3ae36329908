"""Validity of decoded transactions.

A transaction counts only when it names a product and a store and carries a
quantity and a finite price. Invalid rows are either tagged with a reason
(so a caller can set them aside) or stop the job at the first bad record, as
a fail-fast streaming job does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.ordering import ARCHIVE_ORDER

# Reasons a decoded row cannot be counted, checked in this order.
SALE_REASONS = ("missing_product", "missing_store", "missing_price",
                "missing_quantity", "bad_price")


def sale_invalid_reason(price: str = "productPrice", quantity: str = "productQuantity",
                        product: str = "productId", store: str = "storeId") -> Column:
    """The first reason a row cannot be counted, or null for a valid row.

    Empty or blank strings are values, not missing ones.
    """
    p = F.col(price)
    return (F.when(F.col(product).isNull(), F.lit("missing_product"))
            .when(F.col(store).isNull(), F.lit("missing_store"))
            .when(p.isNull(), F.lit("missing_price"))
            .when(F.col(quantity).isNull(), F.lit("missing_quantity"))
            .when(F.isnan(p) | (F.abs(p) == F.lit(float("inf"))), F.lit("bad_price")))


def is_countable(price: str = "productPrice", quantity: str = "productQuantity",
                 product: str = "productId", store: str = "storeId") -> Column:
    """True for rows that count: the four required values present, price finite."""
    p = F.col(price)
    return (F.col(product).isNotNull() & F.col(store).isNotNull()
            & p.isNotNull() & F.col(quantity).isNotNull()
            & ~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))))


def validate_sale_events(events: DataFrame, on_invalid: str = "tag",
                         order: tuple[str, ...] = ARCHIVE_ORDER) -> DataFrame:
    """Rows of the archive that cannot be counted, one per failing row.

    ``on_invalid="tag"`` returns kafkaPartition, kafkaOffset, transactionId and
    the reason. ``on_invalid="fail"`` raises naming the first failing row in
    arrival order, and returns the (empty) tag result otherwise.
    """
    tagged = (events
              .select(*order, "transactionId", sale_invalid_reason().alias("reason"))
              .filter(F.col("reason").isNotNull()))
    if on_invalid == "fail":
        first = (tagged.agg(F.min_by(F.struct(*order, "transactionId", "reason"),
                                     F.struct(*order)).alias("first"))
                 .collect()[0]["first"])
        if first is not None:
            raise ValueError(f"invalid sale event at partition {first[order[1]]}, "
                             f"offset {first[order[2]]}: {first['reason']}")
    elif on_invalid != "tag":
        raise ValueError("on_invalid must be 'tag' or 'fail'")
    return tagged.select("kafkaPartition", "kafkaOffset", "transactionId", "reason")
