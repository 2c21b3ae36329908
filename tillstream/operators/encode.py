"""Encoding typed transactions as keyed JSON messages (the producer's format).

key is the transaction id as UTF-8; value is a JSON object of the 11
transaction fields with transactionDate as ISO-8601 UTC ending in 'Z' (six
fraction digits). Decoding a value with ``operators.decode`` returns the
fields unchanged for every countable transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.timestamps import format_instant
from tillstream.schemas import TRANSACTION_FIELDS


def message_value(prefix: str = ""):
    """The JSON text of a transaction's 11 fields as a column."""
    fields = []
    for name in TRANSACTION_FIELDS:
        col = F.col(prefix + name)
        if name == "transactionDate":
            col = format_instant(col)
        fields.append(col.alias(name))
    return F.to_json(F.struct(*fields))


def encode_transactions(transactions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus key and value (binary), one message per row."""
    return transactions.select(
        *keep,
        F.encode(F.col("transactionId"), "UTF-8").alias("key"),
        F.encode(message_value(), "UTF-8").alias("value"))
