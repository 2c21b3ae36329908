"""Schemas of the input record, topic messages and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 fields of one sales transaction, in the producer's order.
TRANSACTION_FIELDS = (
    "transactionId", "productId", "productName", "productCategory",
    "productPrice", "productQuantity", "productBrand", "customerId",
    "transactionDate", "paymentMethod", "storeId",
)

# Fields without which a transaction cannot be counted.
REQUIRED_FIELDS = ("productId", "storeId", "productPrice", "productQuantity")

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transactionId", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("productCategory", T.StringType()),
    T.StructField("productPrice", T.DoubleType()),
    T.StructField("productQuantity", T.IntegerType()),
    T.StructField("productBrand", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("transactionDate", T.TimestampType()),
    T.StructField("paymentMethod", T.StringType()),
    T.StructField("storeId", T.StringType()),
])

# Columns of a Kafka record as Spark's Kafka source returns them.
KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A decoded archive row: the transaction plus where and when it arrived.
SALE_EVENT_SCHEMA = T.StructType(list(TRANSACTION_SCHEMA.fields) + [
    T.StructField("kafkaPartition", T.IntegerType()),
    T.StructField("kafkaOffset", T.LongType()),
    T.StructField("kafkaTimestamp", T.TimestampType()),
])

TOTAL_REVENUE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("transaction_time", T.TimestampType()),
])

PRODUCT_SALES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("transaction_time", T.TimestampType()),
])

STORE_SALES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("transaction_time", T.TimestampType()),
])

# The combined report of the three results: one total row, one row per
# product and one per store.
RESULT_REPORT_SCHEMA = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("key_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])
