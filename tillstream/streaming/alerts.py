"""Alerts on the sales stream for customers who buy in two stores within an hour.

Spark's state store remembers the first message of every sale, so messages sent
again count once, as long as the first one of a sale arrives first. Each micro-batch is compared only with stored purchases of the
days around its own, and adds the alerts it raises or raises further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.ordering import TOPIC_ORDER
from tillstream.operators.decode import decode_transactions
from tillstream.operators.visits import MINUTE, is_purchase, other_store_visits
from tillstream.sources.store import FolderTables
from tillstream.streaming.runner import start

PURCHASES, ALERTS = "purchases", "store_alerts"

PURCHASE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("transactionId", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("storeId", T.StringType()),
    T.StructField("transactionDate", T.TimestampType()),
    T.StructField("day", T.LongType()),
])
ALERT_SCHEMA = T.StructType([*PURCHASE_SCHEMA.fields[:-1], T.StructField("other_stores", T.LongType())])

MINUTES_A_DAY = 1440


def first_messages(messages: DataFrame) -> DataFrame:
    """Of accepted messages with one transaction id the first in arrival order (update mode).

    Messages without an id are told apart by their position.
    """
    unnamed = F.col("transactionId").isNull()
    kept = [*TOPIC_ORDER, "transactionId", "customerId", "storeId", "transactionDate", "productQuantity"]
    return (decode_transactions(messages)
            .groupBy(F.col("transactionId").alias("_id"), F.when(unnamed, F.col("partition")).alias("_partition"),
                     F.when(unnamed, F.col("offset")).alias("_offset"))
            .agg(F.min(F.struct(*kept)).alias("_first")).select("_first.*"))


def _day() -> Column:
    length = MINUTES_A_DAY * MINUTE
    return F.expr(f"(unix_micros(transactionDate) - pmod(unix_micros(transactionDate), {length}L)) div {length}L")


class StoreAlertWriter:
    """Stores a batch's purchases and the alerts that they raise, their own and those of earlier purchases.

    A batch that is delivered again changes nothing: it reads what was committed
    before it, and each table takes a batch once.
    """

    def __init__(self, tables: FolderTables, minutes: int = 60):
        self.tables, self.minutes = tables, minutes

    def __call__(self, first: DataFrame, batch_id: int) -> None:
        names = PURCHASE_SCHEMA.fieldNames()
        batch = first.filter(is_purchase()).withColumn("day", _day()).select(*names)
        self.tables.append(PURCHASES, batch_id, batch.sortWithinPartitions("day"))
        new = self.tables.spark.read.schema(PURCHASE_SCHEMA).parquet(
            f"{self.tables.table_path(PURCHASES)}/batch={batch_id}")
        reach = -(-self.minutes // MINUTES_A_DAY)
        days = {r["day"] + near for r in new.select("day").distinct().collect() for near in range(-reach, reach + 1)}
        around = (self.tables.read(PURCHASES, PURCHASE_SCHEMA, before=batch_id, append=True)
                  .filter(F.col("day").isin(*sorted(days)))
                  .join(new.select("customerId").distinct(), "customerId", "left_semi"))
        # a sale sent again is in both; it is new only where it was not stored before
        purchases = (around.select(*names, F.lit(False).alias("_new"))
                     .unionByName(new.withColumn("_new", F.lit(True)))
                     .groupBy(*names).agg(F.min("_new").alias("_new")))
        alerts = other_store_visits(purchases, self.minutes, F.col("_new"))
        self.tables.append(ALERTS, batch_id, alerts.select(*ALERT_SCHEMA.fieldNames()))


def start_store_alerts(messages: DataFrame, tables: FolderTables, checkpoint: str, minutes: int = 60,
                       every: str | None = "10 seconds") -> StreamingQuery:
    """Watch a topic until stopped, a batch ``every`` so often; with None, until what is there has been read."""
    for table in (PURCHASES, ALERTS):
        tables.claim(table, checkpoint)
    return start(first_messages(messages), StoreAlertWriter(tables, minutes), checkpoint, "update",
                 available_now=every is None, processing_time=every)


def store_alerts(tables: FolderTables) -> DataFrame:
    """The alerts as they stand: later purchases only add stores, so the highest count is the latest."""
    *sale, count = ALERT_SCHEMA.fieldNames()
    return tables.read(ALERTS, ALERT_SCHEMA, append=True).groupBy(*sale).agg(F.max(count).alias(count))
