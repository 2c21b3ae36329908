"""Jobs that keep the result database: every batch reaches all three tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.ordering import TOPIC_ORDER
from tillstream.operators.lines import sales_lines
from tillstream.operators.versions import into_buckets
from tillstream.plans.jobs import run_sales_job
from tillstream.session import new_work_dir
from tillstream.sources.store import FolderDatabase
from tillstream.sources.tables import read_table
from tillstream.sources.topics import folder_stream, time_slices
from tillstream.streaming.writers import DatabaseWriter


def _database(spark: SparkSession, name: str) -> FolderDatabase:
    return FolderDatabase(spark, f"{new_work_dir(spark, name)}/tables")


def all_rows(database) -> DataFrame:
    """All rows of the three tables: result, key_id (the position in the history), name, totals, write time."""
    none = F.lit(None).cast("string")
    parts = [("total", "total_revenue", F.col("id").cast("string"), none),
             ("product", "product_sales", F.col("product_id"), F.col("product_name")),
             ("store", "store_sales", F.col("store_id"), none)]
    rows = [database.read(table).select(F.lit(result).alias("result"), key.alias("key_id"), name.alias("product_name"),
                                        "quantity", "revenue", "transaction_time") for result, table, key, name in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def jdbc_result_sink(spark: SparkSession, tables_dir: str, database=None, batches: int = 2) -> DataFrame:
    """Write the archive's sales to the result database in batches of arrival order; returns its tables.

    ``database`` is a ``sources.jdbc.JdbcTables``; without one, a folder with the same
    rules holds the tables.
    """
    database = database or _database(spark, "jdbc_result_sink")
    database.ensure_tables()
    write = DatabaseWriter(database)
    slices = time_slices(read_table(spark, tables_dir, "sale_events"), "kafkaTimestamp", at_least=batches)
    for number, events in enumerate(slices):
        write(sales_lines(events), number)
    return all_rows(database)


def first_rows(rows: DataFrame, order: tuple[str, ...], count: int) -> tuple[DataFrame, DataFrame]:
    """The first ``count`` rows in ``order``, which tells all rows apart, and the others."""
    buckets = into_buckets(rows.select(*order), order[0], order[1:])
    for bucket, size in buckets.groupBy("_bucket").count().orderBy("_bucket").collect():
        if count < size:
            cut = buckets.where(F.col("_bucket") == bucket).orderBy(*order).offset(count).select(*order).first()
            place = F.struct(*order)
            limit = buckets.sparkSession.createDataFrame([cut], buckets.select(*order).schema).select(
                F.struct(*order).alias("_cut"))
            marked = rows.join(F.broadcast(limit))  # one row
            return (marked.where(place < F.col("_cut")).select(*rows.columns),
                    marked.where(place >= F.col("_cut")).select(*rows.columns))
        count -= size
    return rows, rows.limit(0)


def stream_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the streaming job halfway through the topic and restart it; ``run`` says which run wrote a row last."""
    messages = read_table(spark, tables_dir, "txn_messages")
    database = _database(spark, "stream_restart_resume")
    work = new_work_dir(spark, "stream_restart_resume")
    written = []
    for part in first_rows(messages, TOPIC_ORDER, messages.count() // 2):
        part.write.mode("append").parquet(f"{work}/topic")
        run_sales_job(folder_stream(spark, f"{work}/topic"), database, f"{work}/checkpoint",
                      quarantine=f"{work}/quarantine")
        written.append(all_rows(database).agg(F.max("transaction_time").alias("_end")).first())
    first_end = spark.createDataFrame([written[0]], "_end timestamp")
    later = F.col("_end").isNull() | (F.col("transaction_time") > F.col("_end"))
    return all_rows(database).join(F.broadcast(first_end)).select(
        "result", "key_id", "product_name", "quantity", "revenue", F.when(later, 2).otherwise(1).alias("run"))


# Reference SQL (DuckDB) for the three tables after all sales of the archive, write times left out.
RESULT_TABLES_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (ORDER BY kafkaTimestamp, kafkaPartition, kafkaOffset) AS place
  FROM sale_events
  WHERE productId IS NOT NULL AND storeId IS NOT NULL AND productPrice IS NOT NULL
    AND productQuantity IS NOT NULL AND isfinite(productPrice))
SELECT 'total' AS result, CAST(place AS VARCHAR) AS key_id, CAST(NULL AS VARCHAR) AS product_name,
       CAST(sum(productQuantity) OVER w AS BIGINT) AS quantity, sum(productQuantity * productPrice) OVER w AS revenue
FROM v WINDOW w AS (ORDER BY place ROWS UNBOUNDED PRECEDING)
UNION ALL
SELECT 'product', productId, max(productName) FILTER (WHERE place = first_place),
       CAST(sum(productQuantity) AS BIGINT), sum(productQuantity * productPrice)
FROM (SELECT *, min(place) OVER (PARTITION BY productId) AS first_place FROM v) GROUP BY productId
UNION ALL
SELECT 'store', storeId, NULL, CAST(sum(productQuantity) AS BIGINT), sum(productQuantity * productPrice)
FROM v GROUP BY storeId
"""
