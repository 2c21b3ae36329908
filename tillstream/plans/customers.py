"""Jobs on what single customers buy: products bought by the same people, and suspicious purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.plans.cleaned import CLEAN_SQL, clean_sales
from tillstream.session import new_work_dir, reliable_checkpoint
from tillstream.sources.store import FolderTables
from tillstream.sources.tables import read_table
from tillstream.sources.topics import folder_stream, replay, time_slices
from tillstream.streaming.alerts import start_store_alerts, store_alerts


WIDE = 1000
"""Products from which on a customer's pairs of products are counted by groups of products."""


def _first(rows: DataFrame, count: int, keys: list[str], *order: str | Column) -> DataFrame:
    """The first ``count`` rows of each group."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", place).filter(F.col("rank") <= count)


def _overlap(rows: DataFrame) -> DataFrame:
    shared = F.col("shared_buyers")
    return rows.withColumn("overlap", shared / (F.col("buyers") + F.col("others") - shared))


def companions(purchases: DataFrame, k: int = 5, wide: int = WIDE) -> DataFrame:
    """For each product the ``k`` products whose buyers overlap most with its own.

    ``purchases`` have ``customer_id`` and ``product_id``; buying again changes nothing.
    ``overlap`` is the number of customers who bought both, divided by that of
    customers who bought either. Ties go to the smaller id.

    The pairs of a customer grow with the square of their products. Customers with more
    than ``wide`` products are therefore compared by profiles: products that the same of
    them bought share equally many of them with any other product. Where two products
    have no other buyer in common, the one with the fewest buyers overlaps most, so a
    few of each profile are enough. ``wide`` changes the speed only.
    """
    bought = reliable_checkpoint(
        purchases.select("customer_id", "product_id").filter(F.col("product_id").isNotNull()).distinct(), "bought")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    many = reliable_checkpoint(
        bought.groupBy("customer_id").count().filter(F.col("count") > wide).select("customer_id"), "wide-customers")

    profiles = bought.join(many, "customer_id").groupBy("product_id").agg(
        F.sort_array(F.collect_list("customer_id")).alias("profile"))
    named = reliable_checkpoint(profiles.groupBy("profile").agg(F.min("product_id").alias("name")), "profiles")
    products = reliable_checkpoint(
        buyers.join(profiles.join(named, "profile").select("product_id", "name"), "product_id", "left"), "products")
    member = named.select("name", F.explode("profile").alias("customer_id"))
    common = reliable_checkpoint(
        member.join(member.withColumnRenamed("name", "other_name"), "customer_id")
        .groupBy("name", "other_name").agg(F.count(F.lit(1)).alias("common")), "common-buyers")

    other = products.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("others"),
                            F.col("name").alias("other_name"))
    fewest = _first(other.filter(F.col("other_name").isNotNull()), k + 1, ["other_name"], "others", "companion_id")
    fewest = _first(common.join(fewest.drop("rank"), "other_name"), k + 1, ["name", "common"], "others", "companion_id")
    by_profile = _overlap(products.join(fewest, "name").filter(F.col("product_id") != F.col("companion_id"))
                          .withColumn("shared_buyers", F.col("common")))

    narrow = bought.join(many, "customer_id", "left_anti")
    pairs = (narrow.join(narrow.select("customer_id", F.col("product_id").alias("companion_id")), "customer_id")
             .filter(F.col("product_id") < F.col("companion_id"))
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("shared"))
             .join(products, "product_id").join(other, "companion_id").join(common, ["name", "other_name"], "left")
             .withColumn("shared_buyers", F.col("shared") + F.coalesce("common", F.lit(0))))
    sides = F.array(F.struct("product_id", "companion_id"),
                    F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))
    counted = _overlap(pairs).select(F.explode(sides).alias("_s"), "shared_buyers", "overlap").select(
        "_s.*", "shared_buyers", "overlap")

    # a pair found both ways has more buyers in common than its profiles tell
    columns = ["product_id", "companion_id", "shared_buyers", "overlap"]
    best = (_first(counted, k, ["product_id"], F.desc("overlap"), "companion_id").select(columns)
            .unionByName(by_profile.select(columns)).groupBy("product_id", "companion_id")
            .agg(F.max("shared_buyers").alias("shared_buyers"), F.max("overlap").alias("overlap")))
    return _first(best, k, ["product_id"], F.desc("overlap"), "companion_id").select(
        "product_id", "rank", "companion_id", "shared_buyers", "overlap")


def product_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products to recommend with each product, by the customers they share."""
    sales = clean_sales(read_table(spark, tables_dir, "sale_events"))
    return companions(sales.filter((F.col("productQuantity") > 0) & (F.col("customerId") != ""))
                      .select(F.col("customerId").alias("customer_id"), F.col("productId").alias("product_id")))


def fraud_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic and flag purchases of customers who were at another store within the hour before."""
    work = new_work_dir(spark, "fraud_alert_job")
    tables, topic = FolderTables(spark, f"{work}/tables"), f"{work}/topic"
    replay(time_slices(read_table(spark, tables_dir, "txn_messages"), "timestamp"), topic,
           lambda: start_store_alerts(folder_stream(spark, topic), tables, f"{work}/checkpoint",
                                      every=None).awaitTermination())
    return store_alerts(tables)


PRODUCT_AFFINITY_SQL = CLEAN_SQL + """,
bought AS (
  SELECT DISTINCT customerId, productId FROM clean WHERE productQuantity > 0 AND customerId <> ''),
buyers AS (SELECT productId, count(*) AS n FROM bought GROUP BY productId),
pairs AS (
  SELECT a.productId AS product_id, b.productId AS companion_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customerId = b.customerId AND a.productId <> b.productId
  GROUP BY ALL),
placed AS (
  SELECT p.*, shared_buyers / (a.n + b.n - shared_buyers) AS overlap
  FROM pairs p JOIN buyers a ON a.productId = product_id JOIN buyers b ON b.productId = companion_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY overlap DESC, companion_id) AS rank,
       companion_id, shared_buyers, overlap
FROM placed QUALIFY rank <= 5
"""
