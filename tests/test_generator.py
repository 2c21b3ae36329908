"""Seeded generation: reproducible whatever the partitioning, uniform choices."""

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstream.operators.decode import decode_transactions
from tillstream.plans import jobs
from tillstream.sources.generator import generate_transactions


def test_reproducible_and_uniform(spark):
    catalog = spark.read.parquet(data_dir("sf0.01") + "/product_catalog.parquet")
    n = 100_000
    a = generate_transactions(spark, catalog, n, seed=7).drop("transactionDate")
    b = generate_transactions(spark, catalog.repartition(5), n, seed=7).repartition(3) \
        .drop("transactionDate")
    assert a.count() == n
    assert a.select("transactionId").distinct().count() == n
    assert a.subtract(b).count() == 0
    assert a.filter(~F.col("transactionId").rlike(
        "^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    for col, k in [("storeId", 5), ("customerId", 10), ("paymentMethod", 3),
                   ("productQuantity", 10), ("productId", catalog.count())]:
        p = 1.0 / k
        se = math.sqrt(p * (1 - p) / n)
        shares = [r["c"] / n for r in a.groupBy(col).agg(F.count("*").alias("c")).collect()]
        assert len(shares) == k
        assert all(abs(s - p) <= 5 * se for s in shares), col
    joined = a.join(catalog.withColumnRenamed("productName", "catalogName")
                    .select("productId", "catalogName"), "productId")
    assert joined.filter(F.col("productName") != F.col("catalogName")).count() == 0


def test_producer_publishes_each_sale_once_across_a_restart(spark):
    folder, n = data_dir("sf0.001"), 1001
    found = jobs.stream_producer_job(spark, folder, n=n, seed=3, rate=400)
    positions = {}
    for row in found.collect():
        positions.setdefault(row["partition"], {})[row["offset"]] = row["timestamp"]
    for times in positions.values():
        assert sorted(times) == list(range(len(times)))
        assert [times[i] for i in sorted(times)] == sorted(times.values())
    assert sum(map(len, positions.values())) == n
    assert len({t for times in positions.values() for t in times.values()}) >= 4
    sent = decode_transactions(found)
    assert sent.filter(F.col("transactionDate") > F.col("timestamp")).count() == 0
    want = jobs.generate_transactions(spark, folder, n=n, seed=3).drop("transactionDate")
    assert sorted(map(repr, sent.select(want.columns).collect())) == sorted(map(repr, want.collect()))


def test_producer_without_products_publishes_nothing(spark, tmp_path):
    spark.read.parquet(data_dir("sf0.001") + "/product_catalog.parquet").limit(0).write.parquet(
        str(tmp_path / "product_catalog.parquet"))
    assert jobs.stream_producer_job(spark, str(tmp_path)).count() == 0
