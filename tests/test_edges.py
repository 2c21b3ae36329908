"""Edge cases of decoding, encoding and committing. All messages are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from tillstream.functions.timestamps import format_instant
from tillstream.operators import decode
from tillstream.operators.running import bucket_count, running_totals
from tillstream.plans.jobs import run_sales_job
from tillstream.session import new_work_dir
from tillstream.sources.store import FolderTables, with_retries
from tillstream.sources.topics import folder_stream, time_slices


def messages(spark, values):
    rows = [(v.encode(), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.timestamp_seconds("offset").alias("timestamp"), F.lit(0).alias("timestampType"))


def sale(**changes):
    fields = {"productId": "1", "storeId": "s", "productPrice": 2.5, "productQuantity": 2} | changes
    return json.dumps({k: v for k, v in fields.items() if v != "gone"})


def test_numbers_and_null_literals(spark):
    values = [sale(productQuantity="2147483647.9"), sale(productQuantity="2.9999999999"), "null\n",
              sale(productPrice="1.5d"), sale(productPrice="0x10p0"), sale(productQuantity="2147483648")]
    found = decode.parse_messages(messages(spark, values)).orderBy("offset").collect()
    assert [r["outcome"] for r in found] == ["accepted", "accepted", "skipped"] + ["bad_number"] * 3
    assert [r["productQuantity"] for r in found[:2]] == [2147483647, 2]


def test_instants_are_written_in_utc_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(format_instant(F.timestamp_micros(F.lit(1710037800000001)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2024-03-10T02:30:00.000001Z"


def test_a_write_is_retried_five_times():
    calls = []

    def write():
        calls.append(1)
        if len(calls) < 6:
            raise OSError("busy")
        return "written"

    assert with_retries(write, wait_seconds=0) == "written"


def test_another_checkpoint_is_refused_and_the_same_continues(spark):
    work = new_work_dir(spark, "restart")
    run = lambda checkpoint: run_sales_job(folder_stream(spark, f"{work}/topic"), tables,
                                           f"{work}/{checkpoint}", results=("total",))
    tables = FolderTables(spark, f"{work}/tables")
    messages(spark, [sale()] * 2).coalesce(1).write.parquet(f"{work}/topic")
    run("first")
    messages(spark, [sale()] * 5).coalesce(1).write.mode("append").parquet(f"{work}/topic")
    with pytest.raises(ValueError, match="checkpoint"):
        run("second")
    run("first")
    history = tables.read("total_revenue").agg(F.count("*"), F.max("id"), F.max("quantity")).first()
    assert tuple(history) == (7, 7, 14)


def test_slices_follow_time_and_lose_nothing(spark):
    rows = spark.range(100).selectExpr("id", "IF(id % 10 = 0, NULL, timestamp_seconds(id)) AS at")
    slices = [sorted(r["id"] for r in s.collect()) for s in time_slices(rows, "at", newest_first=True)]
    assert len(slices) == 4 and sorted(sum(slices, [])) == list(range(100))
    assert min(slices[0]) > max(slices[1]) and {0, 50, 90} <= set(slices[-1])


def test_buckets_follow_the_rows(spark):
    lines = spark.range(400).selectExpr("timestamp_seconds(id) arrival_time", "0 arrival_partition",
                                        "id arrival_offset", "1L quantity", "cast(id as decimal(38,6)) amount")
    assert bucket_count(lines, rows_per_bucket=10) == 40
    last = [running_totals(lines, buckets=n).agg(F.max("quantity"), F.max("amount")).first() for n in (1, 40)]
    assert last[0] == last[1] and last[0][0] == 400
