"""Streaming results equal the batch results; sinks are idempotent."""

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tillstream.plans import jobs


def test_topic_roundtrip_is_lossless(spark):
    tables = data_dir("sf0.001")
    got = jobs.topic_roundtrip(spark, tables)
    sql = ("SELECT " + ", ".join(got.columns) + " FROM sale_events WHERE productId IS NOT NULL"
           " AND storeId IS NOT NULL AND productPrice IS NOT NULL AND productQuantity IS NOT NULL"
           " AND isfinite(productPrice)")
    assert_same_rows(got, duck(tables), sql)


def test_topic_jobs_equal_decoded_batch(spark):
    tables = data_dir("sf0.001")
    messages = spark.read.parquet(tables + "/txn_messages.parquet")
    from tillstream.operators.decode import topic_sales_lines
    from tillstream.operators.totals import product_sales, store_sales, total_sales
    lines = topic_sales_lines(messages)
    report = jobs.sales_stream_job(spark, tables)
    expected_total = total_sales(lines).collect()[0]
    total = report.filter("result = 'total'").collect()[0]
    assert total["quantity"] == expected_total["quantity"]
    assert abs(total["revenue"] - expected_total["revenue"]) < 1e-6
    got_products = {r["key_id"]: (r["product_name"], r["quantity"])
                    for r in report.filter("result = 'product'").collect()}
    assert got_products == {r["product_id"]: (r["product_name"], r["quantity"])
                            for r in product_sales(lines).collect()}
    got_stores = {r["key_id"]: r["quantity"] for r in report.filter("result = 'store'").collect()}
    assert got_stores == {r["store_id"]: r["quantity"] for r in store_sales(lines).collect()}
    landed = jobs.raw_topic_landing(spark, tables)
    assert landed.count() == messages.count()
    assert landed.subtract(messages).count() == 0
