"""The running job's tables are current after each month's messages."""

from datetime import date

from tests.conftest import data_dir
from tillstream.operators.decode import ACCEPTED, parse_messages
from tillstream.plans import jobs


def test_tables_are_current_after_each_month(spark):
    folder = data_dir("sf0.001")
    found = [tuple(r) for r in jobs.live_sales_job(spark, folder).orderBy("month").collect()]
    messages = parse_messages(spark.read.parquet(f"{folder}/txn_messages.parquet")).collect()
    messages.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    want, sales, products, stores, quantity, revenue = {}, 0, set(), set(), 0, 0.0
    for row in messages:
        if row["outcome"] == ACCEPTED:
            sales, quantity = sales + 1, quantity + row["productQuantity"]
            revenue += row["productQuantity"] * row["productPrice"]
            products.add(row["productId"])
            stores.add(row["storeId"])
        month = date(row["timestamp"].year, row["timestamp"].month, 1)
        want[month] = (sales, len(products), len(stores), quantity if sales else None, revenue if sales else None)
    assert [r[0] for r in found] == sorted(want)
    for month, *totals, revenue in found:
        assert tuple(totals) == want[month][:-1] and abs(revenue - want[month][-1]) < 1e-4
