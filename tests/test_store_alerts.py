"""Purchases at two stores within an hour: the stream and its windows equal a search of all pairs."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstream.operators.decode import decode_transactions
from tillstream.operators.visits import other_store_visits
from tillstream.plans.customers import fraud_alert_job
from tillstream.session import new_work_dir
from tillstream.sources.store import FolderTables
from tillstream.sources.tables import read_table
from tillstream.streaming.alerts import PURCHASE_SCHEMA, StoreAlertWriter, store_alerts


def alerts_of(purchases, minutes=60):
    """(partition, offset) to the number of other stores, by comparing a customer's purchases in pairs."""
    customers = defaultdict(list)
    for row in purchases:
        customers[row["customerId"]].append(row)
    found = {}
    for rows in customers.values():
        for row in rows:
            stores = {r["storeId"] for r in rows if r["storeId"] != row["storeId"]
                      and timedelta(0) <= row["transactionDate"] - r["transactionDate"] <= timedelta(minutes=minutes)}
            if stores:
                found[row["partition"], row["offset"]] = len(stores)
    return found


def made_up_purchases(spark, count=400):
    """Purchases invented for these tests: few customers and stores, around midnight and 1970."""
    rng = random.Random(4)
    starts = [datetime(1969, 12, 31, 22, tzinfo=UTC), datetime(2024, 3, 1, 22, tzinfo=UTC)]
    rows = [(0, i, f"t{i}", f"c{rng.randrange(6)}", f"s{rng.randrange(4)}",
             rng.choice(starts) + timedelta(minutes=rng.randrange(0, 600, 5))) for i in range(count)]
    return spark.createDataFrame([(*r, 2) for r in rows], "partition int, offset long, transactionId string, "
                                 "customerId string, storeId string, transactionDate timestamp, productQuantity int")


@pytest.mark.parametrize("minutes", [5, 60, 2000])
def test_visits_equal_all_pairs(spark, minutes):
    purchases = made_up_purchases(spark)
    found = {(r["partition"], r["offset"]): r["other_stores"] for r in other_store_visits(purchases, minutes).collect()}
    assert found == alerts_of(purchases.collect(), minutes)


def test_late_purchases_and_repeated_batches(spark):
    purchases = made_up_purchases(spark, 150)
    tables = FolderTables(spark, new_work_dir(spark, "alerts"))
    write = StoreAlertWriter(tables)
    for batch in (0, 1, 1, 2):  # offsets are dealt without regard to dates, so many purchases come late
        write(purchases.filter(F.col("offset") % 3 == batch), batch)
    write(purchases.filter(F.col("offset") < 5), 3)  # sent again
    found = store_alerts(tables).collect()
    assert {(r["partition"], r["offset"]): r["other_stores"] for r in found} == alerts_of(purchases.collect())
    assert tables.read("purchases", PURCHASE_SCHEMA, append=True).count() == 155


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_all_pairs(spark, folder):
    tables = data_dir(folder)
    sales, seen = [], set()
    for row in sorted(decode_transactions(read_table(spark, tables, "txn_messages")).collect(),
                      key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        sale = row["transactionId"] if row["transactionId"] is not None else (row["partition"], row["offset"])
        if sale not in seen and row["productQuantity"] > 0 and row["transactionDate"] and row["customerId"]:
            sales.append(row)
        seen.add(sale)
    found = fraud_alert_job(spark, tables).collect()
    assert {(r["partition"], r["offset"]): r["other_stores"] for r in found} == alerts_of(sales)
    assert len(found) == len(alerts_of(sales))
