"""Product versions equal a walk over each product's sales. All sales are made up for the test."""

import random
from datetime import datetime, timedelta

from tillstream.operators.versions import into_buckets, product_versions
from tillstream.schemas import SALE_EVENT_SCHEMA

START = datetime(2025, 1, 1)


def sales(spark, rows):
    """Rows of (product, name, price, quantity), one a second."""
    data = [(str(i), product, name, "c", price, quantity, "b", "customer", START, "card", "store_1", i % 3, i,
             START + timedelta(seconds=i)) for i, (product, name, price, quantity) in enumerate(rows)]
    return spark.createDataFrame(data, SALE_EVENT_SCHEMA)


def walk(rows):
    """[product, version, name, price, from, to, quantity] by going through all sales in order."""
    versions, names = {}, {}
    for i, (product, name, price, quantity) in enumerate(rows):
        name = names[product] = name if name is not None else names.get(product)
        known, at = versions.setdefault(product, []), START + timedelta(seconds=i)
        if known and known[-1][2:4] == [name, price]:
            known[-1][6] += quantity
        else:
            if known:
                known[-1][5] = at
            known.append([product, len(known) + 1, name, price, at, None, quantity])
    return sorted(v for known in versions.values() for v in known)


def found(df):
    return sorted([list(r)[:7] for r in df.collect()], key=lambda r: r[:2])


def test_a_popular_product_is_followed_across_buckets(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["hot"] * 8 + ["b", "c"]), pick.choice([None] * 6 + ["Lamp", "Lampe", ""]),
             pick.choice([1.5] * 5 + [2.0]), pick.randint(-1, 5)) for _ in range(600)]
    df = sales(spark, rows)
    order = ("kafkaTimestamp", "kafkaPartition", "kafkaOffset")
    assert into_buckets(df, "productId", order, 8).where("productId = 'hot'").select("_bucket").distinct().count() > 3
    assert found(product_versions(df, buckets=8)) == walk(rows)


def test_names_known_long_ago_are_carried(spark):
    rows = [("a", None, 1.0, 1), ("a", "Lamp", 1.0, 1)] + [("a", None, 1.0, 1)] * 300 + [("a", "Lamp", 2.0, 1)]
    assert found(product_versions(sales(spark, rows), buckets=5)) == walk(rows)
    assert [r[2] for r in walk(rows)] == [None, "Lamp", "Lamp"]


def test_no_sales_have_no_versions(spark):
    assert product_versions(sales(spark, [])).count() == 0
