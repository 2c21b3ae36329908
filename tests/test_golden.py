"""Hand-computed golden stream: six events, first names, late data, copies."""

from datetime import datetime, timedelta

import pytest

from tillstream.operators import lines as L
from tillstream.operators import running as R
from tillstream.operators import totals as A
from tillstream.schemas import SALE_EVENT_SCHEMA

T0 = datetime(2025, 1, 1, 0, 0, 0)

# Made-up sales for the test: (id, product, name, price, quantity, store, sale date).
GOLDEN = [
    ("t1", "1", "Desk Lamp", 20.00, 2, "store_1", datetime(2024, 3, 1, 10, 0, 0, 1)),
    ("t2", "2", "Kettle", 48.50, 3, "store_2", datetime(2024, 3, 1, 10, 0, 5)),
    ("t3", "1", "Arc Lamp", 25.00, 1, "store_2", datetime(2024, 3, 1, 10, 0, 10, 500000)),
    ("t4", "10", "Kettle", 131.20, 10, "store_1", datetime(2024, 3, 1, 10, 0, 15, 250000)),
    ("t2", "2", "Kettle", 48.50, 3, "store_2", datetime(2024, 3, 1, 10, 0, 5)),
    ("t5", "1", "Old Lamp", 20.00, 4, "store_3", datetime(2023, 3, 1, 9, 0, 0)),
]


def events(spark, rows):
    data = [(tid, pid, name, "home", price, qty, "A", "customer_1", date, "credit_card", store,
             0, offset, T0 + timedelta(seconds=offset))
            for offset, (tid, pid, name, price, qty, store, date) in enumerate(rows)]
    return spark.createDataFrame(data, SALE_EVENT_SCHEMA)


def test_history(spark):
    lines = L.sales_lines(events(spark, GOLDEN))
    got = [(r["id"], round(r["revenue"], 2), r["quantity"])
           for r in R.revenue_history(lines, buckets=3).orderBy("id").collect()]
    assert got == [(1, 40.00, 2), (2, 185.50, 5), (3, 210.50, 6), (4, 1522.50, 16),
                   (5, 1668.00, 19), (6, 1748.00, 23)]


def test_product_and_store_totals(spark):
    lines = L.sales_lines(events(spark, GOLDEN))
    products = {r["product_id"]: (r["product_name"], r["quantity"], round(r["revenue"], 2))
                for r in A.product_sales(lines).collect()}
    assert products == {"1": ("Desk Lamp", 7, 145.00), "2": ("Kettle", 6, 291.00),
                        "10": ("Kettle", 10, 1312.00)}
    stores = {r["store_id"]: (r["quantity"], round(r["revenue"], 2))
              for r in A.store_sales(lines).collect()}
    assert stores == {"store_1": (12, 1352.00), "store_2": (7, 316.00), "store_3": (4, 80.00)}


def test_null_first_name_and_return(spark):
    rows = [list(r) for r in GOLDEN]
    rows[0][2] = None
    rows.append(("t6", "1", "Desk Lamp", 20.00, -2, "store_1", T0))
    lines = L.sales_lines(events(spark, [tuple(r) for r in rows]))
    names = {r["product_id"]: r["product_name"] for r in A.product_first_name(lines).collect()}
    assert names["1"] is None
    last = R.revenue_history(lines).orderBy("id").collect()[-1]
    assert (round(last["revenue"], 2), last["quantity"]) == (1708.00, 21)


def test_quantities_do_not_wrap(spark):
    rows = [("a", "1", "x", 0.0, 2147483647, "store_1", T0), ("b", "1", "x", 1.0, 1, "store_1", T0)]
    lines = L.sales_lines(events(spark, rows))
    assert A.total_sales(lines).collect()[0]["quantity"] == 2147483648


def test_empty_input_gives_no_rows(spark):
    lines = L.sales_lines(events(spark, []))
    assert A.total_sales(lines).count() == 0
    assert A.sales_grouping_sets(lines).count() == 0


def test_invalid_rows_are_ignored(spark):
    # Made-up invalid rows: null product, null store, NaN and infinite prices, null quantity.
    bad = [("x1", None, "n", 1.0, 1, "store_1", T0), ("x2", "1", "n", 1.0, 1, None, T0),
           ("x3", "1", "n", float("nan"), 1, "store_1", T0),
           ("x4", "1", "n", float("inf"), 1, "store_1", T0), ("x5", "1", "n", 1.0, None, "store_1", T0)]
    lines = L.sales_lines(events(spark, GOLDEN + bad))
    assert A.total_sales(lines).collect()[0]["quantity"] == 23


@pytest.mark.parametrize("copies", [1, 5])
def test_copies_of_one_message_each_count(spark, copies):
    rows = [("c", "1", "n", 2.0, 3, "store_1", T0)]
    df = events(spark, rows)
    for _ in range(copies - 1):
        df = df.unionByName(events(spark, rows))
    out = R.store_change_log(L.sales_lines(df)).orderBy("seq").collect()
    assert [(r["seq"], r["quantity"]) for r in out] == [(k, 3 * k) for k in range(1, copies + 1)]


def test_large_copy_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(R, "COPY_CHUNK", 3)
    copy = ("c", "1", "n", 2.0, 3, "store_1", T0)
    df = events(spark, [copy, ("d", "1", "n", 1.0, 1, "store_1", T0)])
    for _ in range(7):
        df = df.unionByName(events(spark, [copy]))
    out = R.revenue_history(L.sales_lines(df), buckets=2).orderBy("id").collect()
    assert [r["quantity"] for r in out] == [3 * k for k in range(1, 9)] + [25]


def test_fail_mode_names_first_invalid_row(spark):
    from tillstream.operators.validate import validate_sale_events
    # Made-up rows for the test: the second arrival has no store.
    rows = GOLDEN[:1] + [("x", "1", "n", 1.0, 1, None, T0)] + GOLDEN[1:3]
    df = events(spark, rows)
    assert [r["reason"] for r in validate_sale_events(df).collect()] == ["missing_store"]
    with pytest.raises(ValueError, match="offset 1"):
        validate_sale_events(df, on_invalid="fail")
    validate_sale_events(events(spark, GOLDEN), on_invalid="fail")


def test_encoded_dates_are_utc_whatever_the_session_zone(spark):
    from tillstream.operators.encode import encode_transactions
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = encode_transactions(events(spark, GOLDEN[:1])).collect()[0]["value"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert b'"transactionDate":"2024-03-01T10:00:00.000001Z"' in value
