"""Backfills count once each, and replays repair each message once. All messages are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_edges import messages
from tillstream.operators import decode
from tillstream.operators.decode import topic_sales_lines
from tillstream.operators.lines import sales_lines
from tillstream.plans import jobs
from tillstream.session import new_work_dir
from tillstream.sources.store import FolderTables


def test_the_stream_continues_the_archive(spark):
    folder = data_dir("sf0.001")
    found = {(r["result"], r["key_id"]): r for r in jobs.backfill_then_stream_job(spark, folder).collect()}
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    archive, topic = sales_lines(read("sale_events")), topic_sales_lines(read("txn_messages"))
    order = ("arrival_time", "arrival_partition", "arrival_offset")
    both = archive.withColumn("input", F.lit(0)).unionByName(topic.withColumn("input", F.lit(1))).collect()
    both.sort(key=lambda r: (r["input"], *(r[c] for c in order)))
    want = {}
    for r in both:
        for key in (("total", None), ("product", r["product_id"]), ("store", r["store_id"])):
            known = want.setdefault(key, [r["product_name"] if key[0] == "product" else None, 0, 0, 0])
            known[1:] = known[1] + 1, known[2] + r["quantity"], known[3] + r["amount"]
    assert found.keys() == want.keys()
    for key, (name, sales, quantity, amount) in want.items():
        row = found[key]
        assert (row["product_name"], row["sales"], row["quantity"]) == (name, sales, quantity)
        assert row["revenue"] == pytest.approx(float(amount), rel=1e-9, abs=1e-6)


FULL = {"productId": "1", "storeId": "s", "productPrice": 2.5, "productQuantity": 2}
REPAIRS = [  # value, reason, what the lenient rules give (None: still rejected)
    (json.dumps(FULL | {"totalAmount": 5}), "unknown_field", {"productId": "1"}),
    ('{"PRODUCTID": 7, "storeid": "x", "productPrice": "1.5", "productQuantity": 2.9}', "unknown_field",
     {"productId": "7", "storeId": "x", "productPrice": 1.5, "productQuantity": 2}),
    (json.dumps(FULL)[:-1] + ', "ProductId": "last"} trailing text', "unknown_field", {"productId": "last"}),
    ('{"ProductId": "first", ' + json.dumps(FULL)[1:], "unknown_field", {"productId": "1"}),
    (json.dumps(FULL)[:-1] + ', "STOREID": null}', "unknown_field", None),
    (json.dumps(FULL | {"transactionDate": "2025-01-01T00:00:00"}), "bad_date", {"transactionDate": None, "productId": "1"}),
    (json.dumps(FULL | {"transactionDate": "soon", "x": 1}), "unknown_field", {"transactionDate": None}),
    (json.dumps(FULL | {"productBrÅnd": "Å"}), "unknown_field", {"productBrand": None}),
    (json.dumps(FULL | {"x": 1, "productPrice": float("nan")}), "unknown_field", None),
    (json.dumps(FULL | {"customerId": {"a": [1, "b"]}, "x": 1}), "unknown_field", {"customerId": '{"a":[1,"b"]}'}),
    (json.dumps(FULL | {"productQuantity": 3e9}), "bad_number", None),
    (json.dumps(FULL | {"storeId": None}), "missing_required", None),
    (json.dumps(FULL)[:-2], "not_json", None), ("[1]", "not_json", None), ("", "not_json", None),
]


def test_lenient_rules(spark):
    rows = messages(spark, [value for value, *_ in REPAIRS] + [json.dumps(FULL), "null"])
    found = decode.replay_rejected(rows).orderBy("offset").collect()
    assert [r["reason"] for r in found] == [reason for _, reason, _ in REPAIRS]
    for row, (value, _, fields) in zip(found, REPAIRS):
        assert row["repaired"] == (fields is not None) and bytes(row["value"]) == value.encode()
        expected = fields if fields is not None else dict.fromkeys(FULL)
        assert {name: row[name] for name in expected} == expected


def test_a_second_replay_repairs_nothing_twice(spark):
    tables = FolderTables(spark, new_work_dir(spark, "replays"))
    rows = messages(spark, [value for value, *_ in REPAIRS])
    for batch in (rows.where("offset < 9"), rows, rows.where("offset > 2")):
        jobs.replay_quarantine(tables, batch)
    schema = decode.replay_rejected(rows).schema
    repaired = [r["offset"] for r in tables.read("repaired", schema, append=True).collect()]
    kept = {r["offset"]: bytes(r["value"]) for r in tables.read("quarantine", schema).collect()}
    assert sorted(repaired) == [i for i, r in enumerate(REPAIRS) if r[2] is not None]
    assert kept == {i: r[0].encode() for i, r in enumerate(REPAIRS) if r[2] is None}


def test_every_rejected_message_has_one_row(spark):
    folder = data_dir("sf0.001")
    found = jobs.quarantine_replay_job(spark, folder)
    rejected = decode.quarantine_invalid_messages(spark.read.parquet(f"{folder}/txn_messages.parquet"))
    rows = lambda df: sorted(map(tuple, df.select("partition", "offset", "reason").collect()))
    assert rows(found) == rows(rejected)
