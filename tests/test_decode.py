"""The decoder against a plain-Python decoder written from the same rules."""

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstream.operators import decode as D
from tillstream.schemas import KAFKA_SCHEMA, REQUIRED_FIELDS, TRANSACTION_FIELDS

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})$")
EPOCH = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _number(value):
    if isinstance(value, bool) or value is None or isinstance(value, (dict, list)):
        return None
    try:
        return Decimal(str(value).strip())
    except InvalidOperation:
        return None


def _date(value):
    text = value if isinstance(value, str) else json.dumps(value)
    if EPOCH.match(text):
        micros = int(Decimal(text.strip()) * 1000000)
        return datetime(1970, 1, 1) + timedelta(microseconds=micros)
    m = ISO.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micro = int((frac or "0")[:6].ljust(6, "0"))
    ts = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro)
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        ts -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return ts


def reference_outcome(raw):
    """(outcome, price, quantity, date) for one message value."""
    if raw is None or raw.decode("utf-8", "replace").strip() == "":
        return ("not_json", None, None, None)
    text = raw.decode("utf-8", "replace").strip()
    if text == "null":
        return ("skipped", None, None, None)
    pairs = []
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=lambda p: (pairs.append(p), dict(p))[1]) \
            .raw_decode(text)
    except ValueError:
        return ("not_json", None, None, None)
    if not isinstance(obj, dict):
        return ("not_json", None, None, None)
    if any(k not in TRANSACTION_FIELDS for k in obj):
        return ("unknown_field", None, None, None)
    if any(obj.get(k) is None for k in REQUIRED_FIELDS):
        return ("missing_required", None, None, None)
    price = _number(obj["productPrice"])
    qty = _number(obj["productQuantity"])
    if price is None or not math.isfinite(float(price)) or qty is None:
        return ("bad_number", None, None, None)
    qty = int(qty)
    if not -(2 ** 31) <= qty < 2 ** 31:
        return ("bad_number", None, None, None)
    date = None
    if obj.get("transactionDate") is not None:
        date = _date(obj["transactionDate"])
        if date is None:
            return ("bad_date", None, None, None)
    return ("accepted", float(price), qty, date)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_plain_decoder(spark, folder):
    messages = spark.read.parquet(data_dir(folder) + "/txn_messages.parquet")
    got = {(r["partition"], r["offset"]): r for r in D.parse_messages(messages).collect()}
    for (partition, offset), row in got.items():
        outcome, price, qty, date = reference_outcome(row["value"])
        assert row["outcome"] == outcome, (partition, offset, row["value"])
        if outcome == "accepted":
            assert row["productPrice"] == price
            assert row["productQuantity"] == qty
            assert row["transactionDate"] == date, row["value"]


def test_edge_cases(spark):
    # Made-up messages for the test, one per decoding rule.
    base = {"transactionId": "t", "productId": "1", "productName": "Lamp", "productPrice": 2.5,
            "productQuantity": 3, "storeId": "store_1", "transactionDate": "2024-03-01T10:00:00Z"}

    def msg(**change):
        body = dict(base)
        for k, v in change.items():
            if v is ...:
                body.pop(k)
            else:
                body[k] = v
        return json.dumps(body)

    cases = [
        (msg(), "accepted"),
        (msg(productName=...), "accepted"),
        (msg(productId=...), "missing_required"),
        (msg(storeId=None), "missing_required"),
        (msg(totalAmount=7.5), "unknown_field"),
        (msg().replace('"storeId"', '"storeid"'), "unknown_field"),
        (msg()[:-5], "not_json"),
        ("[" + msg() + "]", "not_json"),
        ("null", "skipped"),
        ("", "not_json"),
        (None, "not_json"),
        (msg()[:-1] + ', "productId": "9"}', "accepted"),
        (msg() + " trailing text", "accepted"),
        (msg(productId=148), "accepted"),
        (msg(customerId={"a": 1}), "accepted"),
        (msg(productQuantity="3", productPrice="1.5"), "accepted"),
        (msg(productQuantity=2.9), "accepted"),
        (msg(productQuantity=3000000000), "bad_number"),
        (msg().replace("2.5", "NaN"), "bad_number"),
        (msg(productPrice="abc"), "bad_number"),
        (msg(transactionDate="2024-03-01T10:00:00.123456789Z"), "accepted"),
        (msg(transactionDate="2024-03-01T17:00:00+07:00"), "accepted"),
        (msg(transactionDate="2024-03-01T10:00:00"), "bad_date"),
        (msg(transactionDate=1709287200), "accepted"),
        (msg(transactionDate="1709287200.5"), "accepted"),
        (msg(transactionDate="last tuesday"), "bad_date"),
        (msg(transactionDate=None), "accepted"),
    ]
    rows = [(None if v is None else v.encode(), i) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "value binary, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    got = {r["offset"]: r for r in D.parse_messages(df).collect()}
    for i, (value, expected) in enumerate(cases):
        assert got[i]["outcome"] == expected, (value, got[i]["outcome"])
    assert got[11]["productId"] == "9"
    assert got[13]["productId"] == "148"
    assert got[14]["customerId"] == '{"a":1}'
    assert got[16]["productQuantity"] == 2
    assert got[20]["transactionDate"] == datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert got[21]["transactionDate"] == datetime(2024, 3, 1, 10, 0, 0)
    assert got[24]["transactionDate"] == datetime(2024, 3, 1, 10, 0, 0, 500000)
    assert got[26]["transactionDate"] is None


def test_first_invalid_and_counts(spark):
    messages = spark.read.parquet(data_dir("odd") + "/txn_messages.parquet")
    parsed = D.parse_messages(messages)
    counts = {r["outcome"]: r["messages"] for r in D.invalid_reason_counts(messages).collect()}
    assert sum(counts.values()) == messages.count()
    rejected = parsed.filter(F.col("outcome").isin(*D.REJECT_REASONS)) \
        .orderBy("timestamp", "partition", "offset").first()
    first = D.first_invalid_message(messages).collect()
    assert len(first) == 1
    assert (first[0]["partition"], first[0]["offset"], first[0]["reason"]) == \
        (rejected["partition"], rejected["offset"], rejected["outcome"])
    with pytest.raises(ValueError):
        D.fail_on_rejected(D.parse_messages(messages))
    assert KAFKA_SCHEMA.fieldNames() == messages.columns
