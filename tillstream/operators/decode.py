"""Decoding topic messages into typed transactions.

A message value is accepted when it is one JSON object (text after its
closing brace is ignored) whose field names are all transaction fields,
exactly cased, and whose required fields are present and non-null. The JSON
literal ``null`` is skipped. Anything else is rejected with the first
matching reason:

* ``not_json``          empty, null, truncated or non-object value
* ``unknown_field``     a name outside the 11 fields (case-sensitive)
* ``missing_required``  productId, storeId, productPrice or productQuantity
                        absent or null
* ``bad_number``        NaN, infinite or non-numeric price; non-numeric or
                        out-of-32-bit quantity
* ``bad_date``          transactionDate without a zone or unparseable

Every field is first parsed as text (a number keeps its text, an object its
JSON text), then converted: numeric strings are accepted for the price and
quantity, fractional quantities truncate toward zero, and dates are ISO-8601
instants with a zone or epoch seconds. The parse is one ``from_json`` plus
one ``json_object_keys`` per message, both JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.ordering import TOPIC_ORDER
from tillstream.functions.timestamps import parse_instant
from tillstream.operators.lines import sales_lines
from tillstream.schemas import REQUIRED_FIELDS, TRANSACTION_FIELDS

REJECT_REASONS = ("not_json", "unknown_field", "missing_required", "bad_number", "bad_date")
ACCEPTED = "accepted"
SKIPPED = "skipped"

_CORRUPT = "_corrupt_record"
_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TRANSACTION_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Bare NaN and Infinity tokens, which the key lister does not read; they are
# number errors (bad_number), not malformed JSON.
_NON_NUMERIC_TOKEN = r":(\s*)[+-]?(NaN|Infinity)"


# How a number is written; casts also take suffixes and hexadecimal forms.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _number(text: Column) -> Column:
    """Numeric text as a decimal, or null (NaN and infinities give null)."""
    return F.when(text.rlike(_NUMBER), F.coalesce(text.try_cast("decimal(38,18)"),
                                                  text.try_cast("double").try_cast("decimal(38,18)")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with their decoding outcome and typed fields.

    Adds ``outcome`` (accepted, skipped or a reject reason) and the 11 typed
    transaction fields (null unless accepted) to the Kafka columns.
    """
    text = F.col("value").cast("string")
    # Parse once per message. The one-element explode is a plan barrier: it
    # keeps the optimizer from inlining the parse into every field reference
    # and pushed-down filter, which would parse each message many times.
    parse = F.struct(
        F.from_json(text, _TEXT_SCHEMA, _JSON_OPTIONS).alias("j"),
        F.json_object_keys(F.regexp_replace(text, _NON_NUMERIC_TOKEN, ":$1null")).alias("keys"))
    parsed = (messages.select("*", F.explode(F.array(parse)).alias("_p"))
              .select(*messages.columns, F.col("_p.j").alias("_j"), F.col("_p.keys").alias("_keys")))
    j = F.col("_j")
    converted = F.struct(
        F.when(j["productPrice"].rlike(_NUMBER), j["productPrice"].try_cast("double")).alias("price"),
        _number(j["productQuantity"]).alias("qty_num"),
        parse_instant(j["transactionDate"]).alias("date"))
    parsed = (parsed.select("*", F.explode(F.array(converted)).alias("_v"))
              .select("*", F.col("_v.price").alias("_price"), F.col("_v.qty_num").alias("_qty_num"),
                      F.col("_v.date").alias("_date")))
    date_text = j["transactionDate"]
    price = F.col("_price")
    qty_num = F.col("_qty_num")
    qty = qty_num.try_cast("int")
    date = F.col("_date")

    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    unknown = F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(f) for f in TRANSACTION_FIELDS])))
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | j[name].isNull()
    bad_price = price.isNull() | F.isnan(price) | (F.abs(price) == F.lit(float("inf")))
    bad_qty = qty.isNull()  # truncated toward zero first, then out of range
    outcome = (F.when(F.col("value").isNull() | (trimmed == ""), F.lit("not_json"))
               .when(trimmed == "null", F.lit(SKIPPED))
               .when(F.col("_keys").isNull() | j.isNull() | j[_CORRUPT].isNotNull(), F.lit("not_json"))
               .when(unknown > 0, F.lit("unknown_field"))
               .when(missing, F.lit("missing_required"))
               .when(bad_price | bad_qty, F.lit("bad_number"))
               .when(date_text.isNotNull() & date.isNull(), F.lit("bad_date"))
               .otherwise(F.lit(ACCEPTED)))

    typed = []
    for name in TRANSACTION_FIELDS:
        if name == "productPrice":
            typed.append(price.alias(name))
        elif name == "productQuantity":
            typed.append(qty.alias(name))
        elif name == "transactionDate":
            typed.append(date.alias(name))
        else:
            typed.append(j[name].alias(name))
    return parsed.select(*messages.columns, outcome.alias("outcome"), *typed)


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed transactions with partition, offset and broker time."""
    return (parse_messages(messages)
            .filter(F.col("outcome") == ACCEPTED)
            .select(*TRANSACTION_FIELDS, "partition", "offset", "timestamp"))


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Of parsed messages the rejected ones, with their raw bytes and one reason each."""
    return (parsed.filter(F.col("outcome").isin(*REJECT_REASONS))
            .select("topic", "partition", "offset", "key", "value",
                    F.col("outcome").alias("reason")))


def quarantine_invalid_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages with their raw bytes and one reason each."""
    return rejected_messages(parse_messages(messages))


def invalid_reason_counts(messages: DataFrame) -> DataFrame:
    """Messages per outcome (accepted, skipped or a reject reason)."""
    return (parse_messages(messages).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("messages")))


def _first_rejected(parsed: DataFrame) -> DataFrame:
    rejected = (parsed.filter(F.col("outcome").isin(*REJECT_REASONS))
                .select(*TOPIC_ORDER, F.col("outcome").alias("reason")))
    first = rejected.agg(F.min_by(F.struct("partition", "offset", "timestamp", "reason"),
                                  F.struct(*TOPIC_ORDER)).alias("m"))
    return (first.filter(F.col("m").isNotNull())
            .select("m.partition", "m.offset", "m.timestamp", "m.reason"))


def first_invalid_message(messages: DataFrame) -> DataFrame:
    """The earliest rejected message in arrival order: zero or one row."""
    return _first_rejected(parse_messages(messages))


def fail_on_rejected(parsed: DataFrame) -> None:
    """Raise naming the first rejected of parsed messages, as a fail-fast job stops."""
    first = _first_rejected(parsed).take(1)
    if first:
        row = first[0]
        raise ValueError(f"message at partition {row['partition']}, offset {row['offset']} "
                         f"rejected: {row['reason']}")


def repair_values(messages: DataFrame) -> DataFrame:
    """Rewrite the values of messages so that small mistakes no longer count.

    Field names match whatever their ASCII case, and of fields that then share a name
    the last in the message wins. Other fields are dropped, and so is a date that cannot
    be read. Values that are no JSON object become null.
    """
    entries = F.map_entries(F.from_json(F.col("value").cast("string"), "map<string,string>", _JSON_OPTIONS))
    # a barrier as in parse_messages: the message is parsed once, not for each field
    found = messages.select("*", F.explode(F.array(F.struct(entries.alias("entries")))).alias("_p"))

    def last(name: str) -> Column:
        upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        same = F.filter("_p.entries", lambda e: F.translate(e["key"], upper, lower) == name.lower())
        return F.try_element_at(same, F.lit(-1))["value"]

    fields = {name: last(name) for name in TRANSACTION_FIELDS}
    date = fields["transactionDate"]
    fields["transactionDate"] = F.when(parse_instant(date).isNotNull(), date)
    value = F.when(F.col("_p.entries").isNotNull(),
                   F.to_json(F.struct(*(column.alias(name) for name, column in fields.items()))))
    return found.select(*(value.cast("binary").alias(c) if c == "value" else c for c in messages.columns))


def replay_rejected(messages: DataFrame) -> DataFrame:
    """Every rejected message with its ``reason``, decoded again under lenient rules.

    Returns Kafka's columns with the raw ``value``, ``reason``, ``repaired`` and the 11
    transaction fields, which are null unless the message is repaired.
    """
    rejected = parse_messages(messages).filter(F.col("outcome").isin(*REJECT_REASONS)).select(
        *messages.columns, F.col("outcome").alias("reason"), F.col("value").alias("_raw"))
    again = parse_messages(repair_values(rejected))
    repaired = F.col("outcome") == ACCEPTED
    return again.select(*(F.col("_raw").alias(c) if c == "value" else c for c in messages.columns), "reason",
                        repaired.alias("repaired"), *(F.when(repaired, F.col(f)).alias(f) for f in TRANSACTION_FIELDS))


def topic_sales_lines(messages: DataFrame) -> DataFrame:
    """Accepted messages as sales lines, in the topic's arrival order."""
    return sales_lines(decode_transactions(messages), order=TOPIC_ORDER)
