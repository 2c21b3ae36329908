"""Merges into stored totals, and the first invalid message, found row by row."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstream.operators.decode import quarantine_invalid_messages
from tillstream.operators.lines import sales_lines
from tillstream.plans import topic


def test_the_first_invalid_message_is_named(spark):
    folder = data_dir("sf0.001")
    messages = spark.read.parquet(f"{folder}/txn_messages.parquet")
    rejected = quarantine_invalid_messages(messages).select("partition", "offset", "reason")
    first = min(rejected.join(messages.select("partition", "offset", "timestamp"), ["partition", "offset"]).collect(),
                key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    found = topic.first_invalid_message(spark, folder).first()
    assert [found[c] for c in ("partition", "offset", "reason")] == [first[c] for c in ("partition", "offset", "reason")]
    with pytest.raises(ValueError, match=f"partition {first['partition']}, offset {first['offset']} rejected"):
        topic.first_invalid_message(spark, folder, on_invalid="fail")
    kept = topic.quarantine_invalid_messages(spark, folder)
    assert kept.count() == rejected.count() and kept.where(F.col("reason").isNull()).count() == 0
