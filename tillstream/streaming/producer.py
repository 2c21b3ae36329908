"""A running producer: generated sales, published to a topic at a set pace."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.encode import encode_transactions
from tillstream.sources.generator import stream_transactions
from tillstream.sources.topics import as_topic_messages


def start_producer(spark: SparkSession, catalog: DataFrame, n: int, seed: int, rate: int, checkpoint: str,
                   path: str, topic: str, partitions: int = 4, batches: int = 4,
                   servers: str | None = None) -> StreamingQuery:
    """Start publishing ``n`` sales at ``rate`` a second at most, in ``batches`` micro-batches or more.

    Messages go to the topic folder ``path``, or to Kafka if ``servers`` are named.
    Started again with the same checkpoint, the stream goes on where it stopped; the
    folder then holds each message once, while Kafka may get a batch twice.
    """
    size = max(1, min(rate, -(-n // batches)))
    sales = stream_transactions(spark, catalog, n, seed, size)
    # a batch has one time, so that times rise with the offsets
    messages = as_topic_messages(
        encode_transactions(sales, keep=("id", "transactionDate")), topic, F.pmod(F.col("id"), F.lit(partitions)),
        F.floor(F.col("id") / partitions), F.col("transactionDate"))
    if servers:
        writer = (messages.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", topic))
    else:
        writer = messages.writeStream.format("parquet").option("path", path)
    pace = f"{max(1, round(1000 * size / rate))} milliseconds"
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=pace).start()


def stop_after(query: StreamingQuery, n: int) -> None:
    """Wait until the producer has published its first ``n`` sales, then stop it; raises if it failed."""
    while query.isActive:
        done = query.lastProgress
        if done and (json.loads(done.json)["sources"][0]["endOffset"] or {}).get("offset", 0) >= n:
            break
        query.awaitTermination(0.1)
    failed = query.exception()
    query.stop()
    if failed:
        raise failed
