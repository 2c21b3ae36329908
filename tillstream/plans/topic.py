"""Reports over the transaction topic (``txn_messages``, Kafka's columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import decode as D
from tillstream.operators import offsets as O
from tillstream.operators.encode import encode_transactions as _encode
from tillstream.session import reliable_checkpoint
from tillstream.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_messages")


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages as typed transactions with their position and broker time."""
    return D.decode_transactions(_messages(spark, tables_dir))


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected messages, raw, with one reason each, to a quarantine folder."""
    return reliable_checkpoint(D.quarantine_invalid_messages(_messages(spark, tables_dir)), "quarantine")


def invalid_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report: messages per decoding outcome."""
    return D.invalid_reason_counts(_messages(spark, tables_dir))


def first_invalid_message(spark: SparkSession, tables_dir: str, on_invalid: str = "report") -> DataFrame:
    """The first message in arrival order that a fail-fast job would stop on.

    With ``on_invalid="fail"``, an error names it instead.
    """
    if on_invalid == "fail":
        D.fail_on_rejected(D.parse_messages(_messages(spark, tables_dir)))
    return D.first_invalid_message(_messages(spark, tables_dir))


def partition_backlog(spark: SparkSession, tables_dir: str,
                      group: str = O.DEFAULT_GROUP) -> DataFrame:
    """Per partition: how far the group's committed position lags the topic's end."""
    return O.partition_backlog(_messages(spark, tables_dir),
                               read_table(spark, tables_dir, "consumer_offsets"), group)


def encode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows as keyed JSON messages, keeping their partition and offset."""
    events = read_table(spark, tables_dir, "sale_events")
    return _encode(events, keep=("kafkaPartition", "kafkaOffset"))


# Reference SQL (DuckDB, tables registered as views under their names).

PARTITION_BACKLOG_SQL = """
WITH c AS (
  SELECT topic, "partition", committedOffset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY committedAt DESC, committedOffset DESC) AS rn
    FROM consumer_offsets WHERE groupId = 'sales-totals') WHERE rn = 1)
SELECT m."partition" AS "partition", max(m."offset") + 1 AS end_offset,
       max(c.committedOffset) AS committed_offset,
       count(*) FILTER (WHERE c.committedOffset IS NULL OR m."offset" >= c.committedOffset)
         AS backlog
FROM txn_messages m LEFT JOIN c ON m.topic = c.topic AND m."partition" = c."partition"
GROUP BY m."partition"
"""
