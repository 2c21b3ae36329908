"""Consumer positions: current commits, backlog and messages still to read.

A consumer group commits, per topic partition, the next offset to read.
Several commits may exist; the one with the latest commit time is current
(ties go to the larger offset), rewinds included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_GROUP = "sales-totals"


def current_commits(offsets: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Per (topic, partition): the group's current committed offset.

    At most one row per topic partition, so the result is as small as the
    topic's partition count.
    """
    return (offsets.filter(F.col("groupId") == group)
            .groupBy("topic", "partition")
            .agg(F.max_by("committedOffset", F.struct("committedAt", "committedOffset"))
                 .alias("committed_offset")))


def _with_commit(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    commits = current_commits(offsets, group)
    # One row per topic partition: safe to broadcast whatever the topic size.
    return messages.join(F.broadcast(commits), ["topic", "partition"], "left")


def partition_backlog(messages: DataFrame, offsets: DataFrame,
                      group: str = DEFAULT_GROUP) -> DataFrame:
    """Per partition: end offset, committed offset and messages not yet read."""
    joined = _with_commit(messages.select("topic", "partition", "offset"), offsets, group)
    unread = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return (joined.groupBy("partition")
            .agg((F.max("offset") + 1).alias("end_offset"),
                 F.max("committed_offset").alias("committed_offset"),
                 F.sum(F.when(unread, 1).otherwise(0)).cast("bigint").alias("backlog")))


def unread_messages(messages: DataFrame, offsets: DataFrame,
                    group: str = DEFAULT_GROUP) -> DataFrame:
    """Messages at or past the group's current commit (all of a partition without one)."""
    joined = _with_commit(messages, offsets, group)
    unread = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.filter(unread).drop("committed_offset")


def next_commits(messages: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Commit rows that mark every message of ``messages`` as read."""
    return (messages.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("committedOffset"))
            .select(F.lit(group).alias("groupId"), "topic", "partition",
                    "committedOffset", F.current_timestamp().alias("committedAt")))
