"""Transaction topics: Kafka, or a folder of Parquet files with Kafka's columns.

Offline, a topic is a folder whose files hold ``key, value, topic, partition,
offset, timestamp, timestampType``. A file stream reads the oldest file
first, but promises no order among new ones, so ``replay`` publishes a slice of
arrival order at a time and lets the stream read it before the next one comes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillstream.schemas import KAFKA_SCHEMA
from tillstream.session import new_work_dir

ROWS_PER_SLICE = 100_000_000
"""About how many rows one slice of a replay holds at most."""


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 group_id_prefix: str | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "true"))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write key and value of ``messages`` to a Kafka topic (batch)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def folder_stream(spark: SparkSession, path: str, schema: StructType = KAFKA_SCHEMA,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic folder (or any Parquet folder) as a stream; by default all new files at once."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def time_slices(rows: DataFrame, column: str, at_least: int = 4, newest_first: bool = False,
                rows_per_slice: int = ROWS_PER_SLICE) -> list[DataFrame]:
    """Consecutive parts of ``rows`` by a timestamp column, of about equal size.

    One write deals all rows into a folder per part, so ``rows`` are read as often for
    many parts as for few. Rows without a time belong to the oldest part.
    """
    parts = max(at_least, -(-rows.count() // rows_per_slice))
    shares = [i / parts for i in range(1, parts)]
    cuts = rows.agg(F.transform(F.percentile_approx(column, shares), F.unix_micros)).first()[0]
    cuts = sorted(set(cuts or []))
    if not cuts:
        return [rows]
    passed = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.unix_micros(column))
    path = new_work_dir(rows.sparkSession, "slices")
    (rows.withColumn("_slice", F.coalesce(F.when(F.col(column).isNotNull(), F.size(passed)), F.lit(0)))
     .write.partitionBy("_slice").parquet(path))
    schema = StructType([*rows.schema.fields, StructField("_slice", IntegerType())])
    dealt = rows.sparkSession.read.schema(schema).parquet(path)
    slices = [dealt.filter(F.col("_slice") == i).drop("_slice") for i in range(len(cuts) + 1)]
    return slices[::-1] if newest_first else slices


def replay(slices: list[DataFrame], path: str, read_on: Callable[[], None]) -> None:
    """Publish slice after slice to a folder; after each, ``read_on`` reads what is new.

    ``read_on`` runs a stream to its end and starts it again from its checkpoint
    the next time, so rows reach it in the order of the slices.
    """
    for rows in slices:
        rows.write.mode("append").parquet(path)
        read_on()


def as_topic_messages(messages: DataFrame, topic: str, partition: Column, offset: Column,
                      timestamp: Column) -> DataFrame:
    """Key and value plus Kafka's position columns."""
    return messages.select("key", "value", F.lit(topic).alias("topic"),
                           partition.cast("int").alias("partition"),
                           offset.cast("bigint").alias("offset"),
                           timestamp.cast("timestamp").alias("timestamp"),
                           F.lit(0).alias("timestampType"))
