"""Whole jobs: topic landing, the three-result streaming job, rebuild, backfill,
round trip, generator and producer.

Each function takes a session and the folder of tables, runs its job into a
fresh folder under the checkpoint root (result tables, stream checkpoints,
topic folders) and returns the job's final state as a DataFrame. Offline,
the topic is the ``txn_messages`` table published to a topic folder in
arrival order; on a cluster the same streaming code reads Kafka through
``sources.topics.kafka_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators import decode as D
from tillstream.operators.encode import encode_transactions
from tillstream.operators.lines import sales_lines
from tillstream.operators.totals import result_report
from tillstream.operators.validate import is_countable
from tillstream.plans.cleaned import utc_date
from tillstream.schemas import KAFKA_SCHEMA, TRANSACTION_FIELDS
from tillstream.session import new_work_dir, reliable_checkpoint
from tillstream.sources.generator import generate_transactions as _generate
from tillstream.sources.store import BACKFILL, FolderDatabase, FolderTables
from tillstream.sources.tables import read_table
from tillstream.sources.topics import as_topic_messages, folder_stream, replay, time_slices
from tillstream.streaming.producer import start_producer, stop_after
from tillstream.streaming.runner import start
from tillstream.streaming.writers import COUNTS_SCHEMA, RESULT_TABLES, SalesWriter, result_writers

TOPIC = "sales_transactions"

# Seed of the registered generator and producer runs.
GENERATOR_SEED = 42


def _replay_topic(spark: SparkSession, tables_dir: str, work: str, read_on) -> None:
    """Publish the topic in arrival order; ``read_on`` streams each slice from a checkpoint on."""
    topic = f"{work}/topic"
    slices = time_slices(read_table(spark, tables_dir, "txn_messages"), "timestamp")
    replay(slices, topic, lambda: read_on(folder_stream(spark, topic)))


def _file_sink(stream: DataFrame, path: str, checkpoint: str) -> None:
    query = (stream.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def raw_topic_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every message unchanged, bytes included, through a checkpointed file sink."""
    work = new_work_dir(spark, "raw_topic_landing")
    _replay_topic(spark, tables_dir, work,
                  lambda messages: _file_sink(messages, f"{work}/raw", f"{work}/checkpoint"))
    return spark.read.schema(KAFKA_SCHEMA).parquet(f"{work}/raw")


def decoded_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a typed table, with rejected messages quarantined."""
    work = new_work_dir(spark, "decoded_landing_stream")

    def land(messages: DataFrame) -> None:
        _file_sink(D.decode_transactions(messages), f"{work}/transactions", f"{work}/checkpoint/transactions")
        _file_sink(D.quarantine_invalid_messages(messages), f"{work}/quarantine", f"{work}/checkpoint/quarantine")

    _replay_topic(spark, tables_dir, work, land)
    return spark.read.parquet(f"{work}/transactions").select(
        *TRANSACTION_FIELDS, "partition", "offset", "timestamp")


def start_sales_job(topic_stream: DataFrame, tables: FolderTables, checkpoints: str,
                    results=("total", "product", "store"), on_invalid: str = "quarantine",
                    quarantine: str | None = None, every: str | None = "200 milliseconds") -> StreamingQuery:
    """Start the streaming job: each micro-batch, decoded once, feeds the three result tables.

    The revenue history gets one row per accepted message; product and store
    totals are upserted. Rejected messages go to the ``quarantine`` folder, or,
    with ``on_invalid="fail"``, stop the job before anything of their batch is
    written. Tables that another checkpoint has filled are refused. The job runs
    until it is stopped, a batch ``every`` so often; with None it ends once it
    has read what is there.
    """
    tables.ensure_tables()
    for result in results:
        tables.claim(RESULT_TABLES[result], checkpoints)
    return start(topic_stream, SalesWriter(tables, results, on_invalid, quarantine), f"{checkpoints}/sales",
                 available_now=every is None, processing_time=every)


def run_sales_job(topic_stream: DataFrame, tables: FolderTables, checkpoints: str, **options) -> None:
    """Run the streaming job over what the topic holds, then stop; raises if it failed."""
    start_sales_job(topic_stream, tables, checkpoints, every=None, **options).awaitTermination()


def report_tables(tables: FolderTables) -> DataFrame:
    """The three result tables as one report (the total is the last history row)."""
    history = tables.read("total_revenue")
    last = (history.agg(F.max_by(F.struct("quantity", "revenue"), F.col("id")).alias("h"))
            .filter(F.col("h").isNotNull()).select("h.quantity", "h.revenue"))
    return result_report(last, tables.read("product_sales"), tables.read("store_sales"))


def _topic_job(spark: SparkSession, tables_dir: str, name: str, results) -> FolderTables:
    work = new_work_dir(spark, name)
    tables = FolderTables(spark, f"{work}/tables")
    _replay_topic(spark, tables_dir, work, lambda messages: run_sales_job(
        messages, tables, f"{work}/checkpoint", results=results, quarantine=f"{work}/quarantine"))
    return tables


def live_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one job running while messages arrive month by month; the tables' state after each."""
    work = new_work_dir(spark, "live_sales_job")
    messages = read_table(spark, tables_dir, "txn_messages")
    month = F.trunc(utc_date("timestamp"), "month")
    months = [r[0] for r in messages.select(month.alias("month")).distinct().orderBy("month").collect()]
    tables = FolderDatabase(spark, f"{work}/tables")
    topic = f"{work}/topic"
    messages.limit(0).write.parquet(topic)
    job = start_sales_job(folder_stream(spark, topic), tables, f"{work}/checkpoint",
                          quarantine=f"{work}/quarantine")
    states = []
    try:
        for arriving in months:
            messages.filter(month == F.lit(arriving)).write.mode("append").parquet(topic)
            job.processAllAvailable()
            last = tables.last_commit("total_revenue")
            counted = last["last_id"] or 0
            states.append((arriving, counted, tables.read("product_sales").count(), tables.read("store_sales").count(),
                           last["quantity"] if counted else None, float(last["amount"]) if counted else None))
    finally:
        job.stop()
    return spark.createDataFrame(states, "month date, history_rows bigint, products bigint, stores bigint, "
                                         "quantity bigint, revenue double")


def sales_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to decoded transactions to the three result tables; returns their report."""
    return report_tables(_topic_job(spark, tables_dir, "sales_stream_job",
                                    ("total", "product", "store")))


def replay_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every result from the head of the topic into fresh tables, then stop."""
    return report_tables(_topic_job(spark, tables_dir, "replay_rebuild",
                                    ("total", "product", "store")))


def revenue_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the revenue history table."""
    return _topic_job(spark, tables_dir, "revenue_history_job", ("total",)).read("total_revenue")


def product_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the product totals table."""
    return _topic_job(spark, tables_dir, "product_sales_job", ("product",)).read("product_sales")


def store_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the store totals table."""
    return _topic_job(spark, tables_dir, "store_sales_job", ("store",)).read("store_sales")


def fingerprint(rows: DataFrame) -> str:
    """A name for the contents of ``rows``, whatever their order and partitions."""
    count, digest = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{count} rows {digest}"


def backfill(tables: FolderTables, lines: DataFrame, name: str | None = None,
             results=("total", "product", "store")) -> None:
    """Add sales lines to the result tables, before any stream continues them.

    Backfills are known by ``name``, by default a fingerprint of their lines: one that is
    repeated, or run again after it was interrupted, counts once, and one with another
    name continues the tables. Once a stream has written to them, new sales have to come
    through the stream, and a new backfill is refused.
    """
    tables.ensure_tables()
    name = f"backfill of {name or fingerprint(lines)}"
    ledgers = [tables.ledger(RESULT_TABLES[result]) for result in results]
    states = [ledger.agg(F.max("batch_id").alias("last"),
                         F.max(F.when(F.col("pipeline") == name, F.col("batch_id"))).alias("own")).first()
              for ledger in ledgers]
    if all(state["own"] is not None for state in states):
        return
    last = max(BACKFILL - 1 if state["last"] is None else state["last"] for state in states)
    if last >= 0:
        raise ValueError("a stream has continued these tables: new sales have to come through it")
    known = [state["own"] for state in states if state["own"] is not None]
    number = known[0] if known else max(last, BACKFILL - 1) + 1
    for totals, write in result_writers(FolderTables(tables.spark, tables.root, name), results):
        write(totals(lines), number)


def archive_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill of the three result tables from the archive; returns their report."""
    tables = FolderTables(spark, f"{new_work_dir(spark, 'archive_backfill_job')}/tables")
    backfill(tables, sales_lines(read_table(spark, tables_dir, "sale_events")), "the archive")
    return report_tables(tables)


def backfill_then_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archive into the result tables, then let the topic's stream continue them."""
    work = new_work_dir(spark, "backfill_then_stream_job")
    tables = FolderTables(spark, f"{work}/tables")
    results = ("total", "product", "store", "counts")
    backfill(tables, sales_lines(read_table(spark, tables_dir, "sale_events")), "the archive", results)
    _replay_topic(spark, tables_dir, work, lambda messages: run_sales_job(
        messages, tables, f"{work}/checkpoint", results=results, quarantine=f"{work}/quarantine"))
    total = tables.read("total_revenue").agg(F.max("id").alias("sales")).select(
        F.lit("total").alias("result"), F.lit(None).cast("string").alias("key_id"), "sales")
    counts = tables.read("sale_counts", COUNTS_SCHEMA).unionByName(total).select(
        F.col("result").alias("_result"), F.col("key_id").alias("_key"), "sales")
    report = report_tables(tables)
    return report.join(counts, (F.col("result") == F.col("_result")) & F.col("key_id").eqNullSafe(F.col("_key"))).select(
        "result", "key_id", "product_name", "sales", "quantity", "revenue")


def replay_quarantine(tables: FolderTables, messages: DataFrame) -> None:
    """Repair what can be repaired of the rejected ``messages``; the rest stays in quarantine, bytes included.

    Repaired transactions are added to the table ``repaired`` once, however often the
    same messages are replayed.
    """
    position = ["topic", "partition", "offset"]
    found = reliable_checkpoint(D.replay_rejected(messages), "replay")
    schema = found.schema
    last = tables.last_commit("repaired")
    number = last["batch_id"] + 1 if last else 0
    known = tables.read("repaired", schema, append=True).select(*position)
    others = tables.read("quarantine", schema).join(found.select(*position), position, "left_anti").select(*schema.names)
    tables.replace("quarantine", number, found.filter(~F.col("repaired")).unionByName(others))
    tables.append("repaired", number, found.filter("repaired").join(known, position, "left_anti").select(*schema.names))


def quarantine_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic's rejected messages again under lenient rules; one row per rejected message."""
    tables = FolderTables(spark, f"{new_work_dir(spark, 'quarantine_replay_job')}/tables")
    messages = read_table(spark, tables_dir, "txn_messages")
    replay_quarantine(tables, messages)
    schema = D.replay_rejected(messages).schema
    return tables.read("repaired", schema, append=True).unionByName(tables.read("quarantine", schema)).select(
        "partition", "offset", "timestamp", "reason", "repaired", *TRANSACTION_FIELDS)


def topic_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode countable archive rows, publish them, stream them back and decode."""
    work = new_work_dir(spark, "topic_roundtrip")
    events = read_table(spark, tables_dir, "sale_events").filter(is_countable())
    messages = as_topic_messages(
        encode_transactions(events, keep=("kafkaPartition", "kafkaOffset", "kafkaTimestamp")),
        TOPIC, F.col("kafkaPartition"), F.col("kafkaOffset"), F.col("kafkaTimestamp"))
    topic = f"{work}/topic"
    replay(time_slices(messages, "timestamp", at_least=2), topic, lambda: _file_sink(
        D.decode_transactions(folder_stream(spark, topic)), f"{work}/decoded", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/decoded").select(*TRANSACTION_FIELDS)


def generate_transactions(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = GENERATOR_SEED,
                          stores: int = 5, customers: int = 10) -> DataFrame:
    """``n`` seeded synthetic transactions from the catalog; by default as many as the archive holds."""
    n = read_table(spark, tables_dir, "sale_events").count() if n is None else n
    catalog = read_table(spark, tables_dir, "product_catalog")
    return _generate(spark, catalog, n, seed, stores, customers).select(*TRANSACTION_FIELDS)


def transaction_producer_job(spark: SparkSession, tables_dir: str, n: int | None = None,
                             seed: int = GENERATOR_SEED, partitions: int = 4) -> DataFrame:
    """Generate transactions and publish them as keyed JSON messages to a topic folder."""
    work = new_work_dir(spark, "transaction_producer_job")
    n = read_table(spark, tables_dir, "sale_events").count() if n is None else n
    catalog = read_table(spark, tables_dir, "product_catalog")
    generated = _generate(spark, catalog, n, seed)
    messages = as_topic_messages(
        encode_transactions(generated, keep=("id", "transactionDate")), TOPIC,
        F.pmod(F.col("id"), F.lit(partitions)), F.floor(F.col("id") / partitions),
        F.col("transactionDate"))
    messages.write.mode("append").parquet(f"{work}/topic")
    return spark.read.schema(KAFKA_SCHEMA).parquet(f"{work}/topic").select(
        "key", "value", "topic", "partition", "offset", "timestamp")


def stream_producer_job(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = GENERATOR_SEED,
                        rate: int = 20_000) -> DataFrame:
    """Keep publishing generated sales until ``n`` are out (100 per catalog product by default).

    The producer is stopped halfway and started again from its checkpoint.
    """
    work = new_work_dir(spark, "stream_producer_job")
    catalog = read_table(spark, tables_dir, "product_catalog")
    products = catalog.count()
    n = 100 * products if n is None else n
    for share in (n // 2, n) if n and products else ():
        stop_after(start_producer(spark, catalog, n, seed, rate, f"{work}/checkpoint", f"{work}/topic", TOPIC), share)
    found = (spark.read.schema(KAFKA_SCHEMA).parquet(f"{work}/topic") if n and products
             else spark.createDataFrame([], KAFKA_SCHEMA))
    return found.select("key", "value", "topic", "partition", "offset", "timestamp")


# Reference SQL (DuckDB) for the report of the three results over the archive.
ARCHIVE_RESULTS_SQL = """
WITH v AS (
  SELECT * FROM sale_events
  WHERE productId IS NOT NULL AND storeId IS NOT NULL AND productPrice IS NOT NULL
    AND productQuantity IS NOT NULL AND isfinite(productPrice)),
f AS (
  SELECT productId, max(productName) FILTER (WHERE rn = 1) AS product_name
  FROM (SELECT productId, productName,
               row_number() OVER (PARTITION BY productId
                                  ORDER BY kafkaTimestamp, kafkaPartition, kafkaOffset) AS rn
        FROM v) GROUP BY productId)
SELECT 'total' AS result, CAST(NULL AS VARCHAR) AS key_id, CAST(NULL AS VARCHAR) AS product_name,
       CAST(sum(productQuantity) AS BIGINT) AS quantity,
       CAST(sum(productQuantity * productPrice) AS DOUBLE) AS revenue
FROM v HAVING count(*) > 0
UNION ALL
SELECT 'product', v.productId, any_value(f.product_name), CAST(sum(productQuantity) AS BIGINT),
       CAST(sum(productQuantity * productPrice) AS DOUBLE)
FROM v JOIN f USING (productId) GROUP BY v.productId
UNION ALL
SELECT 'store', storeId, NULL, CAST(sum(productQuantity) AS BIGINT),
       CAST(sum(productQuantity * productPrice) AS DOUBLE)
FROM v GROUP BY storeId
"""
