"""Result tables kept as Parquet folders with a commit ledger.

This is the file-based stand-in for the result database (``sources.jdbc``
writes the same tables to PostgreSQL). The three tables are:

* ``total_revenue`` (append): the revenue history, one row per counted sale.
* ``product_sales`` and ``store_sales`` (keyed): current totals per key.

A write of batch ``b`` goes to ``<table>/batch=<b>/`` (overwritten on every
attempt, so a retried task or job leaves one copy), then one row is appended
to ``_ledger/<table>``: the ledger row is the commit. Readers see only
committed batches, and a batch already in the ledger is skipped, so a
micro-batch delivered twice changes nothing. Append tables are the union of
their committed batches; keyed tables are a full snapshot per commit, read
from the latest one. The ledger row also carries the running position and
totals that the next batch continues from.
"""

from __future__ import annotations

import re
import time

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators.merge import upsert_totals
from tillstream.schemas import PRODUCT_SALES_SCHEMA, STORE_SALES_SCHEMA, TOTAL_REVENUE_SCHEMA

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("pipeline", T.StringType()),
])

APPEND_TABLES = {"total_revenue": TOTAL_REVENUE_SCHEMA}
KEYED_TABLES = {"product_sales": PRODUCT_SALES_SCHEMA, "store_sales": STORE_SALES_SCHEMA}

# Key and name columns of the keyed tables.
KEYS = {"product_sales": ("product_id", "product_name"), "store_sales": ("store_id", None)}

# Commits that come before all batches of a stream: empty tables, then backfills, numbered from the second on.
EMPTY, BACKFILL = -(1 << 40), -(1 << 39)

# Attempts of one commit before the error is raised: the first and five retries.
MAX_ATTEMPTS = 6


# Classes of SQL states that a repeated write meets again: wrong data, a taken key, a wrong statement.
LASTING_STATES = ("22", "23", "42")


def sql_state(error: BaseException) -> str | None:
    """The SQL state that Spark or a database driver gave an error, if any."""
    named = re.search(r"SQLSTATE: (\w{5})", str(error))
    if named:
        return named.group(1)
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        try:
            return cause.getSQLState()
        except (AttributeError, TypeError, Py4JError):  # not a database's error
            cause = cause.getCause()
    return None


def may_pass(error: Exception) -> bool:
    """Whether the same write can succeed later: not if its data, keys or statement are wrong."""
    return not (isinstance(error, (AnalysisException, ValueError, TypeError))
                or (sql_state(error) or "").startswith(LASTING_STATES))


def with_retries(action, attempts: int = MAX_ATTEMPTS, wait_seconds: float = 0.2):
    """Run ``action`` (an idempotent write) up to ``attempts`` times, unless its error would last."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception as error:
            if attempt == attempts or not may_pass(error):
                raise
            time.sleep(wait_seconds * attempt)
    return None


class FolderTables:
    """Result tables under ``root`` (a folder on shared storage).

    ``pipeline`` names the stream whose batches are committed, since batch
    numbers start again with every new checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, pipeline: str = ""):
        self.pipeline = pipeline
        self.spark = spark
        self.root = root.rstrip("/")

    # paths
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def ledger_path(self, table: str) -> str:
        return f"{self.root}/_ledger/{table}"

    # ledger
    def ledger(self, table: str) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def last_commit(self, table: str, before: int | None = None):
        """The ledger row of the latest committed batch (below ``before``), or None."""
        ledger = self.ledger(table)
        if before is not None:
            ledger = ledger.filter(F.col("batch_id") < before)
        rows = (ledger
                .agg(F.max_by(F.struct(*LEDGER_SCHEMA.fieldNames()), F.col("batch_id")).alias("c"))
                .collect())
        return rows[0]["c"] if rows and rows[0]["c"] is not None else None

    def batch_state(self, table: str, batch_id: int):
        """(is ``batch_id`` committed, ledger row of the latest batch before it) in one read."""
        row = self.ledger(table).agg(
            F.max(F.when(F.col("batch_id") == batch_id, F.lit(True))).alias("done"),
            F.max_by(F.struct(*LEDGER_SCHEMA.fieldNames()),
                     F.when(F.col("batch_id") < batch_id, F.col("batch_id"))).alias("last")
        ).collect()[0]
        return bool(row["done"]), row["last"]

    def is_committed(self, table: str, batch_id: int) -> bool:
        return self.ledger(table).filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def claim(self, table: str, pipeline: str) -> None:
        """Commit under ``pipeline`` from now on; an error if ``table`` holds another's batches.

        Batches are known by their numbers, so those of another checkpoint would
        pass for written and their sales would be lost.
        """
        last = self.last_commit(table)
        if last is not None and last["batch_id"] >= 0 and (last["pipeline"] or "") != pipeline:
            raise ValueError(f"{table} holds results of the checkpoint {last['pipeline'] or '(unnamed)'}: "
                             "continue with that one, or start with new tables")
        self.pipeline = pipeline

    def _commit(self, table: str, batch_id: int, rows: int = 0, last_id: int | None = None,
                quantity: int | None = None, amount: str | None = None) -> None:
        row = self.spark.createDataFrame(
            [(batch_id, rows, last_id, quantity, amount, self.pipeline)],
            "batch_id bigint, rows bigint, last_id bigint, quantity bigint, amount string, pipeline string")
        row.select("batch_id", F.current_timestamp().alias("committed_at"), "rows", "last_id",
                   "quantity", "amount", "pipeline").coalesce(1) \
            .write.mode("append").parquet(self.ledger_path(table))

    # tables
    def ensure_tables(self) -> None:
        """Create every result table that has no commit yet, empty."""
        for table, schema in {**APPEND_TABLES, **KEYED_TABLES}.items():
            if self.last_commit(table) is None:
                empty = self.spark.createDataFrame([], schema)
                with_retries(lambda t=table, e=empty: self._write_batch(t, EMPTY, e))
                self._commit(table, EMPTY)

    def _write_batch(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.table_path(table)}/batch={batch_id}")

    def read(self, table: str, schema: T.StructType | None = None,
             before: int | None = None, append: bool | None = None) -> DataFrame:
        """The committed contents of ``table`` (as of batches below ``before``).

        Tables other than the three result tables need their ``schema`` and
        are read as keyed snapshots unless ``append`` is true.
        """
        schema = schema or APPEND_TABLES.get(table) or KEYED_TABLES[table]
        if append is None:
            append = table in APPEND_TABLES
        if not append:
            last = self.last_commit(table, before)
            if last is None:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(
                f"{self.table_path(table)}/batch={last['batch_id']}")
        try:
            data = self.spark.read.parquet(self.table_path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        ledger = self.ledger(table)
        if before is not None:
            ledger = ledger.filter(F.col("batch_id") < before)
        committed = ledger.select(F.col("batch_id").alias("batch"))
        return data.join(committed, "batch", "left_semi").select(*schema.fieldNames())

    def append(self, table: str, batch_id: int, rows: DataFrame, last_id: int | None = None,
               quantity: int | None = None, amount: str | None = None,
               checked: bool = False) -> bool:
        """Append ``rows`` as batch ``batch_id``; False when already committed.

        ``checked`` skips the ledger lookup when the caller has just done it.
        """
        if not checked and self.is_committed(table, batch_id):
            return False
        with_retries(lambda: self._write_batch(table, batch_id, rows))
        with_retries(lambda: self._commit(table, batch_id, 0, last_id, quantity, amount))
        return True

    def replace(self, table: str, batch_id: int, snapshot: DataFrame,
                checked: bool = False) -> bool:
        """Commit ``snapshot`` as the keyed table's new state; False when already committed."""
        if not checked and self.is_committed(table, batch_id):
            return False
        with_retries(lambda: self._write_batch(table, batch_id, snapshot))
        with_retries(lambda: self._commit(table, batch_id))
        return True


class FolderDatabase(FolderTables):
    """Result tables that one ledger row commits together: a database without a server.

    It takes the place of ``jdbc.JdbcTables`` and keeps its rules: ids and keys are
    unique, a stored name never changes, and a batch reaches all tables or none.
    """

    def ledger_path(self, table: str) -> str:
        return f"{self.root}/_ledger/results"

    def ensure_tables(self) -> None:
        if self.last_commit("total_revenue") is None:
            for table, schema in {**APPEND_TABLES, **KEYED_TABLES}.items():
                with_retries(lambda t=table, s=schema: self._write_batch(t, EMPTY, self.spark.createDataFrame([], s)))
            self._commit("results", EMPTY)

    def write_batch(self, batch_id: int, history: DataFrame, totals: dict[str, DataFrame], last_id: int,
                    quantity: int, amount: str) -> bool:
        """Write history rows and changed totals as one batch; False when it is already there.

        ``totals`` has, for each keyed table, the key, the name if any, and the all-time
        ``quantity`` and ``amount`` of the keys to insert or overwrite.
        """
        if self.is_committed("total_revenue", batch_id):
            return False
        staged = {"total_revenue": history.withColumn("transaction_time", F.current_timestamp())}
        for table, rows in totals.items():
            key, name = KEYS[table]
            taken = rows.groupBy(key).count().where("count > 1").first()
            if taken:
                raise ValueError(f"{table}: {key} {taken[key]!r} stands twice in batch {batch_id}")
            staged[table] = upsert_totals(self.read(table, before=batch_id), rows, key, name=name)
        self.write_together(batch_id, staged, last_id=last_id, quantity=quantity, amount=amount)
        return True

    def write_together(self, batch_id: int, tables: dict[str, DataFrame], **carried) -> None:
        """Write what a batch brings to each table, then commit all with one ledger row."""
        for table, rows in tables.items():
            with_retries(lambda t=table, r=rows: self._write_batch(t, batch_id, r))
        with_retries(lambda: self._commit("results", batch_id, **carried))

    def read_batch(self, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """What one batch wrote to ``table``."""
        return self.spark.read.schema(schema).parquet(f"{self.table_path(table)}/batch={batch_id}")
