"""Result tables in PostgreSQL through JDBC.

Executors write each batch to a staging table with Spark's JDBC writer
(batched inserts, a bounded number of connections). The driver then runs one
transaction that records the batch in a ledger table and applies it to all
three tables with one set-based statement each: an append for the revenue history, an
``INSERT ... ON CONFLICT DO UPDATE`` for the product and store totals (the
product name is never updated). A batch already in the ledger is skipped, so
a retried or re-delivered micro-batch changes nothing. Staging rows are
selected DISTINCT because a retried task may stage a row twice.

Needs the PostgreSQL JDBC driver on the classpath and classic Spark (the
driver-side transaction goes through the JVM's ``DriverManager``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import to_revenue
from tillstream.sources.store import KEYS, with_retries

ALL_TABLES = "all"
"""The ledger's name for a batch that is applied to all result tables at once."""

# Table definitions: surrogate id, unique business key, write time default.
CREATE_TABLES_SQL = (
    """CREATE TABLE IF NOT EXISTS total_revenue (
    id BIGINT PRIMARY KEY,
    revenue DOUBLE PRECISION,
    quantity BIGINT,
    transaction_time TIMESTAMP WITH TIME ZONE DEFAULT NOW())""",
    """CREATE TABLE IF NOT EXISTS product_sales (
    id BIGSERIAL PRIMARY KEY,
    product_id TEXT UNIQUE,
    product_name TEXT,
    quantity BIGINT,
    revenue DOUBLE PRECISION,
    transaction_time TIMESTAMP WITH TIME ZONE DEFAULT NOW())""",
    """CREATE TABLE IF NOT EXISTS store_sales (
    id BIGSERIAL PRIMARY KEY,
    store_id TEXT UNIQUE,
    quantity BIGINT,
    revenue DOUBLE PRECISION,
    transaction_time TIMESTAMP WITH TIME ZONE DEFAULT NOW())""",
    """CREATE TABLE IF NOT EXISTS sales_ledger (
    pipeline_id VARCHAR(255),
    table_name VARCHAR(64),
    batch_id BIGINT,
    last_id BIGINT,
    quantity BIGINT,
    amount NUMERIC(38, 6),
    committed_at TIMESTAMP WITH TIME ZONE DEFAULT NOW(),
    PRIMARY KEY (pipeline_id, table_name, batch_id))""",
)


def ledger_insert_sql(pipeline_id: str, table: str, batch_id: int, last_id=None,
                      quantity=None, amount=None) -> str:
    """Claim a batch in the ledger; inserts nothing when it is already there."""
    def lit(v):
        if v is None:
            return "NULL"
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
    return (f"INSERT INTO sales_ledger (pipeline_id, table_name, batch_id, last_id, quantity, amount) "
            f"VALUES ({lit(pipeline_id)}, {lit(table)}, {int(batch_id)}, {lit(last_id)}, "
            f"{lit(quantity)}, {lit(amount)}) ON CONFLICT DO NOTHING")


def append_sql(table: str, columns: list[str], staging: str) -> str:
    """Append staged rows; the ledger keeps repeats out, so an id that is taken is an error."""
    cols = ", ".join(columns)
    return f"INSERT INTO {table} ({cols}) SELECT DISTINCT {cols} FROM {staging}"


def upsert_sql(table: str, key: str, columns: list[str], update: list[str], staging: str) -> str:
    """Insert new keys; for existing keys overwrite ``update`` and the write time."""
    cols = ", ".join(columns)
    sets = ", ".join([f"{c} = EXCLUDED.{c}" for c in update] + ["transaction_time = NOW()"])
    return (f"INSERT INTO {table} ({cols}) SELECT DISTINCT {cols} FROM {staging} "
            f"ON CONFLICT ({key}) DO UPDATE SET {sets}")


def staging_table(table: str, pipeline_id: str) -> str:
    """A staging table of one pipeline, named by letters and digits alone."""
    return f"stage_{table}_{hashlib.md5(pipeline_id.encode()).hexdigest()[:12]}"


def batch_statements(pipeline_id: str, columns: dict[str, list[str]]) -> list[str]:
    """The statements that apply a staged batch to its tables (table to staged columns)."""
    statements = []
    for table, names in columns.items():
        staging = staging_table(table, pipeline_id)
        statements.append(upsert_sql(table, KEYS[table][0], names, ["quantity", "revenue"], staging)
                          if table in KEYS else append_sql(table, names, staging))
    return statements


class JdbcTables:
    """The three result tables in a PostgreSQL database."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 pipeline_id: str, batch_size: int = 1000, connections: int = 8):
        self.spark, self.url = spark, url
        self.properties = dict(properties)
        self.pipeline_id = pipeline_id
        self.write_options = {**self.properties, "batchsize": str(batch_size),
                              "numPartitions": str(connections)}

    def _transaction(self, statements: list[str], claim: str | None = None) -> bool:
        """Run all statements or none; none if ``claim`` (the ledger insert) inserts no row."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            if claim and stmt.executeUpdate(claim) == 0:
                conn.rollback()
                return False
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
            return True
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def ensure_tables(self) -> None:
        with_retries(lambda: self._transaction(list(CREATE_TABLES_SQL)))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def _ledger(self) -> DataFrame:
        return self.read("sales_ledger").filter(F.col("table_name") == ALL_TABLES)

    def claim(self, table: str, pipeline: str) -> None:
        """Commit under ``pipeline`` from now on; an error if the tables hold another's batches."""
        other = self._ledger().filter(F.col("pipeline_id") != pipeline).first()
        if other is not None:
            raise ValueError(f"{table} holds results of {other['pipeline_id']}: continue with that one, "
                             "or start with new tables")
        self.pipeline_id = pipeline

    def batch_state(self, table: str, batch_id: int):
        """(is ``batch_id`` committed, ledger row of the latest batch before it) in one read."""
        row = self._ledger().filter(F.col("pipeline_id") == self.pipeline_id).agg(
            F.max(F.when(F.col("batch_id") == batch_id, F.lit(True))).alias("done"),
            F.max_by(F.struct("batch_id", "last_id", "quantity", F.col("amount").cast("string").alias("amount")),
                     F.when(F.col("batch_id") < batch_id, F.col("batch_id"))).alias("last")).first()
        return bool(row["done"]), row["last"]

    def write_batch(self, batch_id: int, history: DataFrame, totals: dict[str, DataFrame], last_id: int,
                    quantity: int, amount: str) -> bool:
        """Stage history rows and changed totals, then apply all in one transaction; False when done before."""
        staged = {"total_revenue": history.select("id", "revenue", "quantity")}
        for table, rows in totals.items():
            columns = [c for c in KEYS[table] if c]
            staged[table] = rows.select(*columns, "quantity", to_revenue("amount").alias("revenue"))
        for table, rows in staged.items():
            with_retries(lambda t=table, r=rows: r.write.mode("overwrite").jdbc(
                self.url, staging_table(t, self.pipeline_id), properties=self.write_options))
        claim = ledger_insert_sql(self.pipeline_id, ALL_TABLES, batch_id, last_id, quantity, amount)
        return with_retries(lambda: self._transaction(
            batch_statements(self.pipeline_id, {t: r.columns for t, r in staged.items()}), claim))
