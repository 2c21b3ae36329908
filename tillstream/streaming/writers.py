"""``foreachBatch`` writers that commit streaming results to result tables.

Every writer is idempotent per batch id: it reads the state committed before
the batch, computes the batch's result from it, and commits once. A batch
delivered twice, or retried after a failure between two commits, gives the
same tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.money import money_type, to_revenue
from tillstream.functions.ordering import TOPIC_ORDER
from tillstream.operators.decode import ACCEPTED, fail_on_rejected, parse_messages, rejected_messages
from tillstream.operators.lines import sales_lines
from tillstream.operators.merge import upsert_totals
from tillstream.operators.running import bucket_count, running_totals
from tillstream.operators.totals import first_seen
from tillstream.sources.store import KEYS, FolderTables
from tillstream.streaming.aggregates import product_updates, store_updates

TOTAL_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", money_type()),
    T.StructField("lines", T.LongType()),
])


class TotalSnapshotWriter:
    """Keeps the overall totals that a streaming global aggregate emits."""

    def __init__(self, tables: FolderTables, table: str = "total_sales"):
        self.tables, self.table = tables, table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.replace(self.table, batch_id, batch.select("quantity", "amount", "lines"))


class KeyedTotalsWriter:
    """Upserts the changed keys of an update-mode aggregate into a keyed table.

    Absolute totals overwrite; with ``add``, the totals of a batch are added to
    those stored before it. A stored row keeps its id and name, a new key gets a
    fresh id.
    """

    def __init__(self, tables: FolderTables, table: str, key: str, name: str | None = None,
                 add: bool = False):
        self.tables, self.table, self.key, self.name, self.add = tables, table, key, name, add

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done, last = self.tables.batch_state(self.table, batch_id)
        if done:
            return
        current = self.tables.read(self.table, before=batch_id)
        merged = upsert_totals(current, batch, self.key, name=self.name, add=self.add)
        self.tables.replace(self.table, batch_id, merged, checked=True)


def continue_totals(lines: DataFrame, last) -> tuple[DataFrame, dict]:
    """History rows for ``lines`` after the ledger row ``last``, and what the next batch continues from."""
    base_id = int(last["last_id"] or 0) if last else 0
    base_q = int(last["quantity"] or 0) if last else 0
    base_a = Decimal(last["amount"]) if last and last["amount"] else Decimal(0)
    sums = lines.agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
                     F.sum("amount").alias("a")).collect()[0]
    rows = running_totals(lines, buckets=bucket_count(lines, rows=int(sums["n"]))).select(
        (F.col("seq") + F.lit(base_id)).alias("id"),
        to_revenue(F.col("amount") + F.lit(str(base_a)).cast(money_type())).alias("revenue"),
        (F.col("quantity") + F.lit(base_q)).cast("bigint").alias("quantity"))
    return rows, {"last_id": base_id + int(sums["n"]), "quantity": base_q + int(sums["q"] or 0),
                  "amount": str(base_a + (sums["a"] or Decimal(0)))}


class HistoryWriter:
    """Appends one running-total row per line, continuing ids and totals.

    The carried position and totals live in the ledger row of the previous
    batch, committed together with that batch's rows.
    """

    def __init__(self, tables: FolderTables, table: str = "total_revenue"):
        self.tables, self.table = tables, table

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        done, last = self.tables.batch_state(self.table, batch_id)
        if done:
            return
        rows, carried = continue_totals(lines, last)
        self.tables.append(self.table, batch_id, rows.withColumn("transaction_time", F.current_timestamp()),
                           checked=True, **carried)


class DatabaseWriter:
    """Writes each batch of lines to all three result tables in one transaction.

    ``database`` is a ``JdbcTables`` or a ``FolderDatabase``. Totals are written as
    all-time values, so they overwrite, and only for the keys that a batch changes.
    """

    def __init__(self, database):
        self.database = database

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        done, last = self.database.batch_state("total_revenue", batch_id)
        if done:
            return
        history, carried = continue_totals(lines, last)
        totals = {"product_sales": product_updates(lines), "store_sales": store_updates(lines)}
        self.database.write_batch(batch_id, history, {
            table: self._all_time(rows, table) for table, rows in totals.items()}, **carried)

    def _all_time(self, rows: DataFrame, table: str) -> DataFrame:
        key, name = KEYS[table]
        stored = self.database.read(table).select(
            F.col(key).alias("_key"), F.col("quantity").alias("_quantity"), F.col("revenue").alias("_revenue"))
        return rows.join(stored, F.col(key) == F.col("_key"), "left").select(
            key, *([name] if name else []),
            (F.col("quantity") + F.coalesce("_quantity", F.lit(0))).alias("quantity"),
            (F.col("amount") + F.coalesce(F.col("_revenue").cast(money_type()), F.lit(0))).cast(money_type()).alias("amount"))


COUNTS_SCHEMA = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("key_id", T.StringType()),
    T.StructField("sales", T.LongType()),
])


class CountsWriter:
    """Keeps how many sales each product and each store has had."""

    def __init__(self, tables: FolderTables, table: str = "sale_counts"):
        self.tables, self.table = tables, table

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        if self.tables.is_committed(self.table, batch_id):
            return
        keys = F.array(*(F.struct(F.lit(result).alias("result"), F.col(key).alias("key_id"))
                         for result, key in (("product", "product_id"), ("store", "store_id"))))
        new = lines.select(F.explode(keys).alias("k")).groupBy("k.result", "k.key_id").agg(F.count("*").alias("sales"))
        counts = self.tables.read(self.table, COUNTS_SCHEMA, before=batch_id).unionByName(new)
        self.tables.replace(self.table, batch_id, counts.groupBy("result", "key_id").agg(F.sum("sales").alias("sales")),
                            checked=True)


RESULT_TABLES = {"total": "total_revenue", "product": "product_sales", "store": "store_sales", "counts": "sale_counts"}
"""The table that holds each result of the sales job."""


def result_writers(tables, results) -> list[tuple]:
    """Per result: what it takes from a batch of lines, and its writer."""
    if hasattr(tables, "write_batch"):  # a database takes all results at once
        return [(lambda lines: lines, DatabaseWriter(tables))]
    writers = {
        "total": (lambda lines: lines, HistoryWriter(tables)),
        "product": (product_updates, KeyedTotalsWriter(tables, "product_sales", "product_id", "product_name", add=True)),
        "store": (store_updates, KeyedTotalsWriter(tables, "store_sales", "store_id", add=True)),
        "counts": (lambda lines: lines, CountsWriter(tables)),
    }
    return [writers[result] for result in results]


class SalesWriter:
    """Feeds the result tables and the quarantine folder from one decoding of each batch.

    A database (see ``DatabaseWriter``) gets all results of a batch in one transaction.
    With ``on_invalid="fail"`` a batch with a rejected message stops the stream
    before anything of it is written.
    """

    def __init__(self, tables: FolderTables, results=("total", "product", "store"),
                 on_invalid: str = "quarantine", quarantine: str | None = None):
        self.on_invalid, self.quarantine = on_invalid, quarantine
        self.writers = result_writers(tables, results)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(messages).persist()
        try:
            if self.on_invalid == "fail":
                fail_on_rejected(parsed)
            elif self.quarantine:
                rejected_messages(parsed).write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
            lines = sales_lines(parsed.filter(F.col("outcome") == ACCEPTED), order=TOPIC_ORDER)
            for totals, write in self.writers:
                write(totals(lines), batch_id)
        finally:
            parsed.unpersist()


def _state_schema(key: str, name: str | None) -> T.StructType:
    fields = [T.StructField(key, T.StringType()), T.StructField("seq", T.LongType()),
              T.StructField("quantity", T.LongType()), T.StructField("amount", money_type())]
    if name:
        fields.append(T.StructField(name, T.StringType()))
    return T.StructType(fields)


class ChangeLogWriter:
    """Appends per-key running totals, carrying each key's state across batches.

    The state (per key: seq, quantity, amount and first name) is a keyed
    snapshot committed before the batch's change-log rows, and every batch
    reads the state committed before it.
    """

    def __init__(self, tables: FolderTables, table: str, key: str, name: str | None = None):
        self.tables, self.table, self.key, self.name = tables, table, key, name
        self.state_table = f"{table}_state"
        self.state_schema = _state_schema(key, name)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        if self.tables.is_committed(self.table, batch_id):
            return
        key, name = self.key, self.name
        state = self.tables.read(self.state_table, self.state_schema, before=batch_id)
        batch_totals = lines.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("amount").alias("a"),
            *([first_seen(name).alias(name)] if name else []))
        s, b = state.alias("s"), batch_totals.alias("b")
        merged = s.join(b, F.col(f"s.{key}") == F.col(f"b.{key}"), "full_outer")
        new_state = merged.select(
            F.coalesce(F.col(f"s.{key}"), F.col(f"b.{key}")).alias(key),
            (F.coalesce(F.col("s.seq"), F.lit(0)) + F.coalesce(F.col("b.n"), F.lit(0))).alias("seq"),
            (F.coalesce(F.col("s.quantity"), F.lit(0)) + F.coalesce(F.col("b.q"), F.lit(0)))
            .alias("quantity"),
            (F.coalesce(F.col("s.amount"), F.lit(0)) + F.coalesce(F.col("b.a"), F.lit(0)))
            .cast(money_type()).alias("amount"),
            *([F.when(F.col(f"s.{key}").isNotNull(), F.col(f"s.{name}"))
               .otherwise(F.col(f"b.{name}")).alias(name)] if name else []))
        self.tables.replace(self.state_table, batch_id, new_state)

        names = batch_totals.select(key, name) if name else None
        running = running_totals(lines, (key,), names=names).alias("r")
        carried = running.join(state.alias("s"), F.col(f"r.{key}") == F.col(f"s.{key}"), "left")
        known = F.col(f"s.{key}").isNotNull()
        cols = [F.col(f"r.{key}").alias(key),
                (F.col("r.seq") + F.coalesce(F.col("s.seq"), F.lit(0))).alias("seq")]
        if name:
            cols.append(F.when(known, F.col(f"s.{name}")).otherwise(F.col(f"r.{name}")).alias(name))
        cols += [(F.col("r.quantity") + F.coalesce(F.col("s.quantity"), F.lit(0)))
                 .cast("bigint").alias("quantity"),
                 to_revenue(F.col("r.amount") + F.coalesce(F.col("s.amount"), F.lit(0)))
                 .alias("revenue")]
        self.tables.append(self.table, batch_id, carried.select(*cols))
