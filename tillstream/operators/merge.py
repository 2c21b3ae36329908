"""Set-based merges of new totals into stored result tables.

These are the batch forms of the sinks: upserting absolute totals, folding
increments into stored totals, and appending running totals after a stored
history. Each returns the table (or the appended rows) as a DataFrame; the
writers in ``sources.store`` and ``sources.jdbc`` commit them.

Stored and incoming tables are keyed (one row per product or store), so the
merges are shuffle joins of key-sized tables, never of events. Stored rows
with a null key never match and stay as they are. Fresh ids continue after
the largest stored id, unique and increasing, with gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import money_type, to_revenue


def _max_id(stored: DataFrame) -> int:
    row = stored.agg(F.max("id").alias("m")).collect()[0]
    return int(row["m"] or 0)


def _fresh_ids(base: int):
    return F.lit(base + 1) + F.monotonically_increasing_id()


def upsert_totals(stored: DataFrame, incoming: DataFrame, key: str,
                  name: str | None = None, add: bool = False) -> DataFrame:
    """Merge per-key totals into a stored totals table.

    ``incoming`` has ``key``, ``quantity``, ``amount`` (exact decimal) and,
    for products, ``name``. With ``add=False`` incoming totals overwrite the
    stored ones (absolute totals, so merging the same batch twice equals once);
    with ``add=True`` they are added (folding new events into stored totals).
    A stored row keeps its id and its name, even a null one; a new key gets a
    fresh id and the incoming name. Changed rows get the write time.
    """
    base = _max_id(stored)
    s = stored.alias("s")
    i = incoming.alias("i")
    joined = s.join(i, F.col(f"s.{key}") == F.col(f"i.{key}"), "full_outer")
    hit = F.col(f"i.{key}").isNotNull()
    is_new = hit & F.col("s.id").isNull()
    stored_amount = F.col("s.revenue").cast(money_type())
    if add:
        amount = F.coalesce(stored_amount, F.lit(0).cast(money_type())) + F.col("i.amount")
        quantity = F.coalesce(F.col("s.quantity"), F.lit(0)) + F.col("i.quantity")
    else:
        amount = F.col("i.amount")
        quantity = F.col("i.quantity")
    cols = [
        F.when(is_new, _fresh_ids(base)).otherwise(F.col("s.id")).alias("id"),
        F.coalesce(F.col(f"s.{key}"), F.col(f"i.{key}")).alias(key),
    ]
    if name is not None:
        cols.append(F.when(is_new, F.col(f"i.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
    cols += [
        F.when(hit, quantity).otherwise(F.col("s.quantity")).cast("bigint").alias("quantity"),
        F.when(hit, to_revenue(amount)).otherwise(F.col("s.revenue")).alias("revenue"),
        F.when(hit, F.current_timestamp()).otherwise(F.col("s.transaction_time"))
        .alias("transaction_time"),
    ]
    return joined.select(*cols)


def history_base(history: DataFrame) -> tuple[int, float, int]:
    """(id, revenue, quantity) of the stored history row with the largest id.

    (0, 0.0, 0) for an empty history. One row reaches the driver.
    """
    row = history.agg(F.max_by(F.struct("id", "revenue", "quantity"), F.col("id")).alias("b")) \
        .collect()[0]["b"]
    if row is None:
        return 0, 0.0, 0
    return int(row["id"]), float(row["revenue"] or 0.0), int(row["quantity"] or 0)


def continue_history(running: DataFrame, base: tuple[int, float, int]) -> DataFrame:
    """Running totals (``seq``, ``quantity``, ``amount``) continued after ``base``."""
    base_id, base_revenue, base_quantity = base
    base_amount = F.lit(repr(base_revenue)).cast(money_type())
    return running.select(
        (F.col("seq") + F.lit(base_id)).alias("id"),
        to_revenue(F.col("amount") + base_amount).alias("revenue"),
        (F.col("quantity") + F.lit(base_quantity)).cast("bigint").alias("quantity"))
