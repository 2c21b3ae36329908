"""Running totals in arrival order: the revenue history and per-key change logs.

The streaming job emits its accumulator after every event, so its output is
the frame ``ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW`` in arrival
order, overall (the revenue history) or per product or store (the change
logs behind the upserts).

A plain window would send every row of the overall history, or of a hot
store, to one task. Instead this is a bucketed prefix sum:

1. Copies of a message (rows tied on the arrival key, which are identical)
   collapse into one row with a copy count, with map-side partial
   aggregation, so a large group of copies is never one task's work.
2. The collapsed rows are range-partitioned on (key, arrival order) into
   buckets of balanced size and materialised in the checkpoint folder, which
   fixes each row's bucket number and cuts lineage.
3. A window per (bucket, key) gives running sums inside a bucket; a small
   table of bucket totals gives, per key, the sum of all earlier buckets
   (its size is bounded by buckets + keys, and the join strategy is left to
   adaptive execution, which broadcasts it only when its measured size is
   small).
4. Each collapsed row expands back to its copies; very large copy groups are
   split into chunks spread over tasks before expanding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import to_revenue
from tillstream.functions.ordering import LINE_ORDER
from tillstream.operators.totals import product_first_name
from tillstream.session import reliable_checkpoint

# Copies expanded by one task at most; larger copy groups are split.
COPY_CHUNK = 100_000

# Lines per bucket at most, on average: a bucket is one task's sort.
ROWS_PER_BUCKET = 2_000_000


def bucket_count(lines: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET, rows: int | None = None) -> int:
    """Buckets that keep every task busy and no bucket larger than asked for; counts unless ``rows`` are known."""
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, tasks, -(-(lines.count() if rows is None else rows) // rows_per_bucket))


def running_totals(lines: DataFrame, keys: tuple[str, ...] = (),
                   order: tuple[str, ...] = LINE_ORDER,
                   names: DataFrame | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Cumulative quantity and amount after each line, overall or per key.

    ``lines`` needs the ``keys``, the ``order`` columns, ``quantity`` and
    ``amount`` (see ``operators.lines.sales_lines``). Returns one row per
    input line: the keys, the order columns, ``seq`` (1-based position
    within the key, or overall), and cumulative ``quantity`` and ``amount``.
    ``names``, a DataFrame keyed by ``keys``, is joined onto the result
    through the small per-bucket table rather than the event rows.
    """
    keys = tuple(keys)
    order = tuple(order)
    n_buckets = buckets or bucket_count(lines)

    collapsed = (lines.groupBy(*keys, *order)
                 .agg(F.count(F.lit(1)).alias("_n"),
                      F.max("quantity").alias("_q"),
                      F.max("amount").alias("_a")))
    ranged = (collapsed.repartitionByRange(n_buckets, *keys, *order)
              .withColumn("_b", F.spark_partition_id()))
    ranged = reliable_checkpoint(ranged)

    n_q = F.col("_n") * F.col("_q")
    n_a = F.col("_n") * F.col("_a")
    inside = Window.partitionBy("_b", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = ranged.select(
        "_b", *keys, *order, "_n", "_q", "_a",
        (F.sum("_n").over(inside) - F.col("_n")).alias("_cn"),
        (F.sum(n_q).over(inside) - n_q).alias("_cq"),
        (F.sum(n_a).over(inside) - n_a).alias("_ca"))

    bucket_totals = ranged.groupBy("_b", *keys).agg(
        F.sum("_n").alias("_bn"), F.sum(n_q).alias("_bq"), F.sum(n_a).alias("_ba"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = bucket_totals.select(
        "_b", *keys,
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_pn"),
        F.coalesce(F.sum("_bq").over(earlier), F.lit(0)).alias("_pq"),
        F.coalesce(F.sum("_ba").over(earlier), F.lit(0)).alias("_pa"))
    if names is not None:
        prefix = prefix.join(names, list(keys), "left")

    joined = within.join(prefix, ["_b", *keys])
    base = joined.select(
        *[c for c in joined.columns if c not in ("_cn", "_cq", "_ca", "_pn", "_pq", "_pa")],
        (F.col("_pn") + F.col("_cn")).alias("_sn"),
        (F.col("_pq") + F.col("_cq")).alias("_sq"),
        (F.col("_pa") + F.col("_ca")).alias("_sa"))

    few = base.filter(F.col("_n") <= COPY_CHUNK).withColumn(
        "_j", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
    largest = ranged.agg(F.max("_n")).collect()[0][0] or 0
    if largest <= COPY_CHUNK:
        expanded = few
    else:
        expanded = few.unionByName(_expand_large(base, n_buckets))

    extra = [c for c in expanded.columns
             if c not in set(keys) | set(order) and not c.startswith("_")]
    return expanded.select(
        *keys, *order,
        (F.col("_sn") + F.col("_j")).alias("seq"),
        (F.col("_sq") + F.col("_j") * F.col("_q")).alias("quantity"),
        (F.col("_sa") + F.col("_j") * F.col("_a")).alias("amount"),
        *extra)


def _expand_large(base: DataFrame, n_buckets: int) -> DataFrame:
    """Rows of copy groups above COPY_CHUNK, expanded in chunks spread over tasks."""
    return (base.filter(F.col("_n") > COPY_CHUNK)
            .withColumn("_c", F.explode(F.sequence(
                F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / COPY_CHUNK).cast("bigint"))))
            .repartition(n_buckets)
            .withColumn("_j", F.explode(F.sequence(
                F.col("_c") * COPY_CHUNK + 1,
                F.least(F.col("_n"), (F.col("_c") + 1) * COPY_CHUNK))))
            .drop("_c"))


def revenue_history(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """The revenue history: id (arrival position), cumulative revenue and quantity.

    Keeps the arrival columns so callers can continue or order the history.
    """
    out = running_totals(lines, (), buckets=buckets)
    return out.select(F.col("seq").alias("id"), to_revenue("amount").alias("revenue"),
                      "quantity", *LINE_ORDER, "amount")


def product_change_log(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per product, after each counted sale: seq, first name, running totals."""
    names = product_first_name(lines)
    out = running_totals(lines, ("product_id",), names=names, buckets=buckets)
    return out.select("product_id", "seq", "product_name", "quantity",
                      to_revenue("amount").alias("revenue"), *LINE_ORDER, "amount")


def store_change_log(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per store, after each counted sale: seq and running totals."""
    out = running_totals(lines, ("store_id",), buckets=buckets)
    return out.select("store_id", "seq", "quantity",
                      to_revenue("amount").alias("revenue"), *LINE_ORDER, "amount")
