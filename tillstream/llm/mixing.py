"""Mix the sources of a corpus to target weights, by the word.

Each document gets a hash-random key. Sorted by it within each source,
distributed prefix sums of the sizes say where the source's budget ends; a
source whose budget exceeds its size is read again from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrow import WORD
from tillstream.session import reliable_checkpoint


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null counts as an empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Share the words of all sources by weight, none above ``most_repeats`` times its size.

    ``sources`` holds one row per source with ``source_size``. Weights go round
    the sources in code-point order, null last. The excess over a source's
    limit is shared again by weight: all sources below their limit get the same
    words per weight, and sorting by limit per weight finds that level.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = (F.row_number().over(order) - 1) % len(weights)
    up = Window.orderBy(F.col("_cap") / F.col("_weight"), "_place")
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("_place", F.row_number().over(order))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("_rest", F.sum("source_size").over(Window.partitionBy())
                    - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_left", F.sum("_weight").over(up.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.col("_rest") / F.col("_left"))
        # the level is right from the first source that it leaves below its limit
        .withColumn("_level", F.first(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"),
                                             F.col("_level")), ignorenulls=True)
                    .over(up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size",
                F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), "_cap")).alias("target"))
    )


def mix_sources(df: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_repeats: int = 3,
                seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Decide how many words of each document enter the mix.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (its source's
    budget) and ``taken`` (words taken, repeats counted). A source's ``taken``
    sum to its target without the fraction: the document where the budget ends
    is taken in part. Empty and null texts have size 0 and give nothing; a null
    source is a source of its own, the last. Repeated ids are cut as documents
    of their own when their texts differ in size; whole copies share one place,
    in any order, so the sums stay the same. The choice depends on seed, id and
    size only, so reruns agree. An empty table gives an empty result.
    """
    sizes = reliable_checkpoint(df.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        count_words(F.col(text_column)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("key")), "mix-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, most_repeats)
    # as many key ranges as documents in each, so neither level of sums grows large
    ranges = max(1, int(sizes.count() ** 0.5))
    sizes = sizes.withColumn("_range", F.floor((F.col("key") / 2.0**64 + 0.5) * ranges))
    sums = sizes.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    plan = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"], "_range", "_start", "source_size", "target")
    inside = (Window.partitionBy("source", "_range").orderBy("key", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sizes.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    budget = F.floor("target")
    part = F.greatest(F.lit(0), F.least(
        "size", budget % F.greatest("source_size", F.lit(1)) - F.col("_start") - F.col("_before")))
    whole = F.floor(budget / F.greatest("source_size", F.lit(1)))
    return placed.join(plan, placed["source"].eqNullSafe(plan["source"])
                       & (placed["_range"] == plan["_range"])).select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (whole * F.col("size") + part).cast("long").alias("taken"))
