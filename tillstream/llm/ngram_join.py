"""Join texts whose sets of word n-grams are similar, by a prefix-tree join.

All n-grams have one global order, rare ones first. Two sets can only be
similar enough if they share several of their first n-grams, so these prefixes
find the candidates. A text with too few n-grams there that other texts have too is
similar to none, so passages that otherwise different texts quote bring no candidates.
Verification walks through the candidates' ordered sets as
through a trie: sets with a common beginning share the overlap counted so far,
and a branch is left as soon as what remains cannot reach the threshold.

Only groups are wanted, not all pairs. Each text is first compared with a hub
among its candidates, the one with the fewest n-grams of its own, which ties most
of a family of copies together with one comparison per text. Where different
groups still meet, texts are described by how they differ from the hub they meet
at. Two texts that differ from it in unrelated ways are less similar to each other
than to the hub, so a text that the hub does not hold can only be linked with one
that shares enough of its differences. Those differences are searched as the
n-grams were, and no link between groups is lost.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrow import importable, map_batches
from tillstream.llm.components import least_reachable
from tillstream.session import reliable_checkpoint

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
COUNTERS = 1 << 20
"""Counters that n-grams share to estimate how common they are; the size of the broadcast."""

PARTS = 32
"""Pieces in which tasks hand over their counters."""

SHARED_PERCENT = 10
"""First n-grams that similar texts must share, as a part of the smaller text's set."""

MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words stand between ASCII white space, with A-Z in lower case. A text with
    fewer than ``n`` words has one n-gram, the whole sequence; one without words
    has none.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ keys[i:len(words) - width + 1 + i]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def prefix_length(size: int, percent: int) -> int:
    """How many n-grams of a set, in global order, decide whether it has candidates.

    Similar sets share ``percent`` of the larger one or more, so they have one of their first
    size - needed + 1 n-grams in common, and k of them if both prefixes are k - 1 longer.
    """
    return size - -(-percent * size // 100) + max(1, size * SHARED_PERCENT // 100)


def _texts(batches: Iterable[pa.RecordBatch], step: int = 1024) -> Iterator[tuple[list, list]]:
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def _describe(texts: DataFrame, n: int) -> DataFrame:
    """A row for each text (``id``, ``size``, ``print``), and rows with the tasks' counters."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("print", pa.binary()),
                            ("part", pa.int32()), ("counts", pa.binary())])
        for ids, found in _texts(batches):
            sets = [ngram_set(t, n) for t in found]
            counters += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64),
                                    minlength=COUNTERS)
            none = [None] * len(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(none, pa.int32()), pa.array(none, pa.binary())], schema=schema)
        if counters.any():
            for i, part in enumerate(np.split(counters.astype(np.int32), PARTS)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([None], pa.binary()),
                    pa.array([i], pa.int32()), pa.array([part.tobytes()])], schema=schema)

    return reliable_checkpoint(
        map_batches(texts, run, "id long, size long, print binary, part int, counts binary"), "ngram-texts")


def _common(described: DataFrame) -> np.ndarray:
    """The tasks' counters, added up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        for part, total in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [total.tobytes()]})

    rows = map_batches(described.where("part is not null").select("part", "counts").repartition(PARTS, "part"),
                       run, "part int, counts binary").collect()
    total = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    for row in rows:
        total[row["part"]] += np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def overlap_reached(probe: np.ndarray, sets: list[np.ndarray], needed: list[int]) -> list[bool]:
    """Whether each set shares as many values with ``probe`` as it needs.

    ``sets`` are in lexicographic order of their globally ordered values, which
    makes them a trie: a set starts from what its common beginning with the set
    before it has shared with the probe, and a branch that cannot reach the
    number needed is not walked to its end.
    """
    probe = np.sort(probe)
    before, shared = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    out = []
    for values, need in zip(sets, needed, strict=True):
        most = min(len(shared) - 1, len(values))
        differs = before[:most] != values[:most]
        depth = int(differs.argmax()) if differs.any() else most
        shared = shared[:depth + 1]
        while depth < len(values) and shared[-1] + len(values) - depth >= need > shared[-1]:
            piece = values[depth:depth + 256]
            place = np.searchsorted(probe, piece).clip(0, len(probe) - 1)
            shared = np.append(shared, shared[-1] + np.cumsum(probe[place] == piece))
            depth += len(piece)
        out.append(bool(shared[-1] >= need))
        before = values
    return out


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    joined = (pairs.join(sets.select(F.col("id").alias("b"), F.col("set").alias("probe")), "b")
              .join(sets.select(F.col("id").alias("a"), "set"), "a"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({c: batch.column(i).to_pylist() for i, c in enumerate(("a", "b", "set", "probe"))})
            for b, group in rows.groupby("b"):
                values = [np.frombuffer(s, np.uint64) for s in group["set"]]
                order = sorted(range(len(values)), key=lambda i, v=values: v[i][:64].tolist())
                values, a = [values[i] for i in order], group["a"].to_numpy()[order]
                probe = np.frombuffer(group["probe"].iloc[0], np.uint64)
                # 100 * shared >= percent * (all - shared)
                need = [-(-percent * (len(v) + len(probe)) // (100 + percent)) for v in values]
                a = a[overlap_reached(probe, values, need)]
                yield pa.RecordBatch.from_pydict({"a": a, "b": np.full(len(a), b)})

    return reliable_checkpoint(map_batches(joined.select("a", "b", "set", "probe"), run, "a long, b long"),
                               "ngram-links")


def differences(values: np.ndarray, hub: np.ndarray, percent: int) -> tuple[bool, np.ndarray]:
    """Whether a set is linked with a hub, and the first of its differences from it.

    Both sets are in global order. With A n-grams added to the hub's H and M
    missing, a set weighs W = percent * A + 100 * M and is linked if W is at most
    C = (100 - percent) * H. Two sets are similar enough if they share
    (W1 + W2 - C) / (100 + percent) differences. That is over W / (100 + percent)
    for a set whose partner is not linked with the hub, and at least (W - C) / 100
    for one that is not linked itself, so one of the first differences is common.
    """
    added = values[~np.isin(values, hub, assume_unique=True)]
    missing = hub[~np.isin(hub, values, assume_unique=True)]
    weight, most = percent * len(added) + 100 * len(missing), (100 - percent) * len(hub)
    linked = weight <= most
    needed = weight // (100 + percent) + 1 if linked else max(1, -((most - weight) // 100))
    # what most texts have, few lack: rare differences stand first
    found = np.concatenate([added, ~missing[::-1]])
    return linked, found[:max(0, len(found) - needed + 1)]


def early_differences(values: np.ndarray, hub: np.ndarray, percent: int) -> int:
    """How many first differences decide whether a set is similar to one that is not linked with the hub.

    Such a pair shares over W / (100 + percent) of its differences, with W as in ``differences``.
    """
    common = len(np.intersect1d(values, hub, assume_unique=True))
    added, missing = len(values) - common, len(hub) - common
    return max(0, added + missing - (percent * added + 100 * missing) // (100 + percent))


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For texts ``a`` and hubs ``b``: ``linked``, the first differences, ``keys``, and how many are ``early``."""
    joined = (pairs.join(sets.select(F.col("id").alias("b"), F.col("set").alias("hub")), "b")
              .join(sets.select(F.col("id").alias("a"), "set"), "a"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, keys, early = [], [], []
            for own, hub in zip(batch.column(2), batch.column(3), strict=True):
                both = [np.frombuffer(s.as_buffer(), np.uint64) for s in (own, hub)]
                near, found = differences(*both, percent)
                linked.append(near)
                keys.append(found.view(np.int64))
                early.append(early_differences(*both, percent))
            yield pa.RecordBatch.from_pydict({"a": batch.column(0), "b": batch.column(1), "linked": linked,
                                              "keys": pa.array(keys, pa.list_(pa.int64())),
                                              "early": pa.array(early, pa.int64())})

    return reliable_checkpoint(map_batches(joined.select("a", "b", "set", "hub"), run,
                                           "a long, b long, linked boolean, keys array<long>, early long"),
                               "ngram-differences")


def _with_hubs(keyed: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Texts that meet texts of other groups under a key, with the key's most central text."""
    labelled = keyed.join(groups, "id")
    hubs = labelled.groupBy(*keys).agg(
        F.min("component_id").alias("low"), F.max("component_id").alias("high"),
        F.max(F.struct("central", "id", "size", "component_id")).alias("hub"))
    return labelled.join(hubs.where("low < high").drop("low", "high"), list(keys))


def _regroup(single: DataFrame, links: DataFrame) -> DataFrame:
    return reliable_checkpoint(single.join(least_reachable(links), "id", "left").select(
        "id", "size", "central", F.coalesce("component_id", "id").alias("component_id")), "ngram-groups")


def link_texts(df: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` or more.

    Returns the id, ``n_shingles`` (the size of its set of ``n``-word n-grams) and
    ``component_id``, the smallest id that links reach. Texts without words, null
    ones included, link with nothing. Ids are taken as unique and not null; rows
    that repeat an id are taken as copies where their texts agree.
    """
    spark = importable(df.sparkSession)
    texts = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = _describe(texts, n)
    sizes = described.where("part is null").select("id", "size", "print")
    sent = spark.sparkContext.broadcast(_common(described))
    # equal sets are one text from here on
    first = sizes.where("size > 0").groupBy("print").agg(F.min("id").alias("first"))

    def order(values: np.ndarray) -> np.ndarray:
        return values[np.argsort(sent.value[(values % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")]

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _texts(batches):
            keys = []
            for text in found:
                values = order(ngram_set(text, n))
                keys.append(values[:prefix_length(len(values), percent)].view(np.int64) if len(values) else [])
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()),
                                              "keys": pa.array(keys, pa.list_(pa.int64()))})

    single = reliable_checkpoint(sizes.where("size > 0").groupBy("print").agg(
        F.min("id").alias("id"), F.min("size").alias("size")).select("id", "size"), "ngram-single")
    keyed = (map_batches(texts, prefixes, "id long, keys array<long>").join(single.select("id"), "id")
             .select("id", F.explode("keys").alias("key")))
    # most first n-grams stand in one text only; their table is not kept any longer than needed
    table = f"ngram_keys_{uuid.uuid4().hex}"
    keyed.write.saveAsTable(table)
    keyed = spark.table(table)
    shared = keyed.groupBy("key").agg(F.count("*").alias("texts"))
    # the smallest similar set decides how many of them a text has to share; of the others, the rarest are enough
    least = F.expr(f"greatest(1, (({percent} * size + 99) div 100) * {SHARED_PERCENT} div 100)")
    keyed = reliable_checkpoint(
        keyed.join(shared.where("texts > 1"), "key").groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("texts", "key"))).alias("keys")).join(single, "id")
        .withColumn("spare", F.size("keys") - least).where("spare >= 0")
        .select("id", F.size("keys").alias("shared"),
                F.explode(F.slice("keys", F.lit(1), (F.col("spare") + 1).cast("int"))["key"]).alias("key")),
        "ngram-shared")
    spark.sql(f"DROP TABLE {table}")

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _texts(batches):
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, pa.int64()),
                "set": pa.array([order(ngram_set(t, n)).tobytes() for t in found], pa.binary())})

    # texts with few n-grams of their own are central to their family
    candidates = keyed.groupBy("id").agg(F.max("shared").alias("shared"))
    # bucketed by id, so that no comparison has to move all sets again
    table = f"ngram_sets_{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (map_batches(texts.join(candidates.select("id"), "id"), whole, "id long, set binary").repartition(tasks, "id")
     .dropDuplicates(["id"]).write.bucketBy(tasks, "id").sortBy("id").saveAsTable(table))
    sets = spark.table(table)
    copies = sizes.where("size > 0").join(first, "print").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = copies.where("a <> b")
    similar = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    single = reliable_checkpoint(single.join(candidates, "id").select(
        "id", "size", (F.col("shared") / F.col("size")).alias("central")), "ngram-candidates")
    meeting = _with_hubs(keyed, single.withColumn("component_id", F.col("id")), "key")
    pairs = (meeting.where((F.col("id") != F.col("hub.id")) & similar(F.col("size"), F.col("hub.size")))
             .groupBy(F.col("id").alias("a"), F.col("hub.id").alias("b")).count()
             .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    tied = _verify(pairs, sets, percent)
    groups = _regroup(single, tied)
    # similar sets are of the same or neighbouring sizes on this scale, and meet at hubs of such sizes
    step = F.floor(F.log("size") / (math.log(100 / percent) + 1e-6))
    sized = keyed.join(single.select("id", F.explode(F.array(step, step + 1)).alias("step")), "id")
    compared = _compare(_with_hubs(sized, groups, "key", "step").select(
        F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct(), sets, percent)
    tied = tied.unionByName(compared.where("linked and a <> b").select("a", "b"))
    groups = _regroup(single, tied)
    differing = compared.join(groups.withColumnRenamed("id", "a"), "a").select(
        "a", "b", "linked", "size", "component_id", "early", F.posexplode("keys").alias("place", "key"))
    other = differing.select("b", "key", "place", "early", "linked",
                             *(F.col(c).alias(f"{c}_2") for c in ("a", "size", "component_id")))
    # two texts that are both not linked with their hub share more, so that fewer keys find them
    far, near, early = ~F.col("linked"), F.col("linked"), F.col("place") < F.col("early")
    unused = ("place", "early", "linked")
    pairs = (differing.where(far).drop(*unused).join(other.where(near).drop(*unused), ["b", "key"])
             .unionByName(differing.where(far & early).drop(*unused)
                          .join(other.where(far & early).drop(*unused), ["b", "key"]).where("a < a_2"))
             .where((F.col("component_id") != F.col("component_id_2")) & similar(F.col("size"), F.col("size_2")))
             .select("a", F.col("a_2").alias("b")).distinct())
    links = links.unionByName(tied).unionByName(_verify(pairs, sets, percent))
    spark.sql(f"DROP TABLE {table}")
    groups = least_reachable(links)
    return sizes.select("id", "size").join(groups, "id", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
