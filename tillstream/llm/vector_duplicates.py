"""Near-duplicate vectors by a flat proximity graph.

The distinct vectors are dealt to overlapping clusters. Each cluster builds
adjacency lists by robust pruning, and the lists of a vector from all its
clusters are united. Every vector then searches the graph of each of its
clusters from a medoid: first greedily, then in a range that grows for as long
as the vectors at its edge are near enough. Two vectors meet if they have any
cluster in common, and are counted in the first one. Links are verified by the
cosine in double precision, and the recall is audited against exact counts; if
it is too low, the clusters overlap more.

A graph search can miss links, so an exact check follows: blocks of all vectors
are compared with each other, which completes the counts and ties the groups that
the search left apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrow import importable, map_batches
from tillstream.llm.components import least_reachable
from tillstream.llm.vectors import as_matrix, packed_vectors, sample_rows
from tillstream.session import reliable_checkpoint

CLUSTER = 1200
"""Vectors that a cluster, or a part of a crowded one, should hold."""

MOST_CENTRES = 4096
"""Centres that every task knows; beyond them clusters are split into parts."""

NEAR, RING = 14, 4
"""Pruned and long-range neighbours in an adjacency list."""

AUDITED = 200
"""Vectors with links that an audit wants."""

MOST_COMPARED = 16_384
"""Vectors that an audit compares with all others to find them."""

FEWEST_PARTS, PART = 8, 50_000
"""Parts for the exact check, and the vectors that one of them should hold; a task has two."""


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; zero rows become non-finite."""
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def pruned_lists(rows: np.ndarray, slack: float = 1.2) -> np.ndarray:
    """Robust pruning: of the nearest rows, those not reached more closely over a chosen one.

    A few random rings through all rows keep the graph connected. A row that
    has fewer neighbours repeats one.
    """
    count = len(rows)
    some = np.random.default_rng(count)
    rings = np.empty((count, RING), np.int64)
    for i in range(RING):
        order = some.permutation(count)
        rings[order, i] = np.roll(order, 1)
    if count <= 2:
        return rings
    cosines = rows @ rows.T
    np.fill_diagonal(cosines, -np.inf)
    width = min(count - 1, 3 * NEAR)
    near = np.argpartition(-cosines, width - 1, axis=1)[:, :width]
    line = np.arange(count)
    chord = np.sqrt(np.maximum(0, 2 - 2 * cosines[line[:, None], near]))
    open_, lists = chord.copy(), []
    for _ in range(min(NEAR, width)):
        pick = open_.argmin(1)
        chosen = np.where(np.isfinite(open_[line, pick]), near[line, pick], rings[:, 0])
        lists.append(chosen)
        between = np.sqrt(np.maximum(0, 2 - 2 * np.minimum(1, cosines[chosen[:, None], near])))
        open_[slack * between <= chord] = np.inf
        open_[line, pick] = np.inf
    return np.column_stack([*lists, rings])


def range_search(rows: np.ndarray, lists: np.ndarray, queries: np.ndarray, least: float,
                 beam: int = 12, at_once: int = 4) -> np.ndarray:
    """Which rows each query reaches in the graph with a cosine of ``least`` or more (0/1 matrix)."""
    count, line = len(rows), np.arange(len(queries))
    medoid = int((rows @ rows.mean(0)).argmax())
    cosines = np.full((len(queries), count), -np.inf)
    open_ = cosines.copy()
    cosines[:, medoid] = open_[:, medoid] = np.einsum("ij,j->i", queries, rows[medoid])
    active = line
    beam, at_once = min(beam, count), min(at_once, count)
    while len(active):
        part = open_[active]
        best = np.argpartition(-part, at_once - 1, axis=1)[:, :at_once]
        value = np.take_along_axis(part, best, 1)
        edge = np.minimum(-np.partition(-cosines[active], beam - 1, axis=1)[:, beam - 1], least)
        expand = (value > -np.inf) & (value >= edge[:, None])
        who, which = np.nonzero(expand)
        node, query = best[who, which], active[who]
        open_[query, node] = -np.inf
        query, node = np.repeat(query, lists.shape[1]), lists[node].ravel()
        pair = np.unique(query[node >= 0] * count + node[node >= 0])
        query, node = np.divmod(pair, count)
        new = cosines[query, node] == -np.inf
        query, node = query[new], node[new]
        found = np.einsum("ij,ij->i", queries[query], rows[node])
        cosines[query, node] = open_[query, node] = found
        active = active[expand.any(1)]
    return cosines >= least


def _cells(packed: DataFrame, length: int, overlap: int, count: int) -> DataFrame:
    """Vectors once for each of their clusters, with all of them in ``cells``."""
    spark = packed.sparkSession
    centres = sample_rows(packed, length, min(MOST_CENTRES, max(1, count // CLUSTER)))[1]
    sent = spark.sparkContext.broadcast(centres)
    overlap = min(overlap, len(centres))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argsort(-(as_matrix(batch.column(1).to_pylist(), length) @ sent.value.T),
                              axis=1, kind="stable")[:, :overlap]
            row = np.repeat(np.arange(len(near)), overlap)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(row)), "vector": batch.column(1).take(pa.array(row)),
                "copies": batch.column(2).take(pa.array(row)), "cluster": near.ravel(),
                "cells": pa.array(list(near[row]), pa.list_(pa.int64()))})

    return reliable_checkpoint(
        map_batches(packed, assign, "id long, vector binary, copies long, cluster long, cells array<long>"),
        "vector-cells")


def _links(packed: DataFrame, length: int, least: float, overlap: int, count: int) -> DataFrame:
    """``id``, ``links`` (copies counted) and ``tied`` (an id of the same component) by graph search."""
    importable(packed.sparkSession)
    cells = _cells(packed, length, overlap, count)
    # A crowded cluster is split into parts, and each part of its vectors searches
    # every other part: no task holds more than two parts.
    sizes = cells.groupBy("cluster").agg(F.ceil(F.count("*") / (2.0 * CLUSTER)).alias("parts"))
    members = cells.join(F.broadcast(sizes), "cluster").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        lists = pruned_lists(as_matrix(group["vector"], length))
        return pd.DataFrame({"id": ids, "near": list(ids[lists])})

    graph = (members.groupBy("cluster", "part").applyInPandas(build, "id long, near array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    steps = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    listed = members.join(graph, "id")
    stored = listed.select("cluster", F.explode(steps).alias("asking"), F.col("part").alias("asked"), "id",
                           "vector", "copies", "cells", "near", F.lit(False).alias("query"))
    asking = members.select(
        "cluster", F.col("part").alias("asking"), F.explode(steps).alias("asked"), "id", "vector", "copies", "cells",
        F.lit(None).cast("array<long>").alias("near"), F.lit(True).alias("query"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        own, ask = group[~group["query"]], group[group["query"]]
        if not len(own) or not len(ask):
            return pd.DataFrame({"id": [], "links": [], "tied": []})
        ids, order = own["id"].to_numpy(), np.argsort(own["id"].to_numpy())
        lengths = own["near"].str.len().to_numpy()
        flat = np.concatenate(own["near"].to_numpy())
        place = order[np.searchsorted(ids[order], flat).clip(0, len(ids) - 1)]
        lists = np.full((len(ids), lengths.max()), -1)
        lists[np.arange(lengths.max()) < lengths[:, None]] = np.where(ids[place] == flat, place, -1)
        rows, queries = as_matrix(own["vector"], length), as_matrix(ask["vector"], length)
        copies, asked = own["copies"].to_numpy(), ask["id"].to_numpy()
        cluster, theirs, mine = group["cluster"].iloc[0], np.stack(own["cells"]), np.stack(ask["cells"])
        links, tied = np.zeros(len(ask), np.int64), asked.copy()
        ties = []
        for at in range(0, len(ask), 256):
            part = slice(at, at + 256)
            near = range_search(rows, lists, queries[part], least) & (ids != asked[part][:, None])
            who, which = np.nonzero(near)
            meet = np.full(len(who), np.iinfo(np.int64).max)  # the first cluster that both are in
            for cell in mine[part].T:
                both = (theirs[which] == cell[who][:, None]).any(1)
                meet[both] = np.minimum(meet[both], cell[who[both]])
            here = meet == cluster
            links[part] = np.bincount(who[here], copies[which[here]], len(near))
            # one link to the least id found, and one between each id found and
            # the least, tie the same component as all pairs would
            found = near.any(1)
            tied[part][found] = np.where(near[found], ids, np.iinfo(np.int64).max).min(1)
            hub = np.where(near, tied[part][:, None], np.iinfo(np.int64).max).min(0)
            ties.append(np.column_stack([ids, hub])[near.any(0)])
        more = np.concatenate(ties)
        return pd.DataFrame({"id": np.append(asked, more[:, 0]), "tied": np.append(tied, more[:, 1]),
                             "links": np.append(links, np.zeros(len(more), np.int64))})

    return reliable_checkpoint(
        stored.unionByName(asking).groupBy("cluster", "asking", "asked")
        .applyInPandas(search, "id long, links long, tied long"), "vector-links")


def _exact_links(packed: DataFrame, length: int, least: float, size: int) -> dict[int, int]:
    """Links of ``size`` vectors, counted over all rows; vectors without any are left out."""
    ids, rows = sample_rows(packed, length, size)
    sent = packed.sparkSession.sparkContext.broadcast((ids, rows))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = sent.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                near = as_matrix(part.column(1).to_pylist(), length) @ rows.T >= least
                own, other = np.nonzero(near)
                apart = part.column(0).to_numpy()[own] != ids[other]
                np.add.at(total, other[apart], part.column(2).to_numpy()[own[apart]])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": ids[some], "n": total[some]})

    found = map_batches(packed, count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r["id"]: r["n"] for r in found.collect()}


def audit_recall(packed: DataFrame, links: DataFrame, length: int, least: float) -> float:
    """Share of a vector's links that the search found, on average over vectors with links.

    Compares more and more vectors with all others until ``AUDITED`` of them
    have links, or ``MOST_COMPARED`` are compared. Each vector weighs the same,
    however many links it has. Without any link among them the result is 1: then
    fewer than about one vector in 5,000 has links.
    """
    size = 1024
    exact = _exact_links(packed, length, least, size)
    while len(exact) < AUDITED and size < MOST_COMPARED:
        size *= 4
        exact = _exact_links(packed, length, least, size)
    found = {r["id"]: r["n"] for r in links.where(F.col("id").isin([*exact])).groupBy("id").agg(
        F.sum("links").alias("n")).collect()}
    return float(np.mean([found.get(i, 0) / n for i, n in exact.items()])) if exact else 1.0


def complete_links(packed: DataFrame, groups: DataFrame, length: int, least: float, count: int) -> DataFrame:
    """Every link between vectors: ``id``, ``links`` (copies counted) and ``a``, ``b``, ids that the groups left apart.

    ``groups`` has the ``component_id`` of each ``id`` that a search has linked. A row
    holds either a count or two groups to tie. Each pair of vectors is compared once.
    """
    parts = max(FEWEST_PARTS, -(-count // PART))
    part, other = F.pmod(F.xxhash64("vector"), F.lit(parts)), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = (packed.join(groups, "id", "left")
             .select("id", "vector", "copies", F.coalesce("component_id", "id").alias("component"),
                     part.cast("int").alias("part"), other.alias("other"))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .drop("other").repartition(parts * (parts + 1) // 2, "low", "high"))

    def compare(group: pa.Table) -> pa.Table:
        ids, copies, component, part = (group[c].to_numpy() for c in ("id", "copies", "component", "part"))
        rows = as_matrix(group["vector"].to_pylist(), length)
        links, ties = np.zeros(len(ids), np.int64), set()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        own, others, same = np.flatnonzero(part == low), np.flatnonzero(part == high), low == high
        for at in range(0, len(own), 512):
            a = own[at:at + 512]
            for start in range(at if same else 0, len(others), 4096):
                b = others[start:start + 4096]
                who, which = np.nonzero(rows[a] @ rows[b].T >= least)
                who, which = a[who], b[which]
                once = (ids[who] != ids[which]) & ((who < which) | (not same))
                who, which = who[once], which[once]
                np.add.at(links, who, copies[which])
                np.add.at(links, which, copies[who])
                apart = component[who] != component[which]
                ties.update(zip(component[who[apart]].tolist(), component[which[apart]].tolist(), strict=True))
        some = np.flatnonzero(links)
        a, b = (np.array([t[i] for t in ties], np.int64) for i in (0, 1))
        return pa.table({
            "id": pa.chunked_array([pa.array(ids[some]), pa.nulls(len(a), pa.int64())]),
            "links": pa.chunked_array([pa.array(links[some]), pa.nulls(len(a), pa.int64())]),
            "a": pa.chunked_array([pa.nulls(len(some), pa.int64()), pa.array(a)]),
            "b": pa.chunked_array([pa.nulls(len(some), pa.int64()), pa.array(b)])})

    return reliable_checkpoint(
        dealt.groupBy("low", "high").applyInArrow(compare, "id long, links long, a long, b long"), "vector-all-links")


def link_vectors(df: DataFrame, least: float = 0.95, overlap: int = 3, wanted_recall: float = 0.97,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``least`` or more; one row for each row of ``df``.

    Returns the id, ``n_links`` (other vectors linked), ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether that is its own).
    Equal vectors are linked and searched for once. Null, zero, non-finite or
    unusually long vectors link with nothing. Ids are taken as unique; rows that
    repeat an id are counted as copies of one another.
    """
    vectors, length = packed_vectors(df, unit, id_column, vector_column)
    ids = df.select(F.col(id_column).alias("id"))
    vectors = reliable_checkpoint(vectors, "vectors")
    distinct = reliable_checkpoint(
        vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("id", "vector", "copies"), "vectors-distinct")
    count = distinct.count()
    if not count:
        return ids.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                          F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    while True:
        links = _links(distinct, length, least, overlap, count)
        if overlap >= min(MOST_CENTRES, count // CLUSTER) or audit_recall(
                distinct, links, length, least) >= wanted_recall:
            break
        overlap *= 2
    tied = links.select(F.col("id").alias("a"), F.col("tied").alias("b"))
    links = complete_links(distinct, least_reachable(tied), length, least, count)
    groups = least_reachable(tied.unionByName(links.where("a is not null").select("a", "b")))
    totals = links.where("id is not null").groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    firsts = distinct.join(totals, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "id").alias("component"))
    found = vectors.join(firsts, "vector").select("id", "links", "component")
    return ids.join(found, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))
