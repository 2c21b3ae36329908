"""Ranked lexical search: the best documents for each query, by term weight and length.

The index holds one impact list per query term: the documents with the term,
highest contribution first. The Best Position Algorithm reads the lists of a query
in step, and looks each document it meets up in all of them. It knows then which
positions it has seen, also those it has not read yet. No unseen document can take
more from a list than its first unseen position offers; once the sum of these
falls below the lowest score kept, the search ends. It goes on at a tie, which a
smaller id may still win.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrow import int_lists, map_batches, per_row
from tillstream.session import reliable_checkpoint

FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
"""Lowers A to Z and blanks all other ASCII characters but letters and digits."""

QUERIES_AT_ONCE = 10_000
"""Queries whose terms are sent to the tasks together; more take further passes."""

CELLS = 4_000_000
"""Documents times terms that one search holds in memory, about 20 bytes each."""

SHARES = 64


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return text.translate(FOLD).split()


def count_terms(df: DataFrame, vocabulary: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """Per text: ``id``, ``n_terms`` (all terms), and the numbers and counts of those in ``vocabulary``."""
    kind = dict(df.dtypes)[id_column]

    def rows(batch: pa.RecordBatch) -> dict:
        lengths, terms, counts = [], [], []
        for text in batch.column(1).to_pylist():
            words = split_terms(text or b"")
            known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
            found, times = np.unique(known[known >= 0], return_counts=True)
            lengths.append(len(words))
            terms.append(found.tobytes())
            counts.append(times.astype(np.int32).tobytes())
        return {"id": batch.column(0), "n_terms": lengths, "terms": int_lists(terms), "counts": int_lists(counts)}

    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    schema = pa.schema([("id", _arrow(kind)), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int32()))])
    return map_batches(texts, per_row(rows, schema), f"id {kind}, n_terms long, terms array<int>, counts array<int>")


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())


class ImpactLists:
    """The impact lists of some documents, for reading in order and for looking documents up."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int):
        self.terms, row = np.unique(term, return_inverse=True)
        order = np.lexsort((doc, -impact, row))
        self.doc, self.impact, row = doc[order], impact[order], row[order]
        self.length = np.bincount(row, minlength=len(self.terms))
        self.start = np.cumsum(self.length) - self.length
        self.documents = documents
        place = np.arange(len(row)) - self.start[row]
        self.value = np.zeros((len(self.terms), documents), np.int64)
        self.value[row, self.doc] = self.impact
        # documents outside a list stand at a place of its own, past all others
        self.place = np.full((len(self.terms), documents), documents + 1, np.int32)
        self.place[row, self.doc] = place

    def search(self, terms: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """(score, document) of all documents that may be among the ``k`` best and reach ``least``."""
        at = np.flatnonzero(np.isin(self.terms, terms))
        if not len(at):
            return []
        start, length = self.start[at], self.length[at]
        seen = np.zeros((len(at), self.documents + 2), bool)
        new = np.ones(self.documents, bool)
        lists = np.arange(len(at))[:, None]
        scores, found, depth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 16
        while True:
            read = depth + np.arange(step)
            docs = self.doc[(start[:, None] + read)[read < length[:, None]]]
            docs = np.unique(docs[new[docs]])
            new[docs] = False
            here = np.ix_(at, docs)
            scores = np.concatenate([scores, self.value[here].sum(axis=0)])
            found = np.concatenate([found, docs])
            seen[lists, self.place[here]] = True
            best = seen[:, :-1].argmin(axis=1)
            left = best < length
            bound = int(self.impact[start[left] + best[left]].sum())
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            if bound < max(least, 1):
                keep = scores >= max(least, 1)
                return list(zip(scores[keep].tolist(), found[keep].tolist(), strict=True))
            depth, step = depth + step, 2 * step


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, k: int, kind: str):
    """A ``mapInArrow`` function from counted terms to the best documents of the task for each query."""
    schema = pa.schema([("query", pa.int32()), ("id", _arrow(kind)), ("score", pa.int64())])
    order = lambda hit: (-hit[0], hit[1] is None, hit[1])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            sizes = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(ids)), sizes)
            term, count = (np.asarray(batch.column(i).flatten(), np.int64) for i in (2, 3))
            length = 10 + 90 * np.asarray(batch.column(1), np.int64) * documents // all_terms
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
            step = max(1, CELLS // max(1, len(np.unique(term))))
            for first in range(0, len(ids), step):
                low, high = np.searchsorted(doc, (first, first + step))
                use = slice(low, high)
                positive = impact[use] > 0
                lists = ImpactLists(doc[use][positive] - first, term[use][positive], impact[use][positive],
                                    min(step, len(ids) - first))
                for number, terms in enumerate(queries):
                    known = best[number]
                    hits = lists.search(terms, k, known[-1][0] if len(known) == k else 0)
                    if hits:
                        known += [(score, ids[first + at]) for score, at in hits]
                        best[number] = sorted(known, key=order)[:k]
        rows = [(number, name, score) for number, hits in enumerate(best) for score, name in hits]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def _best(df: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows of each key, the smaller id first at a tie."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank_block(df: DataFrame, queries: list, query_type: str, k: int, id_column: str, text_column: str) -> DataFrame:
    spark = df.sparkSession
    split = [sorted(set(split_terms((text or "").encode("utf-8", "replace")))) for _, text in queries]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*split)))}
    counted = reliable_checkpoint(count_terms(df, vocabulary, id_column, text_column), "terms")
    documents, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary) + 1, np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    numbers = [np.array([vocabulary[t] for t in terms], np.int64) for terms in split]
    kind = dict(counted.dtypes)["id"]
    hits = map_batches(counted.where("size(terms) > 0"), _search(numbers, weights, documents, all_terms, k, kind),
                       f"query int, id {kind}, score long")
    # each task gives its best; shares keep the last choice small however many tasks there are
    hits = _best(hits.withColumn("_share", F.pmod(F.xxhash64("id"), F.lit(SHARES))), k, "query", "_share")
    names = spark.createDataFrame([(number, name) for number, (name, _) in enumerate(queries)],
                                  f"query int, name {query_type}")
    return _best(hits.drop("rank"), k, "query").join(F.broadcast(names), "query")


def rank_documents(df: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", query_column: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: query id, ``rank`` from 1, document id, ``score``.

    A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with N documents that
    have terms and df that hold this one. It is multiplied by the term's saturated count,
    lower in longer documents, and summed over the query's distinct terms. Only scores
    above 0 count; equal ones go by ascending id, null ids last. Null and empty texts
    have no terms. Repeated rows and repeated queries are ranked each. Queries reach
    the driver ``QUERIES_AT_ONCE`` at a time; documents never do.
    """
    query_type = dict(queries.dtypes)[query_column]
    asked = queries.select(query_column, query_text).toLocalIterator()
    found = None
    while block := [tuple(row) for row in islice(asked, QUERIES_AT_ONCE)]:
        hits = _rank_block(df, block, query_type, k, id_column, text_column)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = df.sparkSession.createDataFrame(
            [], f"name {query_type}, rank int, id {dict(df.dtypes)[id_column]}, score long")
    return found.select(F.col("name").alias(query_column), "rank", F.col("id").alias(id_column), "score")
