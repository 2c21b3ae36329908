"""Ranked search equals scoring every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from tillstream.llm import queries, ranked_search
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def score_all(documents, items, k):
    """(item, rank, document, score) by scoring each document for each item."""
    split = lambda text: TERM.findall((text or "").translate(LOWER))
    counts = [(i, Counter(split(text))) for i, text in documents if split(text)]
    n, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holders.items()}
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // words
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(split(text)) & c.keys())
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(item, rank, None if null else i, -score)
                for rank, (score, null, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, documents, items, k=10):
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 AS query", "2 AS score", "3 AS id")
    found = ranked_search.rank_documents(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(map(tuple, found.collect()), key=str)


def test_ranks_equal_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "CELLS", 900)
    pick = random.Random(5)
    words = [f"w{i}" for i in range(30)] + ["Ünï", "ß9", "ÜNÏ"]
    text = lambda n: pick.choice([" ", ", ", "\x7f"]).join(pick.choices(words, range(1, len(words) + 1), k=n))
    documents = [(i, text(pick.choice([1, 5, 60]))) for i in range(400)] + [(999, None), (998, "?!")]
    documents += [(1000 + i, "w1 w2 w2") for i in range(50)]  # ties, decided by the id
    items = [(i, text(8)) for i in range(12)] + [(50, "W1, w2"), (51, None), (52, "unknown words"), (53, "w1 w1 w2")]
    assert ranked(spark, documents, items) == score_all(documents, items, 10)


def test_all_documents_are_returned_when_few_match(spark):
    documents = [(3, "rare word"), (None, "rare word"), (1, "rare word"), (2, "other words here")]
    assert [(r[1], r[2]) for r in sorted(ranked(spark, documents * 1, [(7, "rare")]), key=lambda r: r[1])] == [
        (1, 1), (2, 3), (3, None)]
    assert ranked(spark, [], [(1, "a")]) == [] and ranked(spark, documents, []) == []


def test_queries_in_blocks_give_the_same(spark, monkeypatch):
    documents, items = [(i, f"a{i % 7} b{i % 3} c") for i in range(60)], [(i, f"a{i} b1") for i in range(5)]
    whole = ranked(spark, documents, items)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    assert ranked(spark, documents, items) == whole


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_items_rank_all_documents(spark, folder):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(
        f"{data_dir(folder)}/{name}.parquet").select(*columns).collect()]
    found = queries.ranked_documents(spark, data_dir(folder)).collect()
    assert sorted(map(tuple, found), key=str) == score_all(
        read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 10)
