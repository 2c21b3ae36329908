"""Manifests equal trees built in memory. All documents are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillstream.llm import manifest
from tillstream.llm.places import place_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def prove(nodes):
    """The top of a tree of threes, and each leaf's siblings (before, after) on the way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for first in range(0, len(nodes), 3):
            run = nodes[first:first + 3]
            for place in range(len(run)):
                for leaf in under[first + place]:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
            above.append(digest(*run))
            below.append(sum(under[first:first + 3], []))
        nodes, under = above, below
    return nodes[0], paths


def expected(rows):
    """(id, leaf, subroot, root, all siblings) of every row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        order = sorted((row[0] is not None, row[0] or 0, row_digest(row)) for row in groups[name])
        trees[name] = [(i if known else None, leaf) for known, i, leaf in order], *prove([leaf for *_, leaf in order])
    root, upper = prove([trees[name][1] for name in names])
    return sorted((str(i), leaf, trees[name][1], root, digest(*(a + b for a, b in path + up)))
                  for name, up in zip(names, upper) for (i, leaf), path in zip(trees[name][0], trees[name][2]))


def documents(sizes):
    return [(i * 7 % 1000, source, None if i % 5 == 0 else "de", i, None if i % 4 == 0 else f"Zeile {i}\nß")
            for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("rows", [
    documents({"a": 1}), documents({"a": 3, None: 4}), documents({"hot": 95, "b": 10, "": 1, None: 2, "é": 28, "z": 9}),
    documents({"a": 5}) * 4 + [(None, None, None, None, None)] * 3,
], ids=["one row", "null source", "sizes around powers", "copies and null ids"])
def test_manifest_equals_trees_in_memory(spark, rows):
    made = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = made.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root",
                        manifest.proof_digest()).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_only_altered_rows_fail(spark):
    rows = spark.createDataFrame(documents({"a": 40, "b": 3}), SCHEMA).withColumn("tree", F.lit("clashing name"))
    text = F.when(F.col("n_chars") == 7, F.replace("text", F.lit("\n"))).otherwise(F.col("text"))
    made = manifest.build_manifest(rows, keep={"now": manifest.row_digest("doc_id", "source", "lang", "n_chars", text),
                                               "length": F.col("n_chars")})
    found = manifest.verify(made, "now").collect()
    assert len(found) == 43 and {r["length"] for r in found if not r["verified"]} == {7}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_places_follow_the_order_of_all_rows(spark):
    rows = spark.range(1000).select(F.col("id"), (F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 7).alias("size"))
    placed = place_rows(rows.repartition(5), ["g", "id"], "size", "g").orderBy("g", "id").collect()
    sums = {}
    for row in placed:
        assert row["at"] == sums.get(row["g"], 0)
        sums[row["g"]] = row["at"] + row["size"]
    assert all(row["total"] == sums[row["g"]] for row in placed)
