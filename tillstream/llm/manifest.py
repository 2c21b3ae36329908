"""Merkle manifests: one digest for a whole corpus, and a proof for each row.

Rows are the leaves of one tree per group (a source of the corpus), in the order
of their ids; the groups' subroots are the leaves of a last tree. Every node is
the digest of up to three children.

Proofs are found by pointer jumping. Each node holds the segment of siblings
towards an ancestor; joining the nodes with themselves doubles the distance to
the ancestor and concatenates the segments. After as many joins as the logarithm
of the height, the segments reach the subroot. A node's segment serves all leaves
below it, so only nodes that a later join still reads take part in the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.places import place_rows
from tillstream.session import reliable_checkpoint

ARITY = 3
"""Children of a node at most."""

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NO_PROOF = "CAST(array() AS array<struct<before: binary, after: binary>>)"


def row_digest(*values: Column | str) -> Column:
    """The SHA-256 of a row as lowercase hex text.

    A null counts as ``-``, any other value as its length in UTF-8 bytes, a colon
    and the value, so no two different rows are hashed alike.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _text(digests: Column) -> Column:
    """Packed digests as hex text; null counts as none."""
    return F.coalesce(F.lower(F.hex(digests)), F.lit(""))


def _siblings(place: Column) -> Column:
    """What stands beside the child at ``place`` (from 0) among a node's children."""
    empty = F.lit(b"")
    kids = [F.coalesce(F.col(f"kid_{i}"), empty) for i in range(ARITY)]
    before = F.concat(*(F.when(place > i, kids[i]).otherwise(empty) for i in range(ARITY)))
    after = F.concat(*(F.when(place < i, kids[i]).otherwise(empty) for i in range(ARITY)))
    return F.struct(before.alias("before"), after.alias("after"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above: every run of three nodes of a tree becomes one."""
    place = F.col("at") % ARITY
    kids = [F.max(F.when(place == i, F.col("digest"))).alias(f"kid_{i}") for i in range(ARITY)]
    above = (nodes.where("total > 1")
             .groupBy("tree", F.floor(F.col("at") / ARITY).alias("at"), F.ceil(F.col("total") / ARITY).alias("total"))
             .agg(*kids))
    digest = F.unhex(F.sha2(F.concat(*(_text(F.col(f"kid_{i}")) for i in range(ARITY))), 256))
    return above.withColumn("digest", digest)


def _jump(levels: list[DataFrame]) -> DataFrame:
    """For each node just above the leaves, the siblings on its way to the top of its tree.

    ``levels`` are the levels above the leaves, lowest first. Nodes that are a top
    themselves have no row.
    """
    steps = None
    for level, nodes in enumerate(levels[1:], 1):  # children of this level's nodes
        kids = F.array(*(F.struct(F.lit(i).alias("place"), _siblings(F.lit(i)).alias("step"))
                         for i in range(ARITY)))
        found = (nodes.select("tree", "at", "kid_1", "kid_2", F.explode(kids).alias("kid"))
                 .where("kid.place = 0 OR kid.place = 1 AND kid_1 IS NOT NULL OR kid.place = 2 AND kid_2 IS NOT NULL")
                 .select("tree", F.lit(level).alias("level"), (F.col("at") * ARITY + F.col("kid.place")).alias("at"),
                         F.lit(level + 1).alias("to"), F.col("at").alias("to_at"), F.array("kid.step").alias("proof")))
        steps = found if steps is None else steps.unionByName(found)
    if steps is None:
        return levels[0].select("tree", "at", F.expr(_NO_PROOF).alias("proof")).where("false")
    steps, distance = reliable_checkpoint(steps, "manifest"), 1
    while distance < len(levels) - 1:
        near = steps.where((F.col("level") - 1) % (2 * distance) == 0).alias("near")
        far = steps.where((F.col("level") - 1) % (2 * distance) == distance).select(
            "tree", F.col("level").alias("to"), F.col("at").alias("to_at"), F.col("to").alias("_to"),
            F.col("to_at").alias("_to_at"), F.col("proof").alias("_rest"))
        steps = reliable_checkpoint(near.join(far, ["tree", "to", "to_at"], "left").select(
            "tree", "level", "at", F.coalesce("_to", "to").alias("to"), F.coalesce("_to_at", "to_at").alias("to_at"),
            F.when(F.col("_rest").isNull(), F.col("proof")).otherwise(F.concat("proof", "_rest")).alias("proof")),
            "manifest")
        distance *= 2
    return steps.where("level = 1").select("tree", "at", "proof")


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with their ``proof``, and the ``tree`` and ``top`` of each tree.

    ``leaves`` is a written table with ``tree``, ``at`` (place from 0), ``total`` (leaves
    of the tree) and ``digest``.
    """
    width = leaves.agg(F.max("total")).first()[0] or 0
    levels, tops = [], leaves.where("total = 1").select("tree", F.col("digest").alias("top"))
    while width > 1:
        levels.append(reliable_checkpoint(_parents(levels[-1] if levels else leaves), "manifest"))
        tops = tops.unionByName(levels[-1].where("total = 1").select("tree", F.col("digest").alias("top")))
        width = -(-width // ARITY)
    if not levels:
        return leaves.withColumn("proof", F.expr(_NO_PROOF)), tops
    above = (levels[0].join(_jump(levels), ["tree", "at"], "left")
             .select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "kid_0", "kid_1", "kid_2", "proof"))
    here = _siblings(F.col("at") % ARITY)
    found = leaves.join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / ARITY) == F.col("_at")), "left")
    proof = (F.when(F.col("_tree").isNull(), F.expr(_NO_PROOF)).when(F.col("proof").isNull(), F.array(here))
             .otherwise(F.concat(F.array(here), "proof")))
    return found.select(*leaves.columns, proof.alias("proof")), tops


def build_manifest(df: DataFrame, columns: tuple[str, ...] = COLUMNS, id_column: str = "doc_id",
                   group_column: str = "source", keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per row: id, ``leaf``, ``subroot``, ``root`` (hex text), ``proof`` and the ``keep`` columns.

    ``leaf`` is the digest of ``columns``. ``proof`` lists, from the leaf up to the
    root, the packed digests that stand before and after the node among its
    parent's children. A null group is a group of its own, the first; the other
    groups and the ids go in ascending order, null ids first. Rows with one id are
    ordered by their digests, and whole copies stand beside each other. An empty
    table gives an empty manifest. ``keep`` names further values to compute from each row.
    """
    keep = keep or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = reliable_checkpoint(df.select(
        tree.alias("tree"), F.col(id_column).alias("id"), F.unhex(row_digest(*columns)).alias("digest"),
        F.monotonically_increasing_id().alias("_copy"), F.lit(1).cast("long").alias("_one"),
        F.struct(F.lit(0).alias("_"), *(c.alias(name) for name, c in keep.items())).alias("kept")), "manifest")
    placed = reliable_checkpoint(place_rows(leaves, ["tree", "id", "digest", "_copy"], "_one", "tree").select(
        "tree", "id", "digest", "kept", "at", "total"), "manifest")
    proved, subroots = _prove(placed)
    subroots = reliable_checkpoint(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"),
        F.lit(1).cast("long").alias("_one")), "manifest")
    groups, root = _prove(reliable_checkpoint(place_rows(subroots, ["group"], "_one").drop("_one"), "manifest"))
    groups = reliable_checkpoint(groups.join(root, "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"),
        F.col("proof").alias("_upper")), "manifest")
    return proved.join(groups, "tree").select(
        F.col("id").alias(id_column), _text(F.col("digest")).alias("leaf"), _text(F.col("subroot")).alias("subroot"),
        _text(F.col("root")).alias("root"), F.concat("proof", "_upper").alias("proof"),
        *(F.col("kept")[name].alias(name) for name in keep))


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf's digest (hex text) and its siblings lead to, as hex text."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(_text(step["before"]), node, _text(step["after"])), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """The SHA-256 of all siblings of a proof, from the leaf up, as hex text."""
    texts = F.transform(proof, lambda step: F.concat(_text(step["before"]), _text(step["after"])))
    return F.sha2(F.array_join(texts, ""), 256)


def verify(manifest: DataFrame, found: str) -> DataFrame:
    """Add ``folded_root``, recomputed from the digest ``found`` now, and ``verified``: it is the root."""
    return (manifest.withColumn("folded_root", fold_proof(found))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
