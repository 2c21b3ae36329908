"""Pack documents into training sequences whose sources keep their proportions.

The documents of each source stand in a queue. In every round a queue is owed its
share of one sequence; as soon as it is owed a quantum of tokens it sends them, and
what is left over counts for later rounds (deficit round-robin). When a queue sends
which tokens follows from their place in the queue alone, so all rounds are found at
once. A running sum over rounds, sources and places then puts every piece into its
sequence, across all tasks. The last tokens go into sequences whose lengths are
powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm.arrow import map_batches, per_row
from tillstream.llm.places import place_rows
from tillstream.llm.token_counts import ship
from tillstream.session import reliable_checkpoint

ZIP = "zstd"
"""How ids are packed between the stages."""

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
TAIL = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'")
"""Marks after a word, which never share a token with it. An apostrophe may begin a contraction."""


class WordEncoder(dict):
    """Token ids of texts, remembering words, for vocabularies that drop white space.

    Such vocabularies encode each word by itself; others encode whole texts. As a
    dictionary it holds the packed ids of words. When ``memo`` words are known they
    become the old ones, of which only those that occur again are kept.
    """

    def __init__(self, path: str, memo: int = 500_000):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        steps = spec.get("pre_tokenizer") or {}
        steps = steps.get("pretokenizers", [steps])
        self.by_word = steps[0].get("behavior") == "Removed" and bool(steps[0].get("invert"))
        self.lowers = "Lowercase" in json.dumps(spec.get("normalizer"))
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        largest = max(self.tokenizer.get_vocab().values())
        self.letter, self.width = ("H", 2) if largest < 1 << 16 else ("I", 4)
        self.old, self.limit = {}, memo

    def _pack(self, ids) -> bytes:
        return array(self.letter, ids).tobytes()

    def _whole(self, text: bytes) -> bytes:
        return self._pack(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            if word.isalpha() and self.lowers:  # small ASCII letters: nothing to normalise or split
                ids = self._pack([token.id for token in self.model.tokenize(word.decode())])
            elif (stem := word.rstrip(TAIL)) != word and stem.decode().isalpha():
                ids = self[stem] + self[word[len(stem):]]
            else:
                ids = self._whole(word)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a UTF-8 text, without tokens added at its ends."""
        if not self.by_word or any(s in text for s in self.special):
            return self._whole(text)
        words = text.translate(LOWER).split() if self.lowers else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_documents(df: DataFrame, vocabulary: str, end: int, id_column: str, text_column: str,
                     source_column: str) -> DataFrame:
    """Per document: ``_row`` (unique), ``id``, ``queue``, ``n`` tokens and their compressed ids, ``end`` last."""
    name = ship(df.sparkSession.sparkContext, vocabulary)
    queue = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    texts = df.select(F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("id"),
                      queue.alias("queue"), F.col(text_column).cast("binary").alias("text"))
    kind = dict(df.dtypes)[id_column]
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    schema = pa.schema([("_row", pa.int64()), ("id", id_type), ("queue", pa.string()), ("n", pa.int64()),
                        ("ids", pa.binary())])

    def rows(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(SparkFiles.get(name))
        last = array(encoder.letter, [end]).tobytes()
        packed = [encoder.encode(t or b"") + last for t in batch.column(3).to_pylist()]
        return {"_row": batch.column(0), "id": batch.column(1), "queue": batch.column(2),
                "n": [len(p) // encoder.width for p in packed],
                "ids": [bytes([encoder.width]) + pa.compress(p, ZIP, asbytes=True) for p in packed]}

    return map_batches(texts, per_row(rows, schema), f"_row long, id {kind}, queue string, n long, ids binary")


def _turns(length: int, quantum: int):
    """Cut each document where its queue's turn ends; ``round`` is when the tokens are sent."""
    schema = pa.schema([("_row", pa.int64()), ("queue", pa.string()), ("at", pa.int64()), ("start", pa.int64()),
                        ("length", pa.int64()), ("round", pa.int64())])

    def rows(batch: pa.RecordBatch) -> dict:
        n, at, total = (np.asarray(batch.column(i), np.int64) for i in (2, 3, 4))
        share = np.asarray(batch.column(5), np.float64)
        first, last = at // quantum, (at + n - 1) // quantum
        doc = np.repeat(np.arange(len(n)), last - first + 1)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
        ready = np.minimum((first[doc] + place + 1) * quantum, total[doc])
        turn = np.ceil(ready / (length * share[doc])).astype(np.int64)
        begin = np.maximum((first[doc] + place) * quantum, at[doc])
        new = np.flatnonzero(np.diff(doc, prepend=-1).astype(bool) | np.diff(turn, prepend=-1).astype(bool))
        doc, turn, begin = doc[new], turn[new], begin[new]
        ends = np.append(begin[1:], 0)
        final = np.append(doc[1:] != doc[:-1], True)
        ends[final] = (at + n)[doc[final]]
        return {"_row": np.asarray(batch.column(0))[doc], "queue": batch.column(1).take(pa.array(doc)), "at": begin,
                "start": begin - at[doc], "length": ends - begin, "round": turn}

    return per_row(rows, schema), "_row long, queue string, at long, start long, length long, round long"


def _sequences(at: str, size: str, tokens: int, length: int):
    """The sequences that a piece from ``at`` on reaches: number, first and last place in the order of all."""
    whole, rest = divmod(tokens, length)
    windows, begin = [], whole * length
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            windows.append(F.struct(F.lit(whole + len(windows)).cast("long").alias("number"),
                                    F.lit(begin).cast("long").alias("begin"),
                                    F.lit(begin + (1 << bit)).cast("long").alias("end")))
            begin += 1 << bit
    first, last = F.floor(F.col(at) / length), F.floor((F.col(at) + F.col(size) - 1) / length)
    full = F.transform(F.sequence(first, last), lambda i: F.struct(
        i.alias("number"), (i * length).alias("begin"), ((i + 1) * length).alias("end")))
    if not windows:
        return full
    return F.concat(F.filter(full, lambda w: w["number"] < whole), F.when(last >= whole, F.array(*windows)).otherwise(
        F.expr("CAST(array() AS array<struct<number: bigint, begin: bigint, end: bigint>>)")))


def _slice(kind: str):
    """Take each piece's ids out of its document."""
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    schema = pa.schema([("id", id_type), *((c, pa.int64()) for c in (
        "start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())])

    def rows(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {f.name: [] for f in schema}
        for name, n, packed, pieces in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids = np.frombuffer(pa.decompress(packed[1:], n * packed[0], ZIP), f"u{packed[0]}").astype("<u4")
            for piece in pieces:
                out["id"].append(name)
                out["doc_tokens"].append(n)
                out["ids"].append(ids[piece["start"]:piece["start"] + piece["length"]].tobytes())
                for field in ("start", "length", "sequence_id", "offset"):
                    out[field].append(piece[field])
        return out

    return per_row(rows, schema, step=64), (f"id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                            "offset long, ids binary")


def pack_documents(df: DataFrame, vocabulary: str, length: int = 4096, end: int = 2, quantum: int = 64,
                   weights: dict[str | None, float] | None = None, id_column: str = "doc_id",
                   text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Pack all tokens into sequences of ``length``; one row per piece of a document.

    Returns the id, ``start`` (tokens of its document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (packed
    little-endian 32-bit numbers). Every document ends with the token ``end``; null and
    empty texts are that token alone. Each source fills its share of every sequence to
    within a few times ``quantum`` tokens: its share of all tokens, so that all queues end
    together, or its part of ``weights`` (1 for sources not named), until the queue is
    empty. A null source is a source of its own. Repeated rows are packed each. An empty
    table gives no pieces.
    """
    kind = dict(df.dtypes)[id_column]
    encoded = reliable_checkpoint(
        encode_documents(df, vocabulary, end, id_column, text_column, source_column), "packing")
    queues = place_rows(encoded.select("_row", "queue", "n"), ["queue", "_row"], "n", "queue")
    tokens = encoded.agg(F.sum("n")).first()[0] or 0
    share = F.col("total") / F.lit(float(max(tokens, 1)))
    if weights is not None:
        given = F.lit(1.0)
        for source, weight in weights.items():
            given = F.when(F.col("queue") == ("" if source is None else f"={source}"), F.lit(float(weight))).otherwise(given)
        everything = encoded.select("queue").distinct().agg(F.sum(given)).first()[0] or 1.0
        share = given / F.lit(everything)
    run, schema = _turns(length, quantum)
    turns = reliable_checkpoint(map_batches(queues.select("_row", "queue", "n", "at", "total", share.alias("share")), run, schema), "turns")
    turns = turns.withColumnRenamed("at", "place")
    placed = place_rows(turns, ["round", "queue", "place"], "length")
    pieces = placed.select("_row", "start", "length", "at", F.explode(
        _sequences("at", "length", tokens, length)).alias("s")).select(
        "_row", "start", "at", "s", F.greatest("at", "s.begin").alias("low"),
        F.least(F.col("at") + F.col("length"), "s.end").alias("high")).where("low < high")
    plan = pieces.groupBy("_row").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("low") - F.col("at")).alias("start"), (F.col("high") - F.col("low")).alias("length"),
        F.col("s.number").alias("sequence_id"), (F.col("low") - F.col("s.begin")).alias("offset"))).alias("pieces"))
    run, schema = _slice(kind)
    found = map_batches(encoded.join(plan, "_row").select("id", "n", "ids", "pieces"), run, schema)
    return found.withColumnRenamed("id", id_column)
