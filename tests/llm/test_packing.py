"""Packed sequences give every document back. All texts are made up for the test."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tillstream.llm import packing, queries

SCHEMA = "doc_id long, text string, source string"
ODD = ["It's “over”—DON'T stop!!!", "naïve İstanbul été ﬁn", " \t\n", "", None, "x" * 3000, "1234 5,678.90 (a)b[c]",
       "a<|endoftext|>b <|STARTOFTEXT|> c", "日本語のテキスト。한국어 텍스트", "\x1cfile\x1dseparator\x85next em", "'s 'S ''ll"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary("word_bpe_49k.json")


def check(pieces, rows, vocabulary, length):
    """Pieces cover each document's ids and fill each sequence; returns the sequences' lengths."""
    tokenizer = Tokenizer.from_file(vocabulary)
    ids = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for i, text in rows}
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        documents[piece["doc_id"]].append(piece)
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    assert documents.keys() == ids.keys()
    for i, parts in documents.items():
        at = 0
        for piece in sorted(parts, key=lambda p: p["start"]):
            assert piece["start"] == at and piece["length"] > 0 and piece["doc_tokens"] == len(ids[i])
            at += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(ids[i][piece["start"]:at].tobytes())
        assert at == len(ids[i])
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        sizes.append(at)
    assert all(n == length or n < length and n & (n - 1) == 0 for n in sizes)
    return sizes


def with_checksum(df):
    return df.selectExpr("*", "crc32(ids) AS ids_crc32").collect()


def test_odd_texts_come_back_whole(spark, vocabulary):
    rows = [(i, text, None if i % 3 else "a") for i, text in enumerate(ODD * 6)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS at", "0 AS queue", "0 AS n")
    pieces = with_checksum(packing.pack_documents(df.repartition(3), vocabulary, length=128, quantum=8))
    check(pieces, [r[:2] for r in rows], vocabulary, 128)


@pytest.mark.parametrize("weights", [None, {"hot": 1.0, "b": 1.0, None: 2.0}])
def test_sources_keep_their_proportions(spark, vocabulary, weights):
    sources = ["hot"] * 6 + ["b"] * 3 + [None]
    rows = [(i, "some words of a text " * (i % 13), sources[i % 10]) for i in range(900)]
    pieces = with_checksum(packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), vocabulary,
                                                  length=1024, quantum=16, weights=weights))
    check(pieces, [r[:2] for r in rows], vocabulary, 1024)
    source = {i: s for i, _, s in rows}
    tokens, mix = Counter(), defaultdict(Counter)
    for piece in pieces:
        tokens[source[piece["doc_id"]]] += piece["length"]
        mix[piece["sequence_id"]][source[piece["doc_id"]]] += piece["length"]
    share = {s: n / sum(tokens.values()) for s, n in tokens.items()} if weights is None else {
        s: w / 4 for s, w in weights.items()}
    sequences = [m for m in mix.values() if sum(m.values()) == 1024]
    if weights is not None:  # the proportions hold until the first queue is empty
        sequences = [mix[i] for i in range(int(tokens[None] / (1024 * share[None])) - 1)]
    assert sequences and all(abs(m[s] - 1024 * share[s]) <= 4 * 16 for m in sequences for s in share)


def test_copies_and_empty_tables(spark, vocabulary):
    rows = spark.createDataFrame([(1, "same text", "a")] * 5, SCHEMA)
    pieces = packing.pack_documents(rows, vocabulary, length=8).collect()
    assert sum(p["length"] for p in pieces) == 5 * 3
    assert packing.pack_documents(rows.limit(0), vocabulary).count() == 0


def test_vocabularies_that_keep_spaces_encode_whole_texts(spark):
    path = queries.vocabulary("byte_bpe_50k.json")
    rows = [(i, text, "a") for i, text in enumerate(ODD)]
    check(with_checksum(packing.pack_documents(spark.createDataFrame(rows, SCHEMA), path, length=256)),
          [r[:2] for r in rows], path, 256)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_documents_are_packed(spark, vocabulary, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    sizes = check(queries.packed_documents(spark, data_dir(folder)).collect(), rows, vocabulary, 4096)
    assert sum(n < 4096 for n in sizes) <= 12
