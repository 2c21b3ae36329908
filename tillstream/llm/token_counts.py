"""Exact token counts of a byte-level BPE vocabulary at every prefix of a text.

The encoding of a prefix is the encoding of a shorter prefix plus one last
token, so a dynamic programme over prefixes needs, at each position, only the
one token that ends there and may stand after the last token before it. The
counts are stored as steps: one signed byte for each character, whose running
sum is the count at every prefix. Truncation and budget questions are then
sums over stored bytes and never encode again.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillstream.llm.arrow import BoundedMemo, map_batches, per_row

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
"""Unicode's white space, as a regular expression's character class."""

SPACES = frozenset(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001)))))

SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
"""The pattern by which byte-level BPE vocabularies split a text before merging."""

LONE_SPACE = re.compile(rf"(?<![{SPACE}]) (?=[^{SPACE}])")
SPACE_RUN = re.compile(rf"[{SPACE}][{SPACE}]")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts at every prefix, for one vocabulary file."""

    def __init__(self, path: str, memo: int = 800_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE vocabulary is needed")
        letters = byte_letters()
        as_bytes = lambda piece: bytes(letters[c] for c in piece)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.special_at = re.compile("|".join(map(re.escape, sorted(
            self.special, key=len, reverse=True))) or r"(?!)")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.longest = max(map(len, self.tokens))
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.words = BoundedMemo(self._word_counts, memo)
        self.spaced = BoundedMemo(lambda part: self._chunk(" " + part), memo)

    def merge(self, word: bytes) -> list[bytes]:
        """The tokens of a word, by merging the pair of lowest rank until none is left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merging leaves the boundary between two tokens alone.

        Takes the merges next to the boundary back, latest first. In each state
        on the way, a merge across the boundary must not have come first.
        """
        left, right = pair
        if not left:
            fits = self.merge(right) == [right]
        else:
            never = limit = len(self.ranks)
            while fits := self.ranks.get((left, right), never) >= limit:
                a, b = self.made.get(left), self.made.get(right)
                if not (a or b):
                    break
                if a and (not b or a[0] > b[0]):
                    limit, left = a[0], a[2]
                else:  # of equal merges the left one goes first, so one across would have won
                    limit, right = b[0] + 1, b[1]
        if len(self.follows) > 1_000_000:
            self.follows.clear()
        self.follows[pair] = fits
        return fits

    def _word_counts(self, word: str) -> list[int]:
        """Counts at each character's end, for a word that the pattern keeps whole."""
        data = word.encode("utf-8", "replace")
        last, count = [b""], [0]
        tokens, follows, longest = self.tokens, self.follows, self.longest
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = data[start:end]
                if token in tokens:
                    pair = (last[start], token)
                    fits = follows.get(pair)
                    if fits or fits is None and self._may_follow(pair):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
        if len(data) == len(word):
            return count[1:]
        ends = np.cumsum([len(c.encode("utf-8", "replace")) for c in word])
        return [count[i] for i in ends]

    def _chunk(self, chunk: str) -> bytes:
        """Steps of a text that holds no lone space but at its start."""
        counts, done, run, before = [], 0, "", 0
        for part in SPLIT.findall(chunk):
            inside, at = self.words[part], len(counts)
            if part in ("'re", "'ve", "'ll"):
                inside = [1, 2, inside[-1]]  # a contraction is split until it is complete
            counts += [done + n for n in inside]
            if run and part[0] in SPACES:
                # the run of white space ends with this character: as a prefix's end it is one part
                counts[at] = before + self.words[run + part[0]][-1]
            run, before = (part, done) if part[-1] in SPACES else ("", 0)
            done += inside[-1]
        return bytes([(n - m) & 255 for m, n in zip([0, *counts], counts, strict=False)])

    def _ordinary(self, text: str) -> bytes:
        parts = LONE_SPACE.split(text) if SPACE_RUN.search(text) else text.split(" ")
        first = self._chunk(parts[0]) if parts[0] else b""
        return first + b"".join(map(self.spaced.__getitem__, parts[1:]))

    def steps(self, text: str) -> bytes:
        """One signed byte for each character; their running sum counts each prefix."""
        if not any(s in text for s in self.special):
            return self._ordinary(text)
        out, at = b"", 0
        for found in self.special_at.finditer(text):
            piece, name = text[at:found.start()], found.group()
            steps = self._ordinary(piece + name[:-1])
            whole = int(np.frombuffer(self._ordinary(piece), np.int8).sum(dtype=np.int64)) + 1
            so_far = int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))
            out += steps + np.array([whole - so_far], np.int8).tobytes()
            at = found.end()
        return out + self._ordinary(text[at:])


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(steps: bytes) -> np.ndarray:
    """The exact token count of each prefix of one character or more."""
    return np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = np.flatnonzero(prefix_counts(steps) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def count_tokens(df: DataFrame, vocabulary: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text", keep_steps: bool = False) -> DataFrame:
    """Count the tokens of every text and say where a token limit would cut it.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and
    ``limit_chars`` (length of the longest prefix within ``limit`` tokens);
    with ``keep_steps`` also ``token_steps``, the stored prefix counts that
    ``prefix_counts`` and ``longest_prefix`` read. A null text counts as empty;
    an empty text has no tokens. Rows are never merged, so repeated rows are
    counted each; other columns are left out, whatever their names. The
    vocabulary file is shipped to the executors.
    """
    sc = df.sparkSession.sparkContext
    name = ship(sc, vocabulary)
    kind = dict(df.dtypes)[id_column]
    fields = [("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_()),
              ("limit_chars", pa.int64())] + [("token_steps", pa.binary())] * keep_steps

    def rows(batch: pa.RecordBatch) -> dict:
        counter = _counter(SparkFiles.get(name))
        texts = [t or "" for t in batch.column(1).to_pylist()]
        steps = [counter.steps(t) for t in texts]
        totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
        out = {"id": batch.column(0), "n_bytes": [len(t.encode("utf-8", "replace")) for t in texts],
               "n_tokens": totals, "over_limit": [n > limit for n in totals],
               "limit_chars": [longest_prefix(s, limit) if n > limit else len(t)
                               for s, n, t in zip(steps, totals, texts, strict=True)]}
        return out | ({"token_steps": steps} if keep_steps else {})

    id_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    schema = pa.schema([("id", id_type), *fields])
    sql = f"id {kind}, n_bytes long, n_tokens long, over_limit boolean, limit_chars long"
    found = map_batches(
        df.select(id_column, text_column),
        per_row(rows, schema), sql + ", token_steps binary" * keep_steps)
    return found.withColumnRenamed("id", id_column)


def ship(sc, path: str) -> str:
    """Send a file to every executor; returns the name under which tasks find it."""
    name = path.rstrip("/").rpartition("/")[2]
    sc.addFile(path)
    return name
