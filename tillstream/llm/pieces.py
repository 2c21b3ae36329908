"""SentencePiece encoding and decoding by the best path through the pieces.

The pieces stand in a double-array trie over UTF-8 bytes. A Viterbi pass finds
the segmentation with the highest sum of log scores; characters that no piece
covers fall back to byte pieces. Spaces become the marker U+2581, with one
marker set before the text, and decoding turns them back.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillstream.llm.arrow import BoundedMemo, int_lists, map_batches, per_row
from tillstream.llm.token_counts import ship

MARK = "▁"
UNKNOWN_PENALTY = 10.0
"""How far an uncovered character scores below the lowest piece."""


class DoubleArrayTrie:
    """Byte strings with values; a step from node s by byte b goes to base[s] + b + 1."""

    def __init__(self, entries: dict[bytes, int]):
        root: dict = {}
        for key, value in entries.items():
            node = root
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = value
        size = 1 << 12
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0] = -2  # the root's own cell is taken
        queue, lone, wide = [(0, root)], 1, 1
        for at, node in queue:
            self.value[at] = node.pop(-1, -1)
            if not node:
                continue
            edges = sorted(node)
            # nodes with one edge fill the gaps that wider nodes leave behind
            base = max(0, (lone if len(edges) == 1 else wide) - edges[0] - 1)
            self._reserve(base + 300)
            while any(self.check[base + b + 1] != -1 for b in edges):
                base += 1
                self._reserve(base + 300)
            if len(edges) == 1:
                lone = base + edges[0] + 1
            else:
                wide = max(wide, base)
            self.base[at] = base
            for b in edges:
                self.check[base + b + 1] = at
                queue.append((base + b + 1, node[b]))

    def _reserve(self, size: int) -> None:
        if size >= len(self.check):
            more = len(self.check)
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class PieceCoder:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, path: str, ranked: bool | None = None, memo: int = 800_000):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i)
                                        or model.is_unknown(i) or model.is_unused(i))]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.surface = [p.replace(MARK, " ").encode() for p in self.pieces]
        for i in ids:
            if model.is_control(i):
                self.surface[i] = b""
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.surface[self.unknown] = " \u2047 ".encode()
        self.scores = [model.get_score(i) for i in ids]
        order = [self.scores[i] for i in plain]
        if ranked or ranked is None and order[:1000] == [-float(i) for i in range(1000)]:
            # merge ranks are no log scores: take Zipf's distribution over the ranks instead
            weights = 1 / (2.7 - np.array(self.scores))
            self.scores = np.log(weights / weights[plain].sum()).tolist()
        self.lowest = min(self.scores[i] for i in plain)
        self.trie = DoubleArrayTrie({self.pieces[i].encode(): i for i in plain})
        # No piece holds a marker after another character: the best path then
        # never crosses the start of a run of markers, and words are independent.
        self.by_word = not any(MARK in self.pieces[i].lstrip(MARK) for i in plain)
        self.word_ids = BoundedMemo(lambda w: self._best_path(MARK + w), memo)
        self.tables = [np.array(x) for x in (self.trie.base, self.trie.check, self.trie.value)]

    def _best_path(self, text: str) -> bytes:
        """Packed 32-bit ids of the best segmentation of marked text."""
        data = text.encode("utf-8", "replace")
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size, n = len(check), len(data)
        best: list = [None] * (n + 1)
        best[0] = 0.0
        back: list = [None] * (n + 1)
        start = 0
        while start < n:
            so_far = best[start]
            lead = data[start]
            after = start + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            node, at, covered = 0, start, False
            while at < n:
                step = base[node] + data[at] + 1
                if step >= size or check[step] != node:
                    break
                node, at = step, at + 1
                piece = value[node]
                if piece >= 0:
                    covered = covered or at == after
                    score = so_far + scores[piece]
                    if best[at] is None or score > best[at]:
                        best[at], back[at] = score, (start, piece)
            if not covered:
                score = so_far + self.lowest - UNKNOWN_PENALTY
                if best[after] is None or score > best[after]:
                    best[after], back[after] = score, (start, -1)
            start = after
        ids: list[int] = []
        at = n
        while at:
            start, piece = back[at]
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[b] for b in reversed(data[start:at])]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            at = start
        return np.array(ids[::-1], np.int32).tobytes()

    def _best_paths(self, words: list[str], data: np.ndarray) -> None:
        """Remember the ids of many marked words of one length in bytes, all solved at once."""
        base, check, value = self.tables
        scores, (count, n) = np.array(self.scores), data.shape
        best = np.full((n + 1, count), -np.inf)
        best[0] = 0
        start, piece = np.zeros((2, n + 1, count), np.int32)
        for begin in range(n):
            row = np.flatnonzero(best[begin] > -np.inf)
            node = np.zeros(len(row), np.int64)
            for end in range(begin + 1, n + 1):
                step = base[node] + data[row, end - 1] + 1
                on = check[step] == node
                row, node = row[on], step[on]
                if not len(row):
                    break
                found = value[node]
                whole = found >= 0
                at, found = row[whole], found[whole]
                score = best[begin, at] + scores[found]
                better = score > best[end, at]
                at = at[better]
                best[end, at], start[end, at], piece[end, at] = score[better], begin, found[better]
        known = np.flatnonzero(best[n] > -np.inf)
        ids, end, used = np.zeros((len(known), n), np.int32), np.full(len(known), n), n
        while end.any():
            used -= 1
            on = end > 0
            ids[on, used] = piece[end[on], known[on]]
            end[on] = start[end[on], known[on]]
        for i, row in enumerate(known):
            self.word_ids[words[row]] = ids[i][ids[i] > 0].tobytes()

    def learn(self, texts: list[str]) -> None:
        """Solve the new, short, common-character words of many texts together."""
        new = {w for t in texts for w in t.split(" ")} - self.word_ids.keys()
        if len(self.word_ids) + len(new) > self.word_ids.limit:
            self.word_ids.clear()
        by_length: dict[int, list] = {}
        for word in new:
            if len(word) <= 24 and MARK not in word:
                data = (MARK + word).encode("utf-8", "replace")
                by_length.setdefault(len(data), []).append((word, data))
        for n, rows in by_length.items():
            data = np.frombuffer(b"".join(d for _, d in rows), np.uint8).reshape(-1, n)
            self._best_paths([w for w, _ in rows], data.astype(np.int64))

    def encode(self, text: str) -> bytes:
        """Packed 32-bit ids of a text; an empty text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._best_path(MARK + text.replace(" ", MARK))
        if "  " in text or text[0] == " " or MARK in text:
            marked = MARK + text.replace(" ", MARK)
            return b"".join(self._best_path(w) if w[:2] == MARK * 2 else self.word_ids[w[1:]]
                            for w in re.findall(f"{MARK}+[^{MARK}]*", marked))
        return b"".join(map(self.word_ids.__getitem__, text.split(" ")))

    def decode(self, ids) -> str:
        """The text of piece ids: bytes joined, markers turned to spaces, the first one dropped."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def _coder(path: str, memo: int = 800_000) -> PieceCoder:
    return PieceCoder(path, memo=memo)


def encode_pieces(df: DataFrame, model: str, id_column: str = "doc_id",
                  text_column: str = "text", memo: int = 800_000) -> DataFrame:
    """Encode every text; returns the id, ``n_pieces``, ``pieces`` and ``round_trip``.

    ``round_trip`` says whether decoding gives the text back, which fails only
    where the text itself holds the marker character. Null and empty texts
    have no pieces. Each row is encoded by itself, so repeated rows repeat;
    other columns are left out. A worker remembers up to ``memo`` words, about 200
    bytes each, also after the job; fewer cost time, never results.
    """
    name = ship(df.sparkSession.sparkContext, model)
    kind = dict(df.dtypes)[id_column]
    id_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    schema = pa.schema([("id", id_type), ("n_pieces", pa.int64()), ("pieces", pa.list_(pa.int32())),
                        ("round_trip", pa.bool_())])

    def rows(batch: pa.RecordBatch) -> dict:
        coder = _coder(SparkFiles.get(name), memo)
        texts = [t or "" for t in batch.column(1).to_pylist()]
        if coder.by_word:
            coder.learn(texts)
        packed = [coder.encode(t) for t in texts]
        same = [coder.decode(np.frombuffer(p, np.int32).tolist()) == t for p, t in zip(packed, texts, strict=True)]
        return {"id": batch.column(0), "n_pieces": [len(p) // 4 for p in packed],
                "pieces": int_lists(packed), "round_trip": same}

    found = map_batches(
        df.select(id_column, text_column),
        per_row(rows, schema), f"id {kind}, n_pieces long, pieces array<int>, round_trip boolean")
    return found.withColumnRenamed("id", id_column)


def decode_pieces(df: DataFrame, model: str, id_column: str = "doc_id",
                  pieces_column: str = "pieces") -> DataFrame:
    """Turn piece ids back into ``text``; null or no pieces give an empty text."""
    name = ship(df.sparkSession.sparkContext, model)
    kind = dict(df.dtypes)[id_column]
    id_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    schema = pa.schema([("id", id_type), ("text", pa.string())])

    def rows(batch: pa.RecordBatch) -> dict:
        coder = _coder(SparkFiles.get(name))
        return {"id": batch.column(0),
                "text": [coder.decode(p or []) for p in batch.column(1).to_pylist()]}

    found = map_batches(
        df.select(id_column, pieces_column),
        per_row(rows, schema), f"id {kind}, text string")
    return found.withColumnRenamed("id", id_column)
