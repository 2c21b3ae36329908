"""Text probabilities under a backoff automaton of word n-grams.

Every word seen in training is a state; an arc from a state is a word pair seen
there. Its probability is that of the pair, discounted, plus what the failure arc
gives the word: the failure arc leads to the root with a weight that shares out
what the discount left, and the root has an arc for every word.

The automaton grows with the training texts, so it is a table. A text's score
is that of its words reached over failure arcs, plus what each arc gains over
that way. Only frequent words and pairs go to every task; all others are looked up
in the table, which gives the same scores. They travel and are stored as packed
arrays, dealt into buckets of about equal size. Pairs of frequent words are dealt by
both words, so that a word with many followers is spread over several buckets. Any
other word lies in one bucket with all its neighbours, which tell its count, its
followers and its arcs. Only where two such words meet does an arc need two buckets;
these few arcs are rows of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrow import BoundedMemo, map_batches
from tillstream.session import reliable_checkpoint

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = b"\n"
"""Stands for the end of a text; no word holds white space."""

BUCKET_TOKENS = 3_000_000
"""About how many training tokens one bucket of word pairs stands for at most."""

LAST = np.iinfo(np.int64).max
"""Comes after every arc, so that each search in a list of arcs ends inside it."""


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


def word_key(word: bytes) -> int:
    """A negative 64-bit hash; numbers from 0 up stay free for numbered words."""
    return (xxhash.xxh3_64_intdigest(word) >> 1) - (1 << 63)


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes; small ones take little room."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


@dataclass
class Automaton:
    """The totals, and what every task knows: frequent words by falling count, and frequent arcs."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    discount: float
    pair_discount: float
    buckets: int
    followers: np.ndarray
    """How many different words follow each frequent word."""
    arcs: np.ndarray
    """Numbers of both words in one (first * words + second), rising."""
    gains: np.ndarray

    def number(self) -> BoundedMemo:
        """Word to its number, or to its key if it has none."""
        order = np.argsort(self.keys)
        known = dict(zip(self.keys[order].tolist(), order.tolist(), strict=True))
        return BoundedMemo(lambda w: known.get(k := word_key(w), k), 200_000)

    def root(self) -> np.ndarray:
        return (self.counts - self.discount) / max(1, self.tokens)

    def failure(self) -> np.ndarray:
        """Log weights of the failure arcs; the end has none."""
        return np.log10(np.where(self.followers > 0, self.pair_discount * self.followers / self.counts, 1.0))

    def gain(self, arcs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What arcs seen ``n`` times add to the way over the failure arc."""
        first, second = np.divmod(arcs, len(self.keys))
        return np.log10(1 + (n - self.pair_discount) / (
            self.pair_discount * self.followers[first] * self.root()[second]))

    def unseen(self) -> float:
        """The log probability of all unseen words, which are one event."""
        return float(np.log10(max(self.discount * self.types, 1e-9) / max(1, self.tokens)))

    def deal(self, arcs: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Rising arcs and their columns by bucket: each word has a share of the buckets like its share of the text."""
        first, second = np.divmod(arcs, len(self.keys))
        within = (second * 2654435761 % 2**32) / 2**32
        place = (np.cumsum(self.counts) - self.counts)[first] + within * self.counts[first]
        bucket = (place * (self.buckets / self.counts.sum())).astype(np.int64).clip(0, self.buckets - 1)
        return _split(bucket, arcs, *columns)

    def deal_rare(self, words: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Keys of words that are not frequent, and their columns, by buckets of their own: ranges of keys."""
        return _split(self.buckets + (((words ^ np.iinfo(np.int64).min) >> 31) * self.buckets >> 32), words, *columns)


def _split(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(bucket[part[0]]), *(c[part] for c in columns)


def _sequence(texts: list, number: BoundedMemo, nothing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbered tokens of many texts, the token after each (``nothing`` at the end), and where each text ends."""
    words: list[bytes] = []
    ends = []
    for text in texts:
        words += words_of(text)
        words.append(END)
        ends.append(len(words))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    following = np.append(ids[1:], nothing)
    following[np.array(ends) - 1] = nothing  # no pair goes from one text to the next
    return ids, following, np.array(ends)


def _neighbours(ids: np.ndarray, following: np.ndarray, nothing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word that is not frequent with what follows it, and with a frequent word before it; and the places of both.

    A neighbour is a word's number or key, or ``nothing``; numbers of words before it start after ``nothing``.
    """
    after, before = np.flatnonzero(ids < 0), np.flatnonzero((ids >= 0) & (following < 0))
    return (np.append(ids[after], following[before]), np.append(following[after], ids[before] + nothing + 1),
            np.append(after, before))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word and the end stand in a column of texts: ``word`` (key), ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(words_of(text))
                seen[END] += 1
                if len(seen) > 1_000_000:
                    yield from flush(seen)
        yield from flush(seen)

    def flush(seen: Counter) -> Iterator[pa.RecordBatch]:
        words = [*seen]
        for at in range(0, len(words), 100_000):
            part = words[at:at + 100_000]
            yield pa.RecordBatch.from_pydict({"word": pa.array(map(word_key, part), pa.int64()),
                                              "n": pa.array([seen[w] for w in part], pa.int64())})
        seen.clear()

    return map_batches(texts, run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _add_up(counts: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct rows of some integer columns, rising, and the sums of their counts."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    return *(c[first] for c in columns), np.add.reduceat(counts[order], first) if len(first) else counts


def _count_pairs(texts: DataFrame, sent) -> DataFrame:
    """How often each word follows another, in packed parts that add up.

    Pairs of frequent words are ``arcs``; other words are ``arcs`` with ``neighbours``.
    """
    schema = pa.schema([("bucket", pa.int32()), ("arcs", pa.binary()), ("neighbours", pa.binary()),
                        ("counts", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, nothing = sent.value.number(), len(sent.value.keys)
        parts, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                ids, following, _ = _sequence(batch.column(0).slice(at, 2048).to_pylist(), number, nothing)
                parts.append((ids, following))
                held += len(ids)
                if held > 1_500_000:
                    yield flush(parts)
                    parts, held = [], 0
        if parts:
            yield flush(parts)

    def flush(parts: list) -> pa.RecordBatch:
        ids, following = map(np.concatenate, zip(*parts, strict=True))
        model, nothing = sent.value, len(sent.value.keys)
        near = (ids >= 0) & (following >= 0) & (following < nothing)
        arcs, counts = np.unique(ids[near] * nothing + following[near], return_counts=True)
        rows = [{"bucket": bucket, "arcs": pack(np.diff(own, prepend=0)), "counts": pack(n)}
                for bucket, own, n in model.deal(arcs, counts)]
        words, neighbours, places = _neighbours(ids, following, nothing)
        rows += [{"bucket": bucket, "arcs": pack(np.diff(own, prepend=0)), "neighbours": pack(beside),
                  "counts": pack(n)}
                 for bucket, own, beside, n in model.deal_rare(*_add_up(np.ones_like(places), words, neighbours))]
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    return map_batches(texts, run, "bucket int, arcs binary, neighbours binary, counts binary")


def _merge_pairs(parts: DataFrame, sent, most_arcs: int) -> DataFrame:
    """One row for each bucket: its arcs and counts.

    For pairs of frequent words also the most frequent of them, and each word's followers.
    """
    names = ["arcs", "neighbours", "counts", "top", "top_counts", "firsts", "followers"]
    schema = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in names)])

    def merge(part: pa.Table) -> pa.Table:
        arcs = np.concatenate([np.cumsum(unpack(a)) for a in part["arcs"].to_pylist()])
        counts = np.concatenate([unpack(c) for c in part["counts"].to_pylist()])
        if part["neighbours"].null_count:
            arcs, counts = _add_up(counts, arcs)
            top = np.sort(np.argsort(-counts, kind="stable")[:-(-most_arcs // sent.value.buckets)])
            firsts, followers = np.unique(arcs // len(sent.value.keys), return_counts=True)
            columns = {"top": arcs[top], "top_counts": counts[top], "firsts": firsts, "followers": followers}
        else:
            neighbours = np.concatenate([unpack(n) for n in part["neighbours"].to_pylist()])
            arcs, neighbours, counts = _add_up(counts, arcs, neighbours)
            columns = {"neighbours": neighbours}
        columns |= {"arcs": np.diff(arcs, prepend=0), "counts": counts}
        return pa.Table.from_pylist(
            [{"bucket": part["bucket"][0].as_py()} | {k: pack(v) for k, v in columns.items()}], schema=schema)

    return parts.groupBy("bucket").applyInArrow(merge, "bucket int, " + ", ".join(f"{name} binary" for name in names))


class RareWords:
    """The words of one bucket that are not frequent, by rising key; a last one stands for all unseen words."""

    def __init__(self, rows: list[dict], nothing: int):
        none = np.zeros(0, np.int64)
        self.nothing = nothing
        words, self.neighbours, self.counts = (
            (np.cumsum(unpack(rows[0]["arcs"])), unpack(rows[0]["neighbours"]), unpack(rows[0]["counts"]))
            if rows else (none, none, none))
        start = np.flatnonzero(np.diff(words, prepend=0))
        after = self.neighbours <= nothing
        self.word = np.repeat(np.arange(len(start)), np.diff(start, append=len(words)))
        """The place of the word in ``keys``, for each neighbour."""
        self.keys = np.append(words[start], 0)
        self.count = np.bincount(self.word, self.counts * after, len(self.keys))
        self.followers = np.bincount(self.word, after & (self.neighbours != nothing), len(self.keys))

    def ways(self, model: Automaton) -> np.ndarray:
        """Log probability of each word at the root, with the weight of its own failure arc."""
        share = np.where(self.followers > 0, model.pair_discount * self.followers / self.count.clip(1), 1.0)
        ways = np.log10((self.count - model.discount).clip(1e-9) / max(1, model.tokens)) + np.log10(share)
        ways[-1] = model.unseen()
        return ways

    def arcs(self, model: Automaton) -> tuple[np.ndarray, np.ndarray]:
        """Arcs from and to frequent words (place of the word * width + neighbour), rising, and what each adds."""
        known = (self.neighbours >= 0) & (self.neighbours != self.nothing)
        word, beside, n = self.word[known], self.neighbours[known], self.counts[known]
        follows = beside < self.nothing
        other = np.where(follows, beside, beside - self.nothing - 1)
        followers = np.where(follows, self.followers[word], model.followers[other])
        root = np.where(follows, model.root()[other], (self.count[word] - model.discount) / max(1, model.tokens))
        gains = np.log10(1 + (n - model.pair_discount) / (model.pair_discount * followers * root))
        return np.append(word * self.width + beside, LAST), np.append(gains, 0.0)

    @property
    def width(self) -> int:
        return 2 * self.nothing + 2


def _followers_of_frequent(packed: DataFrame, nothing: int) -> DataFrame:
    """How many words that are not frequent follow each frequent one: ``first``, ``followers``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                beside = unpack(data)
                first, n = np.unique(beside[beside > nothing] - nothing - 1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(n)], ["first", "followers"])

    return map_batches(packed.select("neighbours"), run, "first long, followers long").groupBy("first").agg(
        F.sum("followers").alias("followers"))


def _arcs_between_rare(packed: DataFrame, nothing: int, pair_discount: float) -> DataFrame:
    """Arcs between two words that are not frequent: ``first``, ``second``, and ``share``.

    That is the arc's part of the probability, divided by the weight of the failure arc.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = RareWords([row], nothing)
                both = np.flatnonzero(own.neighbours < 0)
                word = own.word[both]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.keys[word]), pa.array(own.neighbours[both]),
                     pa.array((own.counts[both] - pair_discount) / (pair_discount * own.followers[word]))],
                    ["first", "second", "share"])

    return map_batches(packed.select("arcs", "neighbours", "counts"), run, "first long, second long, share double")


@dataclass
class Arcs:
    """All arcs: ``packed`` by bucket, and ``others``, those between two words that are not frequent."""

    packed: DataFrame
    others: DataFrame


def fit_language_model(texts: DataFrame, frequent: int = 400_000, most_arcs: int = 1_000_000,
                       pair_discount: float = 0.75) -> tuple[Automaton, Arcs]:
    """Count the words and word pairs of all texts (one column) and build the automaton.

    Returns what every task gets, and the tables of all arcs, which hold the other
    words too. ``frequent`` words and about ``most_arcs`` arcs go to every task;
    these two numbers change the speed only.
    """
    spark = texts.sparkSession
    table = reliable_checkpoint(count_words(texts), "word-counts")
    totals = table.agg(F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("long")),
                       F.sum((F.col("n") == 2).cast("long"))).first()
    tokens, types, once, twice = (v or 0 for v in totals)
    discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
    top = table.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    keys, counts = (top[c].to_numpy().astype(np.int64) for c in ("word", "n"))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-tokens // BUCKET_TOKENS))
    none = np.zeros(0, np.int64)
    model = Automaton(keys, counts, tokens, types, discount, pair_discount, buckets,
                      np.zeros(len(keys), np.int64), none, none.astype(float))
    sent = spark.sparkContext.broadcast(model)
    parts = reliable_checkpoint(_count_pairs(texts, sent), "word-pairs")
    packed = reliable_checkpoint(_merge_pairs(parts, sent, most_arcs), "word-arcs")
    near = packed.where("neighbours is null").select("top", "top_counts", "firsts", "followers").collect()
    for row in near:
        model.followers[unpack(row["firsts"])] += unpack(row["followers"])
    rare = packed.where("neighbours is not null")
    known = _followers_of_frequent(rare, len(keys)).toArrow()
    model.followers[known["first"].to_numpy()] += known["followers"].to_numpy()
    if near:
        arcs, n = (np.concatenate([unpack(row[c]) for row in near]) for c in ("top", "top_counts"))
        order = np.argsort(arcs)
        model.arcs, model.gains = arcs[order], model.gain(arcs, n)[order]

    root = (F.col("n") - F.lit(discount)) / F.lit(float(max(1, tokens)))
    others = _arcs_between_rare(rare, len(keys), pair_discount).join(
        table.withColumnRenamed("word", "second"), "second").select(
        "first", "second", F.log10(1 + F.col("share") / root).alias("score"))
    return model, Arcs(packed.select("bucket", "arcs", "neighbours", "counts"),
                       reliable_checkpoint(others, "rare-arcs"))


def _look_up(asked: DataFrame, packed: DataFrame, sent) -> DataFrame:
    """What the words and arcs in the buckets add to each text: ``row``, ``score``, ``base``, ``known``."""
    schema = pa.schema([("start", pa.int64()), ("texts", pa.binary()), ("sums", pa.binary())])

    def frequent(rows: list[dict], asked: pa.Table) -> Iterator[tuple]:
        model = sent.value
        arcs = np.cumsum(unpack(rows[0]["arcs"])) if rows else np.zeros(0, np.int64)
        gains = np.append(model.gain(arcs, unpack(rows[0]["counts"])) if rows else arcs, 0.0)
        arcs = np.append(arcs, LAST)
        for part in asked.to_pylist():
            wanted = np.cumsum(unpack(part["arcs"]))
            place = np.searchsorted(arcs, wanted)
            hit = arcs[place] == wanted
            yield part["start"], unpack(part["texts"])[hit], gains[place[hit]]

    def rare(rows: list[dict], asked: pa.Table) -> Iterator[tuple]:
        own = RareWords(rows, len(sent.value.keys))
        ways, plain, (arcs, gains) = own.ways(sent.value), np.log10(own.count + 1.0), own.arcs(sent.value)
        for part in asked.to_pylist():
            wanted, beside = np.cumsum(unpack(part["arcs"])), unpack(part["neighbours"])
            word = np.searchsorted(own.keys, wanted)
            word[own.keys[word] != wanted] = len(own.keys) - 1
            arc = word * own.width + beside
            place = np.searchsorted(arcs, arc)
            itself = beside <= own.nothing  # each word is asked for once with what follows it
            yield (part["start"], unpack(part["texts"]),
                   np.where(arcs[place] == arc, gains[place], 0.0) + itself * ways[word],
                   itself * plain[word], itself & (word < len(own.keys) - 1))

    def look_up(packed: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows:
            find = frequent if asked["neighbours"].null_count else rare
            for start, texts, *values in find(packed.to_pylist(), asked):
                if len(own := np.flatnonzero(np.bincount(texts))):
                    sums = np.array([np.bincount(texts, v)[own] for v in values])
                    out.append({"start": start, "texts": pack(own), "sums": sums.tobytes()})
        return pa.Table.from_pylist(out, schema=schema)

    def add_up(parts: pa.Table) -> pa.Table:
        texts = [unpack(t) for t in parts["texts"].to_pylist()]
        total = np.zeros((3, max(int(own[-1]) + 1 for own in texts)))
        for own, data in zip(texts, parts["sums"].to_pylist(), strict=True):
            sums = np.frombuffer(data).reshape(-1, len(own))
            total[:len(sums), own] += sums
        return pa.table({"row": np.arange(total.shape[1]) + parts["start"][0].as_py(), "score": total[0],
                         "base": total[1], "known": total[2].astype(np.int64)})

    found = packed.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(
        look_up, "start long, texts binary, sums binary")
    return found.groupBy("start").applyInArrow(add_up, "row long, score double, base double, known long")


def score_texts(df: DataFrame, model: Automaton, table: Arcs, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Log10 probabilities of every text.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score`` (the automaton's). All unseen words are one event. Null and empty
    texts hold the end only. Repeated rows are scored each; other columns are
    left out.
    """
    kind = dict(df.dtypes)[id_column]
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    schema = pa.schema([
        ("row", pa.int64()), ("id", id_type), ("tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()),
        ("score", pa.float64()), ("first", pa.int64()), ("second", pa.int64()), ("bucket", pa.int32()),
        ("arcs", pa.binary()), ("neighbours", pa.binary()), ("texts", pa.binary())])
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = sent.value
        number, nothing = automaton.number(), len(automaton.keys)
        arcs, gains = np.append(automaton.arcs, LAST), np.append(automaton.gains, 0.0)
        way, plain = np.log10(automaton.root()) + automaton.failure(), np.log10(automaton.counts + 1.0)
        start = row = TaskContext.get().partitionId() << 40
        far, rare, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids, following, ends = _sequence(part.column(1).to_pylist(), number, nothing)
                text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                known = ids >= 0
                score, base = np.zeros(len(ids)), np.zeros(len(ids))
                score[known], base[known] = way[ids[known]], plain[ids[known]]
                near = np.flatnonzero(known & (following >= 0) & (following < nothing))
                arc = ids[near] * nothing + following[near]
                place = np.searchsorted(arcs, arc)
                hit = arcs[place] == arc
                score[near[hit]] += gains[place[hit]]
                far.append((arc[~hit], text[near[~hit]] + row - start))
                words, neighbours, places = _neighbours(ids, following, nothing)
                # an arc to another word that is not frequent is a row of its own
                rare.append((words, np.where(neighbours < 0, nothing, neighbours), text[places] + row - start))
                held += len(far[-1][0]) + len(words)
                rows = row + np.arange(len(ends))
                row += len(ends)
                sums = [np.bincount(text, x, len(ends)) for x in (known, base, score)]
                yield batch_of(row=rows, id=part.column(0).cast(id_type), tokens=np.diff(ends, prepend=0),
                               known=sums[0].astype(np.int64), base=sums[1], score=sums[2])
                both = np.flatnonzero(~known & (following < 0))
                yield batch_of(row=rows[text[both]], first=ids[both], second=following[both])
                if held > 1_000_000:
                    yield flush(far, rare, start)
                    far, rare, held, start = [], [], 0, row
        if far:
            yield flush(far, rare, start)

    def batch_of(**columns) -> pa.RecordBatch:
        none = {f.name: pa.nulls(len(columns["row"]), f.type) for f in schema}
        return pa.RecordBatch.from_pydict(none | columns, schema=schema)

    def flush(far: list, rare: list, start: int) -> pa.RecordBatch:
        arcs, texts = map(np.concatenate, zip(*far, strict=True))
        order = np.argsort(arcs, kind="stable")
        rows = [{"row": start, "bucket": bucket, "arcs": pack(np.diff(own, prepend=0)), "texts": pack(of)}
                for bucket, own, of in sent.value.deal(arcs[order], texts[order])]
        words, neighbours, texts = map(np.concatenate, zip(*rare, strict=True))
        order = np.argsort(words, kind="stable")
        rows += [{"row": start, "bucket": bucket, "arcs": pack(np.diff(own, prepend=0)), "neighbours": pack(beside),
                  "texts": pack(of)}
                 for bucket, own, beside, of in sent.value.deal_rare(words[order], neighbours[order], texts[order])]
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    # written, since a text's row number must be the same for all ways
    parts = reliable_checkpoint(map_batches(
        df.select(id_column, text_column), run, f"row long, id {kind}, tokens long, known long, base double, "
        "score double, first long, second long, bucket int, arcs binary, neighbours binary, texts binary"),
        "text-parts")
    asked = parts.where("bucket is not null").select(
        F.col("row").alias("start"), "bucket", "arcs", "neighbours", "texts")
    between = parts.where("first is not null").select("row", "first", "second").join(table.others, ["first", "second"])
    return (
        parts.where("tokens is not null").select("row", "id", "tokens", "known", "base", "score")
        .unionByName(_look_up(asked, table.packed, sent), allowMissingColumns=True)
        .unionByName(between.select("row", "score"), allowMissingColumns=True)
        .groupBy("row").agg(F.max("id").alias("id"), F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
                            F.sum("base").alias("base"), F.sum("score").alias("score"))
        .select(F.col("id").alias(id_column), "n_tokens", "n_known",
                F.lit(model.tokens).cast("long").alias("train_tokens"),
                (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.types + 1))))
                .alias("base_score"), "score"))
