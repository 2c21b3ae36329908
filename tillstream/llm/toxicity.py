"""Toxicity scores by weak supervision.

Terms that go with toxic labels become voters: whole words (a lexicon) and
word beginnings (patterns that also meet unseen forms). A generative label
model estimates how often each voter speaks up in toxic and in clean texts,
and how far voters repeat each other. The given labels, softened by its
posterior ones, train a linear classifier over the terms, which then scores any
text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrow import BoundedMemo, map_batches, per_row

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 or b == 39 else 32
                for b in range(256))
"""ASCII letters in lower case, other ASCII bytes as spaces, and the bytes of other letters."""

BEGINNINGS = (4, 5, 6, 7)
"""Lengths in bytes of the word beginnings that may be patterns."""

EVIDENCE = 14.0
"""Least log-likelihood gain by which a term must tell toxic texts from others."""


def words_of(text: str | None) -> set[bytes]:
    return set((text or "").encode("utf-8", "replace").translate(LETTERS).split())


def parts_of(word: bytes) -> list[bytes]:
    """The word itself and its beginnings, which end in a star."""
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) >= n)]


def terms_in(parts: Iterable[list[bytes]]) -> set[bytes]:
    """Terms of a text from the parts of its distinct words.

    A beginning that two or three different words share is a term of its own
    with as many more stars: chance brings one such word, a habit several.
    """
    seen = Counter(p for part in parts for p in part)
    return seen.keys() | {p + b"*" * (k - 1) for p, n in seen.items() if n > 1 for k in (2, 3) if n >= k}


@dataclass
class ToxicityModel:
    """A weight for each term, and the score of a text without any."""

    weights: dict[bytes, float]
    bias: float

    def scorer(self):
        used = {t.rstrip(b"*") + b"*" * (b"*" in t) for t in self.weights}
        known = BoundedMemo(lambda w: tuple(p for p in parts_of(w) if p in used), 100_000)

        def score(text: str | None) -> float:
            found = terms_in(filter(None, map(known.__getitem__, words_of(text)))) & self.weights.keys()
            return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, sorted(found))))))

        return score


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of the toxic class for each row of a 0/1 vote matrix.

    Expectation maximisation over the voters' rates of speaking up in either
    class, started at their rates by the given labels. Voters that go together
    within a class share their weight.
    """
    posterior = toxic.astype(float)
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        rates = [(votes.T @ p + 0.05) / (p.sum() + 1) for p in (posterior, 1 - posterior)]
        rates = [np.clip(r, 1e-6, 1 - 1e-6) for r in rates]
        centred = votes - posterior[:, None] * rates[0] - (1 - posterior)[:, None] * rates[1]
        scale = np.sqrt((centred**2).sum(0)) + 1e-9
        together = np.clip((centred / scale).T @ (centred / scale), 0, 1)
        share = 1 / together.sum(0).clip(1)
        silent = np.log((1 - rates[0]) / (1 - rates[1])) * share
        speaks = np.log(rates[0] / rates[1]) * share
        odds = np.log(prior / (1 - prior)) + silent.sum() + votes @ (speaks - silent)
        after = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(after - posterior).max() < 1e-4:
            break
        posterior = after
    return posterior


def linear_weights(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int,
                   steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features given as (row, column) pairs, by Adam."""
    weights = np.zeros(width + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = weights[-1] + np.bincount(rows, weights[columns], len(target))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows], width), error.sum()) / len(target)
        slope[:-1] += 1e-6 * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit_toxicity(df: DataFrame, labels: DataFrame, sample: int = 20_000, most_terms: int = 2000,
                 id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic") -> ToxicityModel:
    """Learn from texts whose ids stand in ``labels`` (0 or 1; other rows are left out).

    At most about ``sample`` labelled rows are used, chosen by a hash of the id;
    what reaches the driver is bounded by ``sample`` and ``most_terms``. Without
    any label every text scores near 0; with labels of one kind only, near that kind.
    """
    labels = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    share = min(1.0, sample / max(1, labels.count()))
    chosen = (labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_003)) < share * 1_000_003)
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label")))
    # the chosen labels are bounded by the sample, so they can go to every task
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "text", "label")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(batch.column(i).to_pylist() for i in (1, 2)), strict=True):
                seen[label].update(terms_in(map(parts_of, words_of(text))))
        terms = [*seen[1].keys() | seen[0].keys()]
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pa.RecordBatch.from_pydict({"term": pa.array(part, pa.binary()), **{
                name: pa.array([seen[i][t] for t in part], pa.int64())
                for i, name in enumerate(("clean", "toxic"))}})

    base = chosen.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < base < 1:
        return ToxicityModel({}, 30.0 if base else -30.0)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = (F.col("toxic") * F.log(share / base)
            + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0))
    terms = (map_batches(texts, count, "term binary, clean long, toxic long").groupBy("term")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") > 0).where((share > 2 * base) & (share > 0.4) & (gain > EVIDENCE))
             .orderBy(F.desc("toxic"), "term").limit(most_terms).collect())
    if not terms:
        return ToxicityModel({}, -30.0)
    names = [bytes(r["term"]) for r in terms]
    at = {t: i for i, t in enumerate(names)}

    def hits(batch: pa.RecordBatch) -> dict:
        found = [sorted(at[t] for t in terms_in(map(parts_of, words_of(x))) & at.keys())
                 for x in batch.column(1).to_pylist()]
        return {"id": batch.column(0).cast(pa.string()), "label": batch.column(2), "terms": found}

    schema = pa.schema([("id", pa.string()), ("label", pa.int32()), ("terms", pa.list_(pa.int32()))])
    rows = sorted(map_batches(texts, per_row(hits, schema), "id string, label int, terms array<int>")
                  .collect(), key=lambda r: (r["id"], r["terms"]))
    toxic = np.array([r["label"] for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r["terms"]) for r in rows])
    column = np.array([t for r in rows for t in r["terms"]], np.int64)
    votes = np.zeros((len(rows), min(len(names), 256)), np.float32)
    voting = column < votes.shape[1]
    votes[row[voting], column[voting]] = 1
    # the model corrects the given labels, which may err, but does not replace them
    target = (label_model(votes, toxic) + 2 * toxic) / 3
    weights, bias = linear_weights(row, column, target, len(names))
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias)


def score_toxicity(df: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score every text: the id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up).

    Null and empty texts get the score of a text without toxic terms. Repeated
    rows repeat; other columns are left out.
    """
    kind = dict(df.dtypes)[id_column]
    types = {"bigint": pa.int64(), "int": pa.int32()}
    schema = pa.schema([("id", types.get(kind, pa.string())), ("score", pa.float64()),
                        ("predicted", pa.int32())])
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = sent.value.scorer()

        def rows(batch: pa.RecordBatch) -> dict:
            scores = [score(t) for t in batch.column(1).to_pylist()]
            return {"id": batch.column(0), "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

        return per_row(rows, schema)(batches)

    found = map_batches(df.select(id_column, text_column), run, f"id {kind}, score double, predicted int")
    return found.withColumnRenamed("id", id_column)


def drop_toxic(df: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows whose text scores below 0.5, with all their columns."""
    place = df.columns.index(text_column)
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = sent.value.scorer()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield part.filter(pa.array([score(t) < 0.5 for t in part.column(place).to_pylist()],
                                           pa.bool_()))

    return map_batches(df, run, df.schema)
