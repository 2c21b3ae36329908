"""Operators on whole tables, compared with brute force."""

import math
import os
import random
from collections import Counter
from urllib.parse import urlparse

import numpy as np

import corpus_pipeline
from tests.conftest import data_dir
from tillstream.llm import language_model, mixing, ngram_join, top_k, toxicity, vector_duplicates
from tillstream.llm.components import least_reachable


def groups_of(ids, linked):
    """The smallest id that each id reaches, by trying all pairs."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 100)], "a long, b long")
    found = {r["id"]: r["component_id"] for r in least_reachable(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


def test_similar_texts_are_grouped(spark):
    rng = random.Random(3)
    rows = []
    for family in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(30, 90))]
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(50)}"
            rows.append((len(rows), " ".join(copy), family))
    rows += [(900, None, 0), (901, "", 0), (902, "two words", 0), (903, "Two\nWORDS", 0), (904, " ", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    sets = {i: set(ngram_join.ngram_set(t, 3).tolist()) for i, t, _ in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups_of(sets, linked)
    found = ngram_join.link_texts(df, n=3, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), want[i]) for i, s in sets.items()}
    assert ngram_join.link_texts(df.limit(0)).count() == 0


def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [rng.normal(size=8) for _ in range(150)]
    rows += [rows[i % 7] + rng.normal(size=8) * 0.02 for i in range(60)] + [rows[3]] * 5
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [(900, None), (901, [math.nan] * 8), (902, [1.0, None] * 4), (903, [1.0]), (904, [0.0] * 8)]
    return np.array([r for _, r in data]), spark.createDataFrame(
        data + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as score", "2 as n_links")


def test_groups_equal_brute_force_where_texts_quote_the_same_passages(spark):
    rng = np.random.default_rng(11)
    word = lambda count: [f"w{i}" for i in rng.integers(0, 300, count)]
    passages = [word(30) for _ in range(4)]
    texts = []
    for family in range(40):
        base = word(int(rng.integers(3, 90)))
        if family % 2:
            base += passages[family % 4]
        for _ in range(int(rng.integers(1, 9))):
            copy = list(base)
            for place in rng.integers(0, len(copy), int(rng.integers(0, 5))):
                copy[place] = f"w{rng.integers(0, 300)}"
            texts.append(" ".join(copy))
    sets = [set(ngram_join.ngram_set(t, 4).tolist()) for t in texts]
    for percent in (80, 85):
        want = groups_of(range(len(texts)), [
            (a, b) for a in range(len(texts)) for b in range(a)
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])])
        found = ngram_join.link_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                      n=4, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in found} == want


def test_similar_sets_share_one_of_their_first_differences():
    rng, percent, met = np.random.default_rng(3), 80, 0
    for _ in range(60):
        hub = np.unique(rng.integers(0, 400, 60).astype(np.uint64))
        version = np.union1d(hub[rng.random(len(hub)) > 0.12], rng.integers(400, 900, 8).astype(np.uint64))
        sets = [np.union1d(base[rng.random(len(base)) > rng.uniform(0, 0.1)],
                           rng.integers(0, 60, rng.integers(0, 4)).astype(np.uint64))
                for base in (hub, version) for _ in range(12)]
        found = [ngram_join.differences(s, hub, percent) for s in sets]
        for i, (linked, keys) in enumerate(found):
            own = set(sets[i].tolist())
            assert linked == (100 * len(own & set(hub.tolist())) >= percent * len(own | set(hub.tolist())))
            for j in range(i):
                other = set(sets[j].tolist())
                if 100 * len(own & other) >= percent * len(own | other) and not (linked and found[j][0]):
                    met += 1
                    assert np.intersect1d(keys, found[j][1]).size
    assert met > 100


def test_sets_apart_from_their_hub_meet_by_few_differences():
    rng, percent, met, pairs, before = np.random.default_rng(4), 80, 0, 0, 0
    hub = np.arange(100, dtype=np.uint64)

    def version(base, start, added):  # new values are rare and stand first
        return np.append(np.arange(start, start + added, dtype=np.uint64), base[rng.random(len(base)) > 0.04])

    families = [version(hub[rng.random(100) > 0.15], 1000 * f, 12) for f in range(1, 13)]
    sets = [version(f, 100_000 + 100 * (12 * i + j), 2) for i, f in enumerate(families) for j in range(4)]
    found = [(s, *ngram_join.differences(s, hub, percent), ngram_join.early_differences(s, hub, percent)) for s in sets]
    found = [f for f in found if not f[1]]
    for i, (own, _, keys, early) in enumerate(found):
        for other, _, others, also in found[:i]:
            meet = np.intersect1d(keys[:early], others[:also]).size > 0
            pairs, before = pairs + meet, before + (np.intersect1d(keys, others).size > 0)
            if 100 * np.intersect1d(own, other).size >= percent * np.union1d(own, other).size:
                met += 1
                assert meet
    assert met > 20 and pairs < 0.6 * before


def test_top_products_equal_brute_force(spark):
    rows, df = vectors(spark)
    whole = np.floor(np.vstack([rows, np.zeros(8)]) * 64)
    ids = np.array([*range(len(rows)), 904])
    want = []
    for q in range(0, len(rows), 10):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:4]
        want += [(q, n + 1, ids[j], score[j]) for n, j in enumerate(best)]
    found = top_k.top_products(df, df.where("vec_id % 10 = 0 and vec_id < 900"), k=4, sample=40, pivots=5)
    assert sorted(map(tuple, found.collect())) == want
    assert top_k.top_products(df.limit(0), df).count() == 0


def test_near_vectors_are_linked(spark):
    rows, df = vectors(spark)
    near = vector_duplicates.unit(rows)
    near = near @ near.T >= 0.95
    want = groups_of(range(len(rows)), np.argwhere(near).tolist())
    found = {r["vec_id"]: r for r in vector_duplicates.link_vectors(df).collect()}
    assert len(found) == len(rows) + 5
    right = [found[i]["n_links"] == near[i].sum() - 1 and found[i]["component_id"] == c for i, c in want.items()]
    assert np.mean(right) >= 0.95
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i in range(900, 905))
    assert vector_duplicates.link_vectors(df.limit(0)).count() == 0


def test_near_vectors_meet_across_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CLUSTER", 20)
    rng = np.random.default_rng(8)
    rows = vector_duplicates.unit(rng.normal(size=(6000, 32)))
    aside = vector_duplicates.unit(rng.normal(size=(300, 32)))
    aside = vector_duplicates.unit(aside - (aside * rows[:300]).sum(1)[:, None] * rows[:300])
    cosine = rng.uniform(0.951, 0.97, (300, 1))
    rows = np.vstack([rows, cosine * rows[:300] + np.sqrt(1 - cosine**2) * aside])
    rows = np.vstack([rows, vector_duplicates.unit(rows[999] + rng.normal(size=(200, 32)) * 0.01)])
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    exact = (rows @ rows.T >= 0.95).sum(1) - 1
    found = {r["vec_id"]: r["n_links"] for r in vector_duplicates.link_vectors(df, wanted_recall=0).collect()}
    assert all(found[i] <= n for i, n in enumerate(exact))
    assert np.mean([found[i] / exact[i] for i in np.flatnonzero(exact[:6300])]) >= 0.95
    # a large group does not hide that the links of all pairs are missing
    packed, length = vector_duplicates.packed_vectors(df, vector_duplicates.unit, "vec_id", "embedding")
    packed = packed.selectExpr("id", "vector", "1L as copies")
    links = spark.createDataFrame([(i, int(n)) for i, n in enumerate(exact) if n > 1], "id long, links long")
    assert vector_duplicates.audit_recall(packed, links, length, 0.95) < 0.5


def test_no_link_between_vectors_is_left_out(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CLUSTER", 20)
    rng = np.random.default_rng(5)
    # near the threshold, and in more clusters than a vector is searched in
    rows = vector_duplicates.unit(np.repeat(rng.normal(size=(150, 16)), 12, axis=0) + rng.normal(size=(1800, 16)) * 0.2)
    near = rows @ rows.T >= 0.95
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    want = groups_of(range(len(rows)), np.argwhere(near).tolist())
    found = vector_duplicates.link_vectors(df, overlap=1, wanted_recall=0).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        i: (near[i].sum() - 1, c) for i, c in want.items()}


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(0, 40), source) for i, source in enumerate(["a"] * 30 + ["b"] * 200 + [None] * 90)]
    rows += [(900, None, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size")
    found = mixing.mix_sources(df).collect()
    assert sorted(map(tuple, mixing.mix_sources(df).collect())) == sorted(map(tuple, found))
    taken, size, target = Counter(), Counter(), {}
    source = {i: s for i, _, s in rows}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        size[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(taken[s] == math.floor(target[s]) for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 and target["a"] == 3 * size["a"]
    assert mixing.mix_sources(df.limit(0)).count() == 0


def pair_model(texts, discount, pair_discount=0.75):
    """The probability of a word after another, by the definition of backing off."""
    words = Counter(w for ws in texts for w in ws)
    pairs = Counter(p for ws in texts for p in zip(ws, ws[1:]))
    total = sum(words.values())

    def root(w):
        return (words[w] - discount if w in words else discount * len(words)) / total

    def chance(a, b):
        if a not in words:
            return root(b)
        after = sum(v == a for v, _ in pairs)
        seen = pairs[a, b] - pair_discount if (a, b) in pairs else 0
        return seen / words[a] + pair_discount * after / words[a] * root(b)

    return words, root, chance


def test_text_probabilities(spark):
    rows = [(i, "the cat sat on the mat " * (i % 4) + f"word{i % 9} rare{i} after{i // 2}") for i in range(60)]
    rows += [(900, None), (901, "NEW"), (902, "the rare7 after3 new rare7 after3 the"), (903, "rare1 rare2 mat")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = {i: [*(t or "").lower().split(), "end"] for i, t in rows}
    for frequent, most_arcs in ((6, 4), (200_000, 1_000_000), (30, 0)):
        model, table = language_model.fit_language_model(
            df.where("doc_id < 900").select("text"), frequent=frequent, most_arcs=most_arcs)
        seen, root, chance = pair_model([ws for i, ws in tokens.items() if i < 900], model.discount)
        total = sum(seen.values())
        found = language_model.score_texts(df, model, table).collect()
        assert len(found) == len(rows)
        for r in found:
            words = tokens[r["doc_id"]]
            base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
            score = math.log10(root(words[0])) + sum(math.log10(chance(a, b)) for a, b in zip(words, words[1:]))
            assert (r["n_tokens"], r["n_known"]) == (len(words), sum(seen[w] > 0 for w in words))
            assert abs(r["base_score"] - base) < 1e-9 and abs(r["score"] - score) < 1e-9
    # the arcs of a state and its failure arc share out a probability of 1
    for state in ("the", "mat", "word3", "rare7"):
        assert abs(sum(chance(state, w) for w in [*seen, "new"]) - 1) < 1e-9
    none, table = language_model.fit_language_model(df.limit(0).select("text"))
    assert language_model.score_texts(df, none, table).count() == len(rows)


def test_rare_words_take_little_room(spark, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{'often' if i % 3 else 'seldom'}{n % 300 if i % 3 else n}"
                      for i, n in enumerate(rng.integers(0, 40_000, 60))) for _ in range(5000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(4)
    tables = []
    write = language_model.reliable_checkpoint
    monkeypatch.setattr(language_model, "reliable_checkpoint", lambda *a: tables.append(write(*a)) or tables[-1])
    model, table = language_model.fit_language_model(df.select("text"), frequent=301)
    assert language_model.score_texts(df, model, table).count() == len(texts)
    written = sum(os.path.getsize(urlparse(f).path) for t in tables for f in t.inputFiles())
    assert written < 2 * sum(map(len, texts))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(11)  # the insults are made up for the test
    rows = []
    for i in range(600):
        words = [f"{rng.choice('bcdfg')}{rng.randrange(300)}" + "lorem" for _ in range(rng.randint(3, 30))]
        if i % 5 == 0:
            words.insert(0, rng.choice(["Zorgbat", "zorgly!", "grubnik"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.drop("toxic"), df.where("doc_id < 400").select("doc_id", "toxic"))
    odd = df.select("doc_id", "text").unionByName(spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string"))
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(odd, model).collect()}
    assert np.mean([found[i] == y for i, _, y in rows if i >= 400]) > 0.98
    assert found[900] == found[901] == 0
    kept = toxicity.drop_toxic(df, model)
    assert kept.columns == df.columns and kept.where("toxic = 1").count() <= 2


def test_pipeline_keeps_to_its_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.where("not round_trip").count() == 0
    assert found.join(docs, "doc_id", "left_anti").count() == 0 and found.count() > 0


def test_the_mix_keeps_repeated_ids_apart(spark):
    # Made-up documents: three rows share an id, two of them whole copies, and names clash with the stage's own.
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (1, "a b c d e f", "x"), (None, "g h", "x"), (2, None, "x"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "0 AS times", "1 AS copy", "2 AS id", "3 AS row", "4 AS size")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    # one source has all the words, so each document with words enters once
    assert sorted(r["text"] for r in mixed.collect()) == ["a b c", "a b c", "a b c d e f", "g h"]
    assert corpus_pipeline.mix(spark, docs.limit(0), "").count() == 0
