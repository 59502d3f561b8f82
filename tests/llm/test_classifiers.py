"""Language identification and toxicity on held-out rows made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from toxlens.llm.language import fit_language_model, identify_language, keep_known_languages
from toxlens.llm.toxicity import ALPHA, BETA, L1, L2, fit_toxicity, score_toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "ung", "er"], "cc": ["é", "ou", "que", "le"]}


def word(rng, lang):
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))


def test_language(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(word(rng, lang) for _ in range(rng.choice([3, 40]))), lang)
            for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 -- 3.4", "aa"), (1003, "漢字", None), (1004, "KALOMI! " * 40_000, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, lang string, score double")
    model = fit_language_model(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i >= 200]) > .97
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1004].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values())
    kept = keep_known_languages(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.score >= .4}
    nothing = fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.limit(0), model).count() == 0


def test_rare_language_takes_no_other_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(word(rng, lang) for _ in range(20)), lang) for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows + [(1000, "zyx wvu zyx", "rare")], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 200 or doc_id = 1000"))
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()}
    assert np.mean([got[i] == lang for i, _, lang in rows if i >= 200]) > .97
    assert got[1000] == "rare"


def test_toxicity(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        words = [word(rng, "aa") for _ in range(rng.randint(5, 60))]
        toxic = rng.random() < .3
        if toxic:  # invented marker words: either word alone is clean, side by side they are toxic
            at = rng.randrange(len(words))
            words[at:at] = rng.choice([["Zorg!"], ["fee", "fum"], ["fee", word(rng, "aa"), "fum"]])
        elif rng.random() < .3:
            words += [rng.choice(["fee", "fum"])]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 2400"))
    assert 0 < np.count_nonzero(model) < len(model) / 50
    odd = spark.createDataFrame([(5000, None, None), (5001, "", 1), (5002, "zorg " * 50_000, None)], docs.schema)
    got = {r.doc_id: r.score for r in score_toxicity(docs.union(odd), model).collect()}
    held_out = [((got[i] >= .5) == bool(y)) for i, _, y in rows if i >= 2400]
    assert np.mean(held_out) > .95
    assert got[5000] == got[5001] < .5 < got[5002]
    assert not fit_toxicity(docs.limit(0)).any() and score_toxicity(docs.limit(0), model).count() == 0


def test_language_scores_as_in_plain_python(spark):
    rng = random.Random(7)
    texts = [(i, " ".join(word(rng, lang) for _ in range(12)), lang) for i in range(150) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    counts = defaultdict(lambda: defaultdict(Counter))  # kind of key: key: language

    def grams(w, size):
        return [f"^{w}$"[i:i + size] for i in range(len(w) + 3 - size)]
    for i, text, lang in texts[:100]:
        for w in text.split():
            counts[0][w][lang] += 1
            for size in range(1, 6):
                for g in grams(w, size):
                    counts[size][g][lang] += 1

    def logs(size, key):
        totals = {x: sum(c[x] for c in counts[size].values()) for x in SYLLABLES}
        return [math.log(counts[size][key][x] / totals[x] + .5 / sum(totals.values())) for x in SYLLABLES]

    def score(w):
        if w in counts[0]:
            return logs(0, w)
        known = next(k for size in range(5, 0, -1) if (k := [g for g in grams(w, size) if g in counts[size]]))
        return np.mean([logs(len(known[0]), g) for g in known], axis=0)
    got = {r.doc_id: r for r in identify_language(docs, fit_language_model(docs.where("doc_id < 100"))).collect()}
    for i, text, _ in texts[100:]:
        total = np.sum([score(w) for w in text.split()], axis=0)
        chance = np.exp(total - total.max())
        assert got[i].lang_pred == list(SYLLABLES)[chance.argmax()]
        assert abs(got[i].score - chance.max() / chance.sum()) < 1e-4


def test_toxicity_learns_as_in_plain_python(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 9))), rng.randint(0, 1)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    z, n = Counter(), Counter()

    def weight(f):
        return 0.0 if abs(z[f]) <= L1 else (math.copysign(L1, z[f]) - z[f]) / ((BETA + math.sqrt(n[f])) / ALPHA + L2)

    def found(text):
        w = text.split()
        return {"intercept", *w, *zip(w, w[1:]), *zip(w, w[2:], "x" * len(w))}

    def chance(text):
        return 1 / (1 + math.exp(-sum(map(weight, found(text)))))
    for row in docs.orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id").collect():
        g, old = chance(row.text) - row.toxic, {f: weight(f) for f in found(row.text)}
        for f, w in old.items():
            z[f] += g - (math.sqrt(n[f] + g * g) - math.sqrt(n[f])) / ALPHA * w
            n[f] += g * g
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, rounds=1)).collect()}
    assert max(abs(got[i] - chance(text)) for i, text, _ in rows) < 1e-4


def test_rare_marker_words_are_learnt(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(word(rng, "aa") for _ in range(15)) + (" zorg" if i % 250 == 0 else ""), int(i % 250 == 0)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(1, "zorg"), (2, "kalo")], "doc_id long, text string")

    for shard_rows in (4000, 500, 250):  # at 250 rows, most shards see the marker once at most
        got = {r.doc_id: r.score for r in score_toxicity(odd, fit_toxicity(docs, shard_rows=shard_rows)).collect()}
        assert got[1] > got[2]
