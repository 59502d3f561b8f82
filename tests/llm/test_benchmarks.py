"""Benchmark hits against a direct scan of every window."""

import random
import re

from toxlens.llm.benchmarks import benchmark_hits, remove_contaminated


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def direct(doc, items, width=13):
    w, hit, found = words(doc), set(), set()
    for item, text in items:
        b = words(text)
        n = min(width, len(b))
        for s in range(len(b) - n + 1 if n else 0):
            for i in range(len(w) - n + 1):
                if w[i:i + n] == b[s:s + n]:
                    hit.update(range(i, i + n))
                    found.add(item)
    return len(w), sorted(hit), sorted(str(i) for i in found if i is not None)


def test_matches_direct_scan(spark):
    rng = random.Random(1)
    make = lambda n: " ".join(rng.choices(["a", "B", "é", "É", "c3", "d"], k=n))
    items = [(i, make(rng.choice([13, 14, 20, 30]))) for i in range(8)]
    items += [(10, "one"), (9, "Two, three"), (11, ""), (12, None), (None, make(15)), (3, make(13)), (3, make(13))]
    docs = [(0, None), (1, ""), (2, "..."), (3, "x one-two THREE"), (4, "two three"), (5, "one")]
    for i in range(6, 60):
        text = make(rng.randint(0, 30))
        for _ in range(rng.randint(0, 2)):
            passage = (rng.choice(items)[1] or "").split()
            cut = rng.randint(0, 4)
            text += "; " + " ".join(passage[cut:]) + " " + make(rng.randint(0, 60))
        docs.append((i, text))
    left = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    right = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in benchmark_hits(left, right).collect()}
    want = {i: direct(text, items) for i, text in docs}
    assert got == want
    kept = {r.doc_id for r in remove_contaminated(left, right).collect()}
    assert kept == {i for i, (n, hit, _) in want.items() if not hit or 20 * len(hit) < n}


def test_long_item(spark):
    item = [f"w{i}" for i in range(20_000)]
    cuts = [(at, at + n) for at in [*range(40, 120), 9_999, 19_980, 19_987] for n in (12, 13, 30)]
    docs = [(i, " ".join(["x", *item[a:b], "y"])) for i, (a, b) in enumerate(cuts)]
    got = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    sizes = {i: len(item[a:b]) for i, (a, b) in enumerate(cuts)}
    assert {r.doc_id: (r.hit_words, r["items"]) for r in got} == {
        i: (list(range(1, n + 1)), ["7"]) if n >= 13 else ([], []) for i, n in sizes.items()}


def test_long_text_of_hits(spark):
    docs = spark.createDataFrame([(1, "yes " * 200_000)], "doc_id long, text string")
    row = benchmark_hits(docs, spark.createDataFrame([(1, "yes"), (2, "Yes!")], "item_id long, text string")).first()
    assert (row.n_words, len(row.hit_words), row["items"]) == (200_000, 200_000, ["1", "2"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_hits(docs, none).collect()] == [(1, 2, [], [])]
    assert benchmark_hits(docs.limit(0), spark.createDataFrame([(1, "a")], none.schema)).count() == 0
