"""Passage removal against a direct reading of its definition."""

import random

import pytest

from toxlens.llm.substrings import remove_repeated_passages


def direct(rows, width):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("width", [1, 3, 20])
def test_matches_direct_reading(spark, width):
    rng = random.Random(width)
    passages = [" ".join(rng.choices("abcdefghij", k=rng.randint(1, 40))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t\x0b "]).join(rng.choices(passages, k=rng.randint(0, 5)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, " \n"), (83, "é b c " * 30), (84, "é b c " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, width).collect()}
    assert got == direct(rows, width)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, id long, first string, n_words string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(25)))
    rows = [(1, text, 5, "x", "y"), (2, text, None, None, None), (2, text, 6, "x", "y"), (None, text, 7, "x", "y")]
    got = [(r.doc_id, r.n_removed) for r in remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == [(1, 0), (2, 25), (2, 25), (None, 0)]
