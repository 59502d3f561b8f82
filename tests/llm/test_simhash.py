"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from toxlens.llm import simhash
from toxlens.llm.simhash import keep_one_of_each_group, simhash_groups
from toxlens.operators.components import connected_components


def direct_mark(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(marks):
    group = {d: d for d in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(30):
        words = rng.choices(["Ab", "cd", "ÉF", "gh", "ij", "kl", "mn"], k=rng.choice([1, 2, 150, 300]))
        for _ in range(rng.randint(1, 5)):
            rows.append((len(rows), " ".join(words)))
            if len(words) > 2:
                words[rng.randrange(len(words))] = "xy"
    rows += [(900, None), (901, " \n"), (902, ""), (903, "a b c " * 5000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, mark int, `group` string")
    got = {r.doc_id: (r.mark % (1 << 64), r.group) for r in simhash_groups(docs.repartition(4)).collect()}
    marks = {i: direct_mark(t) for i, t in rows}
    groups = direct_groups(marks)
    assert got == {i: (marks[i], groups[i]) for i in marks}
    assert {r.doc_id for r in keep_one_of_each_group(docs).collect()} == set(groups.values())


@pytest.mark.parametrize("limit", [1, 64])
def test_links_in_cells_join_close_marks(monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE", limit)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 64, 6, np.uint64)
    marks = np.unique(np.concatenate([base] + [base ^ (np.uint64(1) << np.uint64(b)) for b in rng.integers(0, 64, 9)]))
    a, b = simhash.close_pairs(np.zeros(len(marks), np.uint64), marks)
    assert (np.bitwise_count(marks[a] ^ marks[b]) <= 2).all()
    roots = simhash.local_roots(len(marks), a, b)
    far = np.bitwise_count(marks[:, None] ^ marks[None, :])
    assert ((far <= 2) <= (roots[:, None] == roots[None, :])).all() and len(set(roots)) == 6


def test_components_of_chains_and_empty_input(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 7), (200, 201), (201, 202), (5, 5)]
    random.Random(1).shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**dict.fromkeys([*range(41), 100], 0), **dict.fromkeys([200, 201, 202], 200)}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_groups(none).count() == 0 and keep_one_of_each_group(none).count() == 0
