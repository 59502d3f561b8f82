"""Discussion threads against a plain union of reply links."""

from __future__ import annotations

import pytest

from toxlens.plans.threads import thread_toxicity


def expected(rows):
    by_id = {r.id: (r.parent_id, int((r.target or 0) > 0.5)) for r in rows}
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for i, (parent, _) in by_id.items():
        if parent is not None:
            root[find(i)] = find(parent)
    threads = {}
    for i, (parent, label) in by_id.items():
        answered = parent != i and parent in by_id and by_id[parent][1]
        threads.setdefault(find(i), []).append((i, 1, label, int(bool(answered)), int(bool(answered and label))))
    return sorted((min(r[0] for r in t), *(sum(r[k] for r in t) for k in range(1, 5))) for t in threads.values())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_threads_match_a_plain_union(spark, odd_dir, scale):
    folder = odd_dir.replace("odd", scale)
    rows = spark.read.parquet(f"{folder}/comments.parquet").select("id", "parent_id", "target").collect()
    assert sorted(tuple(r) for r in thread_toxicity(spark, folder).collect()) == expected(rows)


def test_chains_loops_and_missing_parents(spark, tmp_path):
    # The comments are made up for the test.
    from toxlens.sources.tables import COMMENTS_SCHEMA
    links = [(i, i - 1) for i in range(2, 40)] + [(1, None), (50, 51), (51, 50), (60, 60), (70, 99), (71, 99), (80, None)]
    rows = [tuple({"id": i, "parent_id": p, "target": 1.0 if i % 2 else None}.get(f.name) for f in COMMENTS_SCHEMA) for i, p in links]
    spark.createDataFrame(rows, COMMENTS_SCHEMA).write.parquet(str(tmp_path / "comments.parquet"))
    got = sorted(tuple(r) for r in thread_toxicity(spark, str(tmp_path)).collect())
    assert got == expected(spark.read.parquet(str(tmp_path / "comments.parquet")).collect())
    assert [r[:2] for r in got] == [(1, 39), (50, 2), (60, 1), (70, 2), (80, 1)]
