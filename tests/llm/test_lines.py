"""Boilerplate lines against a direct count."""

import random
from collections import Counter, defaultdict

from toxlens.llm.lines import remove_boilerplate_lines


def direct(rows, min_pages, ratio=.08):
    """The lines to cut from the pages of each host."""
    bodies, cut = defaultdict(set), {}
    for _, text, host, *_ in rows:
        bodies[host].add(text)
    for host, texts in bodies.items():
        pages = [[x.strip(" ") for x in t.split("\n")] for t in texts if t is not None]
        holds = Counter(x for page in pages for x in set(page) - {""})
        often = {x for x, n in holds.items() if n >= min_pages and n > ratio * len(texts)}
        own = Counter()
        for text in filter(None, texts):
            lines = text.split("\n")
            if 2 * sum(len(x) for x in lines if x.strip(" ") not in often) >= sum(map(len, lines)):
                own.update({x.strip(" ") for x in lines})
        cut[host] = {x for x in often if own[x] >= holds[x] / 4 or holds[x] >= .9 * len(texts)}
    return cut


def test_matches_direct_count(spark):
    rng = random.Random(3)
    lines = [f"line {i}" for i in range(60)] + ["menu", " menu ", "", "é"]
    rows = [(i, "\n".join(rng.choices(lines, weights=[1] * 60 + [12, 12, 9, 9], k=rng.randint(1, 9))),
             rng.choice(["hot"] * 5 + ["b", "c", None]), "x") for i in range(400)]
    rows += [(500, None, "hot", "x"), (501, "", "hot", "x"), (502, "menu", "tiny", None)]
    got = {r.doc_id: (r.text, r.n, r.lines) for r in remove_boilerplate_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string, lines string"), removed="n").collect()}
    cut = direct(rows, 3)
    for doc, text, host, other in rows:
        before = (text or "").split("\n")
        kept = [x for x in before if x.strip(" ") not in cut[host]]
        if not any(x.strip(" ") for x in kept):
            kept = before
        assert got[doc] == (None if text is None else "\n".join(kept), len(before) - len(kept), other)
    assert sum(n for _, n, _ in got.values()) > 100


def test_copied_pages_keep_their_text(spark):
    story = [f"paragraph {k} of a story that many pages copy" for k in range(6)]
    pages = {}
    for i in range(300):
        own = [f"page {i} has its own paragraph {k} to tell" for k in range(4)]
        near = story[:i % 6] + [f"{story[i % 6]}, edited {i}"] + story[i % 6 + 1:]
        for host, copy in (("exact", story), ("near", near)):
            pages[host, i] = copy if i % 3 == 0 else own
    rows = [(host, i, "\n".join([*page, "footer"])) for (host, i), page in pages.items()]
    got = remove_boilerplate_lines(spark.createDataFrame(rows, "source string, doc_id long, text string")).collect()
    assert {(r.source, r.doc_id): r.text.split("\n") for r in got} == pages


def test_small_hosts_lose_their_footer(spark):
    rows = [(f"host {n}", i, f"story {i}\nfooter of {n}") for n in range(1, 13) for i in range(n)]
    got = remove_boilerplate_lines(spark.createDataFrame(rows, "source string, doc_id long, text string")).collect()
    assert {(r.source, r.doc_id): r.text for r in got} == {
        (host, i): text if host in ("host 1", "host 2") else f"story {i}" for host, i, text in rows}


def test_page_of_boilerplate_only_stays(spark):
    rows = [(i, f"story {i}\nmenu\nfooter", "a") for i in range(40)] + [(40, "menu\n\nfooter", "a")]
    got = {r.doc_id: r.text for r in remove_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"story {i}" for i in range(40)} | {40: "menu\n\nfooter"}


def test_empty_table(spark):
    assert remove_boilerplate_lines(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
