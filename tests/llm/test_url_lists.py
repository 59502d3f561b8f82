"""List verdicts against a direct replay of the list's changes."""

import random
from datetime import datetime, timedelta

from toxlens.llm.url_lists import judge_captures

START = datetime(2024, 1, 1)


def test_matches_replay(spark):
    rng = random.Random(6)
    hosts = ["a.example.com", "b.example.com", "example.com", "example.org", "x.y.example.org", "com.net"]
    patterns = hosts + ["com", "a.example.com/ads", "a.example.com/ads/x", "example.org/p", "Example.com/Ads", "example.com/Ads/X"]
    lower = lambda p: p.partition("/")[0].lower() + "".join(p.partition("/")[1:])
    entries = [(rng.choice(patterns), START + timedelta(days=rng.randint(0, 30)), rng.random() < .6) for _ in range(80)]
    captures = [(i, rng.choice(["http://", "HTTPS://u:p@", "//"]) + rng.choice(hosts).upper() + rng.choice(["", ".", ":80"])
                 + rng.choice(["", "/", "/ads?q=/x", "/ads/x/y", "/p#f", "/adsx", "/Ads", "/Ads/X"]), START + timedelta(days=rng.randint(-2, 40)))
                for i in range(300)]
    want = {}
    for i, url, at in captures:
        rest = url.split("//", 1)[1].split("@")[-1].split("?")[0].split("#")[0]
        host, _, path = rest.partition("/")
        host = host.split(":")[0].rstrip(".").lower()
        state = {}
        for pattern, since, on in sorted(entries, key=lambda e: (e[1], e[2])):
            if since <= at:
                state[lower(pattern)] = on
        covers = [p for p, on in state.items() if on and (
            host == p or host.endswith("." + p) or ("/" in p and f"{host}/{path}/".startswith(p + "/")))]
        want[i] = min(covers, key=lambda p: (-len(p), p)) if covers else None
    odd = [(900, None, START), (901, "nonsense", START), (902, "http://example.com/", None)]
    df = spark.createDataFrame([(*c, 1) for c in captures + odd], "page_id long, url string, fetched_at timestamp, pattern int")
    lists = spark.createDataFrame(entries + [(None, START, True), ("com", None, True)], "pattern string, dated timestamp, listed boolean")
    got = {r.page_id: (r.pattern, r.blocked) for r in judge_captures(df, lists).collect()}
    assert got == {i: (p, p is not None) for i, p in (want | {900: None, 901: None, 902: None}).items()}
    assert {"example.com/Ads", "example.com/Ads/X"} <= {p for p, _ in got.values()}
    assert judge_captures(df.limit(0), lists).count() == 0
    assert not any(r.blocked for r in judge_captures(df, lists.limit(0)).collect())
