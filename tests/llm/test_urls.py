"""URL lists over time against a plain replay of their history."""

import itertools
from urllib.parse import urlsplit

from tessera.llm.urls import judge_urls


def test_matches_a_replay_of_the_list(spark):
    changes = [("b.com", True, 3), ("b.com", False, 6), ("b.com", True, 8), ("x.a.b.com", True, 1), ("com/x", True, 0),
               ("b.com/p", True, 2), ("b.com/p", True, 4), ("b.com/p", False, 5), ("c.org", False, 2), ("c.org", True, 4),
               ("d.net", True, 5), ("d.net", False, 5), (None, True, 1), ("b.com", None, 1), ("org", True, None)]
    urls = ["http://b.com/", "https://user:pw@A.B.com:80/p/q?x#y", "//x.a.b.com.", "http://b.com/p", "http://b.com/pq",
            "http://c.org?b.com", "http://d.net/b.com", "not a url", "", None, "http:///p", "http://notb.com"]
    captures = [(u, t) for u, t in itertools.product(urls, [None, *range(10)])] * 2

    def active(entry, time):
        state = False
        for at in range(time + 1):
            now = [listed for e, listed, t in changes if e == entry and t == at and listed is not None]
            state = all(now) if now else state
        return state

    def expected(url, time):
        if not url or time is None or "//" not in url:
            return []
        parts = urlsplit(url)
        host, path = (parts.hostname or "").rstrip("."), parts.path.strip("/")
        out = []
        for entry in {e for e, _, _ in changes if e}:
            domain, _, rest = entry.partition("/")
            covers = (host == domain and (path + "/").startswith(rest + "/")) if rest else ("." + host).endswith("." + domain)
            if host and covers and active(entry, time):
                out.append(entry)
        return sorted(out)

    rows = spark.createDataFrame([(u, t, "k") for u, t in captures], "url string, fetched_at int, key string")
    listed = spark.createDataFrame(changes, "entry string, listed boolean, changed_at int")
    got = judge_urls(rows, listed).collect()
    assert len(got) == len(captures)
    for r in got:
        assert r.blocked_by == expected(r.url, r.fetched_at), (r.url, r.fetched_at)
    assert judge_urls(rows.limit(0), listed).count() == 0
    assert {tuple(r.blocked_by) for r in judge_urls(rows, listed.limit(0)).collect()} == {()}
