"""URL verdicts against a literal reading of the rules and of the template
tree.  All hosts are made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from hearth.llm import url_filter

SCHEMA = "page_id long, url string, host string, shape string, rejected int, part string"
RULES = [("allow", "com/"), ("block", "shop.com/ads/"), ("allow", "www.shop.com/ads/"), ("block", "net/bad/"), ("allow", "net/good/")]


def _urls() -> list[str | None]:
    urls = [None, "", "no address", "HTTP://WWW.Shop.COM/ads/1?x=/y", "a://b://c.com/x", "x://com", "x://com/", "x://ecom/", "//x.com/", "x://É.com/A#b/c", "s://u@x.net:80/bad/\n1"]
    urls += [f"https://m.shop.com/ads/{k}" for k in range(5)]
    # A host that the rules block wherever they say anything, with few other pages.
    urls += [f"http://spam.net/bad/{k}.html" for k in range(40)] + ["http://spam.net/rest/1.html", "http://spam.net/rest/2.html"]
    # Most pages of this one lie in a branch that no rule names.
    urls += [f"http://mixed.net/bad/{k}" for k in range(40)] + [f"http://mixed.net/news/{k}/" for k in range(60)] + [f"http://mixed.net/good/{k}/" for k in range(40)]
    # Names of users vary; what follows them does not.
    urls += [f"http://users.org/{chr(97 + k % 26) * (1 + k // 26)}/posts/{k}/a/b/c" for k in range(60)]
    return urls + urls[:20]


def _expected(urls: list[str | None]) -> list[tuple]:
    rows = []
    for url in urls:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = found.groups() if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in RULES if (host == r[1].split("/")[0] or host.endswith("." + r[1].split("/")[0])) and path.startswith(r[1][r[1].index("/") :])]
        rows.append((host, path, max(fits, key=lambda r: len(r[1]), default=(None, None))))
    tree = defaultdict(list)
    for k, (host, path, _) in enumerate(rows):
        tree[host, ()].append((k, re.sub("[0-9]+", "#", path).split("/")[1:][: url_filter.DEPTH] or [""]))
    for depth in range(url_filter.DEPTH):
        below = defaultdict(list)
        for (host, way), held in tree.items():
            branches = defaultdict(list)
            for k, parts in held:
                branches[parts[depth] if depth < len(parts) else None].append((k, parts))
            ended = branches.pop(None, [])
            if ended:
                below[host, way].extend(ended)
            labels = lambda some, v: sum(rows[k][2][0] == v for k, _ in some)
            total = [x for b in branches.values() for x in b]
            for part, some in branches.items():
                n, rest = len(some), len(total) - len(some)
                alike = rest > 0 and all(
                    abs(labels(some, v) / n - (labels(total, v) - labels(some, v)) / rest) < url_filter.BOUND * (n**-0.5 + rest**-0.5) for v in ("allow", "block")
                )
                varies = len(branches) >= url_filter.VALUES and len(total) < url_filter.PAGES_A_VALUE * len(branches)
                below[host, (*way, "*" if alike or varies else part)].extend(some)
        tree = below
    out = [None] * len(rows)
    for held in tree.values():
        good, bad = (sum(rows[k][2][0] == v for k, _ in held) for v in ("allow", "block"))
        for k, _ in held:
            host, path, (verdict, rule) = rows[k]
            out[k] = (k, host, path, rule, verdict or ("block" if (good + 1) / (good + bad + 2) < url_filter.LEAST_ALLOWED else "allow"))
    return out


@pytest.mark.parametrize("common", [1000, 2])
def test_verdicts_equal_literal_tree(spark, monkeypatch, common):
    monkeypatch.setattr(url_filter, "COMMON", common)
    urls = _urls()
    pages = spark.createDataFrame([(k, u, "h", "s", 1, "p") for k, u in enumerate(urls)], SCHEMA).repartition(3)
    got = {r.page_id: tuple(r) for r in url_filter.judged(pages, RULES).collect()}
    want = _expected(urls)
    assert [got[k] for k in range(len(urls))] == want
    verdicts = {u: v[4] for u, v in zip(urls, want)}
    assert verdicts["http://spam.net/rest/1.html"] == "block" and verdicts["http://mixed.net/news/1/"] == "allow"


def test_verdicts_of_nothing(spark):
    assert url_filter.judged(spark.createDataFrame([], SCHEMA), RULES).collect() == []
