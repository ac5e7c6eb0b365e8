"""URL verdicts against rules applied in plain Python, and the spelling models against hand counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from searchkin.llm.url_filter import ORDER, RULES, START, judge_urls, spelling_scores, spelling_weights

ODD_URLS = [None, "", "no scheme.org/x", "http://", "HTTP://WWW.Example.ORG/es/1", "http://example.org/es", "x://org/", "x://org", "x://notorg/", "http://a.com/fr/\n?x", "ftp://a.com#/fr/", "http://b.com?/de/", "http://é.example.org/en/19", "http://example.org/en/2", "a://b://c.org/"]


def by_rules(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if f".{host}".endswith("." + r.site.partition("/")[0]) and path.startswith("/" + r.site.partition("/")[2])]
    rule = max(fits, key=lambda r: len(r.site), default=None)
    return host, path, rule


def pages(spark, urls):
    return spark.createDataFrame([(i, u, None, 1) for i, u in enumerate(urls)], "page_id long, url string, html string, score int")


def test_longest_rule_decides(spark):
    found = {r.page_id: r for r in judge_urls(pages(spark, ODD_URLS)).collect()}
    assert len(found) == len(ODD_URLS)
    for i, url in enumerate(ODD_URLS):
        host, path, rule = by_rules(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule and rule.site)
        if rule:
            assert found[i].verdict == ("allow" if rule.allow else "block") and found[i].score is None
    assert found[0].verdict == found[1].verdict == "allow"


def test_scores_equal_hand_counted_models(spark):
    pick = random.Random(2)
    marked = [("".join(pick.choice("abcde") for _ in range(pick.randrange(1, 12))), pick.choice([True, False, None])) for _ in range(60)]
    marked = list(dict(marked).items())
    counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for url, allow in marked:
        for i, x in enumerate(url):
            if allow is not None:
                for k in range(ORDER + 1):
                    counts[allow][(START * ORDER + url)[i + ORDER - k : i + ORDER]][x] += 1

    def loss(url, kind):
        total = 0.0
        for i, x in enumerate(url):
            p = 1 / 256
            for k in range(ORDER + 1):
                seen = counts[kind][(START * ORDER + url)[i + ORDER - k : i + ORDER]]
                if seen:
                    p = (seen[x] + len(seen) * p) / (seen.total() + len(seen))
            total += math.log(p)
        return total / len(url)

    urls = spark.createDataFrame(marked, "url string, allow boolean")
    found = {r.url: r.score for r in spelling_scores(urls, spelling_weights(urls)).collect()}
    assert found == {url: pytest.approx(loss(url, True) - loss(url, False), abs=2e-6) for url, _ in marked}


def test_spelling_tells_sites_apart(spark):
    """Made-up shops and libraries; the open ones lie on a host that no rule names."""
    pick = random.Random(3)
    name = lambda kind: f"{pick.choice(['my', 'the', 'top', 'new'])}-{kind}{pick.randrange(1000)}"
    good = [f"http://{name('library')}.org/{i}" for i in range(300)]
    bad = [f"http://{name('casino')}.com/de/{i}" for i in range(300)]
    open_good, open_bad = [f"http://{name('library')}.net/{i}" for i in range(100)], [f"http://{name('casino')}.net/{i}" for i in range(100)]
    found = {r.url: r.verdict for r in judge_urls(pages(spark, good + bad + open_good + open_bad)).collect()}
    right = sum(found[u] == "allow" for u in open_good) + sum(found[u] == "block" for u in open_bad)
    assert right >= 190


def test_no_examples_and_no_rows(spark):
    assert {r.verdict for r in judge_urls(pages(spark, ["http://a.net/1", "http://a.org/1", "http://a.org/1"])).collect()} == {"allow"}
    assert judge_urls(pages(spark, [])).count() == 0
