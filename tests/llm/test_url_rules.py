"""URL verdicts against a plain loop over all rules."""

from __future__ import annotations

import re

from downfield.llm.url_rules import SITES, HostWords, SiteRule, judge_urls, page_verdicts
from tests.conftest import data_dir


def plain(url, sites=SITES):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in sites:
        site, slash, start = rule.site.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fits.append((len(rule.site), rule.site, rule.verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def check(rows, sites=SITES):
    for r in rows:
        host, path, rule, verdict = plain(r.url, sites)
        assert (r.host, r.path, r.rule) == (host, path, rule), r
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_whole_tables(spark):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(f"{data_dir(folder)}/pages.parquet").select("page_id", "url")
        rows = judge_urls(pages).collect()
        assert len(rows) == pages.count() == page_verdicts(spark, data_dir(folder)).count()
        check(rows)
        assert {r.verdict for r in rows} == {"allow", "block"}


def test_odd_urls(spark):
    urls = [None, "", "example.com/en/", "http://", "http://EXAMPLE.com/en/x", "http://example.com/EN/x", "http://www.example.com/en/?q",
            "http://example.com/en", "http://notexample.com/en/", "x://a.net/es/#f", "x://net/fr/", "x://a.net?/fr/", "http://a://b.net/es/",
            "http://a.com.\n/x", "http://a.org/" + "y/" * 100_000, "x://a.b.www.example.com/en/z", "x://com", "x://com/", "x://É.net/es/ü",
            "http://casino.a.org/", "http://best-casino.org", "http://casinos.org/", "http://a.org/casino", "http://free-bets.org/"]
    pages = spark.createDataFrame([(i % 5, u, "x") for i, u in enumerate(urls + urls)], "page_id int, url string, verdict string")
    rows = judge_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    check(rows)
    blocked = {r.url for r in rows if r.rule is None and r.verdict == "block"}
    assert blocked == {"http://casino.a.org/", "http://best-casino.org", "http://free-bets.org/"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_rules_without_an_ascii_word(spark):
    sites = (SiteRule("пример.рф/", "block"), SiteRule("пример.рф/да/", "allow"), SiteRule("org/", "allow"))
    pages = spark.createDataFrame([(u,) for u in ("h://пример.рф/x", "h://www.пример.рф/да/", "h://другой.рф/", "h://a.org/", None)], "url string")
    rows = judge_urls(pages, rules=sites).collect()
    check(rows, sites)
    assert sorted(r.rule or "" for r in rows) == ["", "", "org/", "пример.рф/", "пример.рф/да/"]


def test_rule_that_ends_inside_a_word(spark):
    sites = (SiteRule("a.org/en", "block"), SiteRule("b.org", "block"), SiteRule("org/q.x/", "allow"), HostWords(("b", "c")))
    pages = spark.createDataFrame([(u,) for u in ("h://a.org/english", "h://b.org/", "h://b.org", "h://x.org/q.x/1", "h://x.org/qqx/1")], "url string")
    check(judge_urls(pages, rules=sites).collect(), [r for r in sites if isinstance(r, SiteRule)])
