"""URL rules and aliases. All addresses are made up for the tests."""

import itertools
import random

from seaframe.llm import urls

SPAM, FINE = "http://b.example.com/de/1", "http://ok.org/"


def verdicts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    links = urls.declared_links(pages, "url", "html")
    found = urls.judge_urls(pages, ["page_id"], "url", urls.rule_table(spark, urls.CORPUS_RULES), links)
    return sorted(((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()),
                  key=lambda r: (r[0] is None, r))


def test_longest_rule_decides(spark):
    rows = [(1, "http://X.Example.ORG/es/1?q#f", "", "x"), (2, "http://example.org/en/17", None, "x"),
            (3, "http://example.org/en/27", "", "x"), (4, "http://notexample.org/es/", "", "x"),
            (5, "http://org", "", "x"), (6, "http://b.com/fr/#/de/", "", "x"), (7, None, "", "x"),
            (8, "no address", "", "x"), (None, "http://b.com?x=/de/", "", "x"), (9, "", "", "x"), (9, "", "", "x")]
    assert verdicts(spark, rows) == [
        (1, "x.example.org", "/es/1", "example.org/es/", "block"), (2, "example.org", "/en/17", "example.org/en/1", "block"),
        (3, "example.org", "/en/27", "org/", "allow"), (4, "notexample.org", "/es/", "org/", "allow"),
        (5, "org", "", None, "allow"), (6, "b.com", "/fr/", "com/fr/", "allow"), (7, "", "", None, "allow"),
        (8, "", "", None, "allow"), (9, "", "", None, "allow"), (9, "", "", None, "allow"),
        (None, "b.com", "", None, "allow")]
    assert verdicts(spark, [])  == []


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://a.net/x", canonical(SPAM), ""), (2, "https://c.net/y?q=1", "<META content='0; url=z?a=1&amp;b' http-equiv=Refresh>", ""),
            (3, "http://c.net/z?a=1&b#top", "<link href=//a.net/x rel='next canonical'>", ""),
            (4, "http://d.net/", f"<!-- {canonical(SPAM)} --><script>'{canonical(SPAM)}'</script>", ""),
            (5, "http://e.net/q", canonical("http://b.example.com/de/2"), ""),
            (6, FINE, canonical("http://e.net/q"), ""),
            (7, "http://g.net/dir/page", f"<base href='http://b.example.com/x/y'>{canonical('../de/./3')}", ""),
            (8, "http://h.net/", "<meta http-equiv=refresh content=5>" + canonical("mailto:x"), "")]
    assert [(r[0], r[4]) for r in verdicts(spark, rows)] == [
        (1, "block"), (2, "block"), (3, "block"), (4, "allow"), (5, "allow"), (6, "allow"), (7, "block"), (8, "allow")]


def test_long_chains_equal_brute_force(spark):
    draw = random.Random(4)
    sites = [f"http://s{i}.net/" for i in range(60)] + [f"http://s{i}.com/de/" for i in range(4)] + ["http://s.org/"]
    links = [tuple(draw.sample(sites, 2)) for _ in range(35)] + list(itertools.pairwise(sites[:12]))
    group = {s: {s} for s in sites}
    for a, b in links:
        merged = group[a] | group[b]
        group.update(dict.fromkeys(merged, merged))
    expected = {s: "block" if "/de/" in s or ".org" not in s and any("/de/" in x for x in group[s])
                and "http://s.org/" not in group[s] else "allow" for s in sites}
    pages = spark.createDataFrame([(s,) for s in sites], "url string")
    rules = urls.rule_table(spark, urls.CORPUS_RULES)
    found = urls.judge_urls(pages, ["url"], "url", rules, spark.createDataFrame(links, "source string, target string"))
    assert {r["url"]: r["verdict"] for r in found.collect()} == expected
