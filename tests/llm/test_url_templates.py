import re

from natlens.llm.url_templates import judge_urls

RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"))


def plain_rule(url):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_rules_on_all_forms_of_urls(spark):
    urls = ["http://Example.ORG/es/1", "https://a.example.org/en/12?x=/es/", "http://example.org/en/2", "http://x.org",
            "http://x.org/", "notexample.com/de/", "ftp://É.com/de/#a", "a://b://c.org/x", None, "", "://org/", "http://borg/de/",
            "http://x.com?/de/", "http://x.com/de/\n/a", "http://x.com/de"]
    pages = spark.createDataFrame([(i, url, "w", 1.0) for i, url in enumerate(urls)], "page_id long, url string, host string, purity double")
    for r in judge_urls(pages, RULES).collect():
        host, path, rule, verdict = plain_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_templates_inherit_the_verdicts_of_their_kind(spark):
    urls = [f"http://shop.com/de/item-{i}" for i in range(40)] + [f"http://shop.com/en/item-{i}" for i in range(40)]
    urls += [f"http://casino-win.net/a/{i}" for i in range(20)] + [f"http://quiet.net/a/{i}" for i in range(20)]
    rules = (("shop.com", "/de/item-1", "block"), ("shop.com", "/en/item-1", "allow"), ("shop.com", "/en/item-2", "allow"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {urls[r.page_id]: r for r in judge_urls(pages, rules).collect()}
    assert rows["http://shop.com/de/item-7"].template == "de/*" and rows["http://shop.com/de/item-7"].verdict == "block"
    assert rows["http://shop.com/en/item-7"].verdict == "allow"
    assert rows["http://casino-win.net/a/3"].verdict == "block" and rows["http://quiet.net/a/3"].verdict == "allow"


def test_branches_are_judged_apart_from_their_hosts_labels(spark):
    urls = [f"http://m.com/{lang}/{i}" for lang, pages in (("de", 15), ("fr", 7), ("en", 38)) for i in range(pages)]
    urls += [f"http://n.com/a/{name}/{i}" for name in ("x", "y", "z") for i in range(30)] + ["http://casino-one.net/a"]
    rules = (("m.com", "/de/", "block"), ("m.com", "/fr/", "allow"), ("n.com", "/a/x/1", "block"), ("n.com", "/a/y/11", "block"),
             ("n.com", "/a/z/1", "allow"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {urls[r.page_id]: r for r in judge_urls(pages, rules).collect()}
    assert {rows[url].verdict for url in urls if "/en/" in url} == {"allow"}
    assert rows["http://casino-one.net/a"].verdict == "block"
    # y has a single label of its own, which agrees with those of its sibling x and not with those of z.
    assert rows["http://n.com/a/y/2"].purity == rows["http://n.com/a/x/2"].purity > 0.5 > rows["http://n.com/a/z/2"].purity


def test_repeated_rows_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")] * 3 + [(None, None)], "page_id long, url string")
    assert judge_urls(pages, RULES).count() == 4
    assert judge_urls(pages, ()).count() == 4
    assert judge_urls(pages.limit(0), RULES).count() == 0
