import random

from ledgerflow.llm import url_filter


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_same_as_testing_every_rule(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme.org/es/", "http://org", "http://ORG/", "x://a.example.org/es/?q#f", "http://xorg/", "a\nb://example.org/en/12\n3", "http://a..org//", "http://?x", "b://a://c/d"]
    urls += ["".join(rng.choice(["http://", "a.", "example.", "ORG", "com", "/", "en/", "1", "es/", "fr/", "de/", "?", "#", "é"]) for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    rules = [*url_filter.SECTION_RULES, ("a.com", "", "block"), ("com", "/fr/1", "block")]
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls[:9])], "page_id int, url string, host string")
    out = url_filter.judge(rows, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(out) == len(urls) + 9
    for r in out:
        assert (r.host, r.path, r.rule, r.verdict) == plain(r.url, rules), r.url


def test_no_rules_and_no_urls(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://a.org/",)], "url string")
    assert [tuple(r) for r in url_filter.judge(urls, rules, default="block").collect()] == [("http://a.org/", "a.org", "/", None, "block")]
    assert url_filter.judge(urls.limit(0), rules).count() == 0
