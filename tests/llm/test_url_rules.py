import random

from pyspark.sql import functions as F

from pitwall.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/en/x", "block"), ("org", "", "block"),
         ("Shop.org", "/", "allow"), ("twice.com", "/", "allow"), ("twice.com", "/", "block"), (None, "/", "block")]


def plain_verdict(url, rules, default="allow"):
    """The same decision by trying every rule."""
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), h.lower() + p, v) for h, p, v in rules
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path) + (max(fits)[1:] if fits else (None, default))


def addresses(seed, n):
    rnd = random.Random(seed)
    hosts = ["net", "example.net", "a.b.example.net", "EXAMPLE.net", "xnet", "shop.org", "org", "my.shop.org", "twice.com", "a..net"]
    paths = ["", "/", "/en", "/en/", "/en/x?y=/", "/de/#/en/", "?q=/en/", "/en/" + "long/" * 300]
    made = [f"http://{rnd.choice(hosts)}{rnd.choice(paths)}" for _ in range(n)]
    return made + made[:5] + [None, "", "example.net/en/", "http://", "http://net://org/", "ftp:///en/", "x\ny://org/\n/a"]


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "key", 3) for i, u in enumerate(urls)], "page_id long, url string, rule string, key int")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r[0]: tuple(r)[1:] for r in url_rules.judge(pages, listed).collect()}


def test_judges_as_if_every_rule_were_tried(spark):
    urls = addresses(1, 300)
    assert judged(spark, urls, RULES) == {i: plain_verdict(u, RULES) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    assert judged(spark, ["http://net/"], []) == {0: ("net", "/", None, "allow")}
    assert judged(spark, [], RULES) == {}


def test_the_cascade_is_exact_where_one_filter_is_not(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.where("substring(key, -1) = '7'")
    cascade = url_rules.Cascade.of(listed, keys, mistakes=1 / 4)
    assert len(cascade.filters) > 3
    told = cascade.with_words(keys, "w").withColumn("told", cascade.holds(F.col("key"), "w"))
    assert told.where("told <> (substring(key, -1) = '7')").count() == 0


def test_a_filter_has_a_largest_size(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MAX_BITS", 64)
    try:
        url_rules.BloomFilter.of(spark.range(100).selectExpr("string(id) AS key"), 0)
    except ValueError as error:
        assert "divide" in str(error)
    else:
        raise AssertionError("a filter beyond the limit was built")
