"""Addresses judged by the Bloom filter cascade against a plain look-up of every rule."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from vintner.llm import url_rules


def judge(url, rules):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_every_address_gets_its_longest_rule(spark):
    r = random.Random(3)
    hosts = [f"{a}{b}.{c}" for a in ("", "m.", "www.x.") for b in [f"site{i}" for i in range(60)] for c in ("org", "com")]
    rules = [(h, p, r.choice(["allow", "block"])) for h, p in {(r.choice(hosts), r.choice(["", "/", "/en/", "/en/1"])) for _ in range(150)}]
    urls = [f"{r.choice(['http', 'HTTPS'])}://{r.choice(hosts).upper()}{r.choice(['', '/', '/en/', '/en/12', '/EN/1', '?a=/en/', '#x'])}" for _ in range(3000)]
    urls += [None, "", "no address", "://", "http://", "a://b://c/d", "http://x\n.org/é?q", "http://" + "a." * 5000 + "org/" + "p" * 9000]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls * 2)], "page_id long, url string, verdict string")
    found = url_rules.url_verdicts(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    expected = Counter((i, u, *judge(u, rules)) for i, u in enumerate(urls * 2))
    assert Counter(map(tuple, found.collect())) == expected
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {tuple(x) for x in url_rules.url_verdicts(pages, none).select("rule", "verdict").collect()} == {(None, "allow")}
    assert url_rules.url_verdicts(pages.limit(0), spark.createDataFrame(rules, none.schema)).count() == 0


def test_later_levels_correct_the_first(spark):
    keys = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("substring(key, -2) = '07'")
    levels = url_rules.fit_cascade(listed, keys, 1000)  # a first level far too small for so many keys
    assert len(levels) > 2
    assert keys.where(url_rules.contains(levels, F.col("key"))).exceptAll(listed).count() == 0
    assert listed.where(~url_rules.contains(levels, F.col("key"))).count() == 0
