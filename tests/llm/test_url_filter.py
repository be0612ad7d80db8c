"""The URL filter and its cascade of Bloom filters against plain-Python versions."""

from __future__ import annotations

import random
import re

import pytest
from cuvee.llm import urls
from cuvee.llm.cascade import cascade
from pyspark.sql import functions as F

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("Example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("b.example.org", "/e", "allow"), ("net", None, "block"), ("net", "", "allow"), (None, "/", "block"),
         ("o", "rg/", "block"), ("org", "/", "allow"), ("x.com", "/fr/", None)]
URLS = [None, "", "no scheme", "http://", "http://org", "http://ORG/", "https://a.example.ORG/es/9?x#y", "http://example.org/en/12",
        "http://b.example.org/en/12", "http://badexample.org/es/", "http://com/fr/://org/", "x://y.com/de/\n/z", "http://n.net?a/b",
        "http://.org/", "http://a.org./", "ftp://com#/de/", "http://x.com/fr/1", "http://é.net/" + "long/" * 20_000]


def expected(url: str | None) -> tuple:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = {}
    for name, start, verdict in RULES:
        name, start = (name or "").lower(), start or ""
        if name and start[:1] in ("", "/") and (host == name or host.endswith("." + name)) and path.startswith(start):
            key = (len(name + start), name.count("."), name + start)
            fitting[key] = max(fitting.get(key, "allow"), verdict or "allow")
    return host, path, max(fitting)[2] if fitting else None, fitting[max(fitting)] if fitting else "allow"


@pytest.mark.parametrize("most", [urls.MAX_RULES, 3])
def test_verdicts_match_a_plain_version(spark, monkeypatch, most):
    monkeypatch.setattr(urls, "MAX_RULES", most)
    chance = random.Random(5)
    some = URLS + [f"http://{chance.choice(['', 'a.', 'b.'])}{chance.choice(['example.', ''])}{chance.choice(['org', 'com', 'net'])}"
                   f"/{chance.choice(['en', 'es', 'fr', 'de'])}/{i}" for i in range(300)] + ["http://org/"] * 3
    pages = spark.createDataFrame([(i, u, "x", "x", "x") for i, u in enumerate(some)],
                                  "page_id long, url string, host string, key string, rule string")
    got = urls.judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    rows = {r["page_id"]: tuple(r)[1:] for r in got.collect()}
    assert rows == {i: expected(u) for i, u in enumerate(some)}


def test_empty_tables(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://example.org/es/")], "page_id long, url string")
    assert urls.judge(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in urls.judge(pages, rules.limit(0)).collect()] == [(1, "example.org", "/es/", None, "allow")]


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(60_000).select(F.concat(F.lit("key "), F.col("id") % 40_000).alias("key"))
    listed = spark.range(0, 45_000, 50).select(F.concat(F.lit("key "), "id").alias("key")).union(spark.createDataFrame([(None,)], "key string"))
    made = cascade(listed, universe)
    found = universe.where(made.holds(F.col("key")))
    made.close()
    assert len(made.levels) > 3 and sum(x.bits for x in made.levels) < 20 * 900
    assert {r[0] for r in found.collect()} == {f"key {i}" for i in range(0, 40_000, 50)}
