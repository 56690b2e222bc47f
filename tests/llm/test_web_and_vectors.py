"""Operators on URLs, archived records and vectors, checked against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from surveystar.llm import neighbours, url_rules, warc_audit

RULES = [url_rules.ListedRule("net/", "block"), url_rules.ListedRule("example.net/en/", "allow")]


def test_url_parts_and_listed_rules(spark):
    cases = {"https://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"), "http://x.net": ("x.net", "", None),
             "http://x.net/?a": ("x.net", "/", "net/"), "ftp://notnet/a": ("notnet", "/a", None), "http://É.net#/b": ("É.net", "", None),
             "no scheme/a": ("", "", None), "": ("", "", None), None: ("", "", None), "a://b://c/d": ("b:", "//c/d", None)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_rules.judge_urls(pages, RULES).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_mined_rules_judge_what_no_listed_rule_fits(spark):
    urls = [f"http://s{i % 7}.net/casino/{i}" for i in range(60)] + [f"http://www.example.net/en/news/{i}" for i in range(60)]
    urls += ["http://other.org/casino/5", "http://other.org/news/5", "http://other.org/shop"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, RULES).collect()}
    assert [got[i] for i in (0, 60, 120, 121, 122)] == ["block", "allow", "block", "allow", "allow"]
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0


def test_audit_finds_every_difference_and_nothing_else(spark):
    rng = random.Random(1)
    rows = [(f"a{n}", offset, bytes(rng.randrange(256) for _ in range(50)).hex()) for n in range(3) for offset in range(0, 3_000_000, 30_011)]
    rows += [("a0", 7, None), (None, 1, "x"), ("a1", None, "x")]
    other = [list(r) for r in rows]
    other[5][2] = "changed"
    missing = other.pop(150)
    other.append(["a9", 0, "extra"])
    schema = "archive string, offset long, record string"
    one, two = spark.createDataFrame(rows + rows[:3], schema), spark.createDataFrame(other, schema)
    got = {(r.archive, r.offset, r.status) for r in warc_audit.audit(one, two).collect()}
    assert got == {("a0", rows[5][1], "changed"), (missing[0], missing[1], "missing"), ("a9", 0, "extra")}
    assert warc_audit.audit(one, one).count() == 0 and warc_audit.audit(one.limit(0), one.limit(0)).count() == 0


def test_neighbours_reach_the_recall_of_a_full_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((8, 16))
    values = centres[rng.integers(0, 8, 1500)] + 0.6 * rng.standard_normal((1500, 16))
    values[300:700] = values[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] + [1.0] * 15), (2150, [None] + [1.0] * 15), (2200, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, most=12, pool=24).toPandas().sort_values(["query_id", "rank"])
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    found = 0
    for q in range(0, 1500, 50):
        near = (unit @ unit[q]).round(12)
        near[q] = -9
        best = np.lexsort((np.arange(1500), -near))[:5]
        own = got[got.query_id == q]
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        found += len(set(own.vec_id) & set(best))
    assert set(got.query_id) == set(range(0, 1500, 50)) and found >= 0.9 * 150
    assert list(got[got.query_id == 350].vec_id) == [0, 300, 301, 302, 303]


def test_few_vectors_return_all_others(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 2), (2, 1)]
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest(vectors.limit(1), F.col("vec_id") == 0).count() == 0
