"""Queries without reference SQL, checked against brute force or stated error bounds."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from surveystar import jobs
from surveystar.operators import screen
from surveystar.operators.quantiles import grouped_median
from surveystar.plans import cooccurrence as CO


def test_grouped_median_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [(g, float(rnd.randint(0, 50))) for g in ("a", "b", "c") for _ in range(rnd.randint(1, 40))]
    rows += [(None, 3.0), (None, 4.0), ("single", 9.5), ("even", 1.0), ("even", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v", buckets=8).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: float(np.median(vs)) for g, vs in groups.items()}


def test_grouped_median_weights(spark):
    df = spark.createDataFrame([("x", 1.0, 3), ("x", 10.0, 1), ("y", 2.0, 2), ("y", 4.0, 2)], "g string, v double, w long")
    got = {r["g"]: r["m"] for r in grouped_median(df, ["g"], "v", weight="w", out="m").collect()}
    assert got == {"x": 1.0, "y": 3.0}


def test_approx_pay_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    fact = jobs.fact(spark, folder).select("Country", F.col("`CompTotal(USD)`").alias("usd")).collect()
    by_country = {}
    for r in fact:
        by_country.setdefault(r["Country"], []).append(r["usd"])
    for r in jobs.approx_pay_quantiles(spark, folder).collect():
        values = sorted(by_country[r["Country"]])
        n = len(values)
        assert r["fact_rows"] == n
        qs = [r["p25"], r["p50"], r["p75"], r["p90"]]
        assert qs == sorted(qs)
        for q, v in zip([0.25, 0.5, 0.75, 0.9], qs):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_approx_distinct_per_label_error(spark):
    folder = data_dir("sf0.01")
    exact = {(r["bridge"], r["id"]): r["n"] for r in jobs.pairs(spark, folder).groupBy("bridge", "id")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    approx = {(r["bridge"], r["id"]): r["approx_respondents"] for r in jobs.approx_distinct_per_label(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n


def _language_sets(spark, folder):
    pairs = jobs.pairs(spark, folder).where(F.col("bridge") == "RespondentLanguage").collect()
    sets = {}
    for r in pairs:
        sets.setdefault(r["ResponseId"], set()).add(r["id"])
    return sets


def test_itemsets_and_rules_by_brute_force(spark):
    folder = data_dir("sf0.001")
    sets = _language_sets(spark, folder)
    n = jobs.fact(spark, folder).select("ResponseId").distinct().count()
    items = sorted({i for s in sets.values() for i in s})
    minimum = 0.05 * n
    frequent = {}
    for size in range(1, 5):
        for combo in itertools.combinations(items, size):
            freq = sum(1 for s in sets.values() if set(combo) <= s)
            if freq >= minimum:
                frequent[combo] = freq
    got = {tuple(r["items"]): (r["freq"], r["support"]) for r in jobs.frequent_tech_itemsets(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == frequent
    assert all(math.isclose(s, f / n) for f, s in got.values())
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in jobs.tech_association_rules(spark, folder).collect()}
    expected = {}
    for s, f in frequent.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = f / frequent[a]
            if conf >= 0.3:
                expected[(a, c)] = (conf, conf / (frequent[(c,)] / n), f / n)
    assert rules.keys() == expected.keys()
    for k, (conf, lift, sup) in expected.items():
        assert math.isclose(rules[k]["confidence"], conf) and math.isclose(rules[k]["lift"], lift)
        assert math.isclose(rules[k]["support"], sup)


def test_components_and_pagerank_by_brute_force(spark):
    folder = data_dir("sf0.001")
    sets = _language_sets(spark, folder)
    nodes = sorted({i for s in sets.values() for i in s})
    users = {i: sum(1 for s in sets.values() if i in s) for i in nodes}
    together = {}
    for s in sets.values():
        for a, b in itertools.combinations(sorted(s), 2):
            together[(a, b)] = together.get((a, b), 0) + 1
    pairs = {(r["id_a"], r["id_b"]): r for r in jobs.tech_pair_cooccurrence(spark, folder).collect()}
    assert {k: r["together"] for k, r in pairs.items()} == together
    # components at jaccard >= 0.1
    parent = {i: i for i in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), t in together.items():
        if t / (users[a] + users[b] - t) >= 0.1:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {r["id"]: r["component"] for r in jobs.tech_cooccurrence_components(spark, folder).collect()}
    assert comp == {i: min(j for j in nodes if find(j) == find(i)) for i in nodes}
    # PageRank by dense power iteration
    idx = {v: k for k, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), t in together.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = t
    deg, n, d = w.sum(axis=0), len(nodes), 0.85
    r = np.full(n, 1 / n)
    for _ in range(3000):
        dangling = r[deg == 0].sum()
        r = (1 - d) / n + d * (w @ np.where(deg > 0, r / np.where(deg > 0, deg, 1), 0) + dangling / n)
    got = {row["id"]: row["rank"] for row in jobs.tech_pagerank(spark, folder).collect()}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-12)
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-12


def test_salary_model_beats_the_median(spark):
    folder = data_dir("sf0.01")
    scored = jobs.salary_model(spark, folder).collect()
    fact = jobs.fact(spark, folder).where(F.col("`CompTotal(USD)`") > 0)
    train = [r[0] for r in fact.where(F.pmod("ResponseId", F.lit(5)) != 0).select("`CompTotal(USD)`").collect()]
    median = float(np.median(train))
    assert scored and all(r["ResponseId"] % 5 == 0 for r in scored)
    assert all(math.isfinite(r["predicted"]) and r["predicted"] > 0 for r in scored)
    model_err = np.mean([abs(math.log10(r["predicted"]) - math.log10(r["actual"])) for r in scored])
    base_err = np.mean([abs(math.log10(median) - math.log10(r["actual"])) for r in scored])
    assert model_err <= 0.8 * base_err


def test_saved_salary_model_scores_all_rows_it_has_not_seen(spark):
    folder = data_dir("sf0.001")
    held_out = sorted((r["ResponseId"], round(r["actual"], 2), round(r["predicted"], 6)) for r in jobs.salary_model(spark, folder).collect())
    scored = jobs.salary_scoring(spark, folder).collect()
    assert all(math.isfinite(r["predicted"]) and r["predicted"] > 0 for r in scored)
    assert sorted((r["ResponseId"], round(r["given_usd"], 2), round(r["predicted"], 6)) for r in scored if (r["given_usd"] or 0) > 0) == held_out
    asked = jobs.responses(spark, folder).where(screen.attention_check() & screen.professional() & screen.employment())
    trained_on = jobs.fact(spark, folder).where("`CompTotal(USD)` > 0 AND pmod(ResponseId, 5) != 0")
    assert len(scored) == asked.count() - trained_on.count() > len(held_out)


def test_stack_clusters_cover_every_respondent(spark):
    folder = data_dir("sf0.001")
    clusters = jobs.tech_stack_clusters(spark, folder)
    respondents = jobs.fact(spark, folder).select("ResponseId").distinct().count()
    assert clusters.count() == respondents == clusters.select("ResponseId").distinct().count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0


def test_pair_counts_without_a_self_join(spark):
    df = spark.createDataFrame([("RespondentLanguage", 1, 1), ("RespondentLanguage", 1, 2), ("RespondentLanguage", 2, 2),
                                ("RespondentLanguage", 3, 1), ("RespondentLanguage", 3, 2), ("RespondentLanguage", 3, 3)],
                               "bridge string, ResponseId long, id int")
    got = sorted(tuple(r) for r in CO.cooccurrence_counts(df).collect())
    assert got == [(1, 1, 2), (1, 2, 2), (1, 3, 1), (2, 2, 3), (2, 3, 1), (3, 3, 1)]
