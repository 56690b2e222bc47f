"""Screening, conversion, bridges and load structure on small invented rows."""

from __future__ import annotations

import pytest
from surveystar.operators import dimensions as D
from surveystar.sources import rates as RT

RATES = {"USD": 1.0, "EUR": 0.92, "GBP": 0.8, "INR": 83.2, "JPY": 160.0}
LANGS = ["Ada", "C", "C#", "C++", "Go", "Python", "SQL", "Ninja"]
TOOLS = ["Make", "Ninja"]


def test_dimension_ids_follow_seed_order_and_constraints(spark):
    lab = spark.createDataFrame([("L", 30, "b"), ("L", 10, "z"), ("L", 20, "a"), ("M", 5, "x")],
                                "dimension string, seed_order int, name string")
    ids = {(r["dimension"], r["name"]): r["id"] for r in D.dimension_keys(lab).collect()}
    assert ids == {("L", "z"): 1, ("L", "a"): 2, ("L", "b"): 3, ("M", "x"): 1}
    # made-up broken seed: a repeated name, and two NULL names
    bad = spark.createDataFrame([("L", 1, "a"), ("L", 2, "a"), ("L", 3, None), ("M", 1, None), ("M", 2, "a")],
                                "dimension string, seed_order int, name string")
    got = sorted((r["dimension"], r["kind"], r["value"], r["count"]) for r in D.dimension_constraints(bad).collect())
    assert got == [("L", "null_name", None, 1), ("L", "repeated_name", "a", 2), ("M", "null_name", None, 1)]


def test_rates_scan_rejects_unusable_codes(spark):
    import datetime as dt
    old, new = dt.datetime(2025, 6, 1, 6), dt.datetime(2025, 6, 2, 6)
    snaps = spark.createDataFrame([
        (old, "USD", "EUR", 0.5), (new, "USD", "USD", 1.0), (new, "USD", "EUR", 0.92), (new, "USD", "SEK", 10.0),
        (new, "USD", "SEK", 10.5), (new, "usd", "gbp", 0.79), (new, "USD", "XDR", 0.0), (new, "USD", "KZT", None),
        (new, "USD", "NAN", float("nan")),
    ], "fetched_at timestamp, base string, code string, rate double")
    assert sorted(tuple(r) for r in RT.rates_scan(snaps).collect()) == [("EUR", 0.92), ("USD", 1.0)]
    assert sorted(tuple(r) for r in RT.rates_scan(snaps, as_of=old).collect()) == [("EUR", 0.5)]
    reasons = {r["code"]: r["reason"] for r in RT.rates_rejections(snaps).collect()}
    assert reasons == {"SEK": "repeated_code", "gbp": "bad_base", "XDR": "non_positive_rate", "KZT": "null_rate",
                       "NAN": "non_positive_rate"}
