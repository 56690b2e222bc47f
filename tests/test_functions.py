"""Column functions on edge cases: pay parsing, currency codes, years, list items."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveystar.functions import lists as L
from surveystar.functions import pay as P


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_parse(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = ["50000", " 7 ", "1000.99", "-7.9", "1e+05", "1E5", "1.2E+05", "1e+150", "1e999", "0", ".5", "5.",
                  "1,000", "1_000", "None", "12d", "inf", "NaN", "abc", "\t5", "", None, "1" + "0" * 229]
        got = _eval(spark, values, P.amount_parse)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == [50000.0, 7.0, 1000.0, -7.0, 100000.0, 100000.0, 120000.0, 1e150, None, 0.0, 0.0, 5.0,
                   None, None, None, None, None, None, None, None, None, None, 1e229]


def test_currency_code(spark):
    values = ["EUR\tEuro", "EUR Euro", " USD x", "usd x", "NA", " ", "\t\n", "", None, "GBP\x0bPound", "JPY"]
    assert _eval(spark, values, P.currency_code) == ["EUR", "EUR", "USD", "usd", "NA", None, None, None, None, "GBP", "JPY"]


def test_usd_divide_round(spark):
    df = spark.createDataFrame([(46000.0, 0.92), (100000.0, 83.2), (20.0, 160.0), (1000.0, 0.8), (5.0, 1.0),
                                (1e150, 1.0), (1e308, 0.5)], "a double, r double")
    got = [r[0] for r in df.select(P.usd_divide_round("a", "r")).collect()]
    assert got == [50000.0, 1201.92, 0.13, 1250.0, 5.0, 1e150, None]


def test_pay_null_guard(spark):
    df = spark.createDataFrame([("USD x", "5"), (None, "5"), ("NA", "5"), ("USD x", None), ("USD x", "None"),
                                ("na", "5"), (" NA", "NONE")], "c string, a string")
    assert [r[0] for r in df.select(P.pay_null_guard("c", "a")).collect()] == [False, True, True, True, True, False, False]


def test_sentinel_to_int(spark):
    values = ["12", " 7 ", "5.5", "-3", "+4", "NA", None, "Less than 1 year", "More than 50 years", "1e1",
              "99999999999", "2147483647", "2147483648", "5."]
    assert _eval(spark, values, L.sentinel_to_int) == [12, 7, 5, -3, 4, None, None, None, None, None, None,
                                                        2147483647, None, 5]


def test_multiselect_split_and_count(spark):
    values = ["Python;SQL", "C;C#;C++", "Go; Go ;;Unlisted", "Go; ", "python", "NA", "", None, "A;;B", "A;NA;NA"]
    splits = _eval(spark, values, L.multiselect_split)
    assert splits[3] == ["Go", " "] and splits[6] == [""] and splits[7] is None and splits[8] == ["A", "", "B"]
    assert all(";".join(s) == v for s, v in zip(splits, values) if v is not None)
    assert _eval(spark, values, L.multiselect_count) == [2, 3, 3, 2, 1, 0, 0, None, 2, 1]


def test_item_trim_keeps_tabs_and_inner_spaces(spark):
    values = [" Go ", "\tGo", "Go ", "Visual  Basic", "  ", ""]
    assert _eval(spark, values, L.item_trim) == ["Go", "\tGo", "Go ", "Visual  Basic", "", ""]
