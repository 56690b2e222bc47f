"""Properties of the load on random invented rows (hypothesis)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from surveystar.functions import pay as P

LANGS = ["C", "C#", "C++", "Go", "Python", "SQL", "Ninja"]
TOOLS = ["Make", "Ninja"]
# Items drawn for cells: labels, near misses and blanks (all made up for the test).
ITEMS = st.sampled_from(LANGS + TOOLS + ["python", " Go ", "\tGo", "", "NA", "Other: x"])
CELL = st.one_of(st.none(), st.just("NA"), st.lists(ITEMS, max_size=6).map(";".join))
ROW = st.fixed_dictionaries({
    "ResponseId": st.integers(1, 12),
    "LanguageHaveWorkedWith": CELL,
    "ToolsTechHaveWorkedWith": CELL,
    "CompTotal": st.sampled_from(["50000", "1e+05", "2000000", "None", "abc"]),
})
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1, max_size=20),
       st.sampled_from(["{:.2f}", "{:.0f}", "{:e}", "{:.3E}", " {} "]))
def test_amount_parse_truncates_like_python(spark, values, fmt):
    texts = [fmt.format(v) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(P.amount_parse(F.col("t"))).collect()]
    assert got == [float(math.trunc(float(t))) for t in texts]
