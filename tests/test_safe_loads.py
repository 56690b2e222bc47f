"""Loads that are repeated, share a warehouse or find nothing; all rows are made up for the tests."""

from __future__ import annotations

import shutil

import pytest

from surveystar.operators.dimensions import dimension_seed
from surveystar.operators.star import load_star_schema
from surveystar.plans.cooccurrence import connected_components
from surveystar.plans.pay import language_pay_premium

RATES = {"USD": 1.0}
LABELS = {"ProgrammingLanguage": ["Go", "Rust"]}


def test_a_long_path_is_one_component(spark):
    nodes = spark.createDataFrame([(i,) for i in range(6)], "id int")
    edges = spark.createDataFrame([(i, i + 1) for i in range(5)], "id_a int, id_b int")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}
