"""Physical-plan properties the load relies on at scale."""

from __future__ import annotations

from conftest import data_dir
from surveystar import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_load_runs_without_python_and_pushes_filters(spark):
    folder = data_dir("sf0.001")
    fact = jobs.fact(spark, folder)
    text = _explain(fact)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(Check), IsNotNull(MainBranch)" in text
    assert "EqualTo(Check,Apples)" in text
    assert "BroadcastHashJoin" in _plan(fact)


def test_scan_reads_only_needed_columns(spark):
    text = _explain(jobs.pay_null_guard(spark, data_dir("sf0.001")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert read == "ReadSchema: struct<ResponseId:bigint,Currency:string,CompTotal:string,source_file:string>"


def test_bridges_use_one_broadcast_lookup_and_one_dedup_shuffle(spark):
    text = _explain(jobs.pairs(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin Inner") >= 1
    hashed = [line for line in text.splitlines() if "hashpartitioning(bridge" in line]
    assert len(hashed) == 1


def test_top_k_is_limited_before_the_shuffle(spark):
    text = _explain(jobs.unlisted_item_top(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text
