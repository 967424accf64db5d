"""Physical plans: native expressions only, partial top-1 before shuffles, pruned scans."""

from helpers import data_dir
from tidemark.plans import history, topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_decoding_runs_without_python(spark):
    plan = _plan(topic.bronze_events(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1


def test_latest_per_key_limits_rows_before_the_shuffle(spark):
    df = history.current_state(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in final


def test_scan_reads_only_needed_columns(spark):
    spark.catalog.clearCache()
    df = history.soft_delete_flag(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<bronze_id:bigint,cdc_op:string>" in _plan(df)


def test_latest_in_batch_limits_rows_before_the_shuffle(spark):
    df = history.latest_in_batch(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
