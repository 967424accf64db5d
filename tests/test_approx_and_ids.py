"""Approximate summaries stay within their stated error; event ids identify changes exactly."""

from collections import defaultdict

from pyspark.sql import functions as F

from helpers import data_dir
from tidemark.operators.state import current_state, live_rows
from tidemark.plans import history, summary
from tidemark.spec import EMP


def test_quantiles_are_present_values_within_rank_error(spark):
    root = data_dir("sf0.01")
    got = {r.dept_name: r for r in summary.approx_department_salary_quantiles(spark, root).collect()}
    live = live_rows(current_state(history.event_log(spark, root), EMP)).where("salary IS NOT NULL")
    groups = defaultdict(list)
    for r in live.select("dept_name", "salary").collect():
        groups[r.dept_name].append(r.salary)
    assert set(got) == set(groups)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[dept], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (dept, name)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (dept, name)


def test_daily_distinct_estimates_within_tolerance(spark):
    root = data_dir("sf0.01")
    got = {r.day: r.employees for r in history.approx_daily_distinct_changed(spark, root).collect()}
    exact = {
        r.day: r.n
        for r in history.event_log(spark, root)
        .groupBy(F.to_date(F.timestamp_millis("cdc_ts_ms")).alias("day"))
        .agg(F.count_distinct("emp_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    close = [abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(got[d] - exact[d]) <= 0.10 * exact[d] for d in exact)


def test_event_ids_equal_exactly_for_equal_changes(spark):
    root = data_dir("odd")
    ids = {r.bronze_id: r.event_id for r in history.event_id(spark, root).collect()}
    identity = {
        r.bronze_id: (r.emp_id, r.cdc_op, r.cdc_ts_ms, r.cdc_lsn)
        for r in history.event_log(spark, root).collect()
    }
    by_identity = defaultdict(set)
    for bronze_id, key in identity.items():
        by_identity[key].add(ids[bronze_id])
    assert all(len(v) == 1 for v in by_identity.values())
    assert len({next(iter(v)) for v in by_identity.values()}) == len(by_identity)
    again = {r.bronze_id: r.event_id for r in history.event_id(spark, root).collect()}
    assert again == ids
