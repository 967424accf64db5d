"""Department summary jobs over state, over the log at a moment, and per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import state as st
from tidemark.operators import summary as sm
from tidemark.plans.history import AS_OF_MS, event_log
from tidemark.plans.sqltext import LOG_ASC, LOG_DESC, state_of, summary_over, utc_day
from tidemark.plans.state import state_dump
from tidemark.spec import EMP

# First days of the months that staff turnover is reported for.
REPORT_MONTHS = (dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1))

# First days of the months whose payroll is explained; the log holds the opening state of each.
PAYROLL_MONTHS = (dt.date(2026, 1, 1), dt.date(2026, 2, 1))


def department_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and salary statistics per department over the live rows of the state dump."""
    return sm.summarize(st.live_rows(state_dump(spark, root)), EMP)


def department_summary_as_of(spark: SparkSession, root: str, ts_ms: int = AS_OF_MS) -> DataFrame:
    """The department summary as it stood at ``ts_ms``, rebuilt from the log."""
    return sm.summarize(st.live_rows(st.state_as_of(event_log(spark, root), EMP, ts_ms)), EMP)


def daily_department_summary(spark: SparkSession, root: str) -> DataFrame:
    """The department summary at the end of every day the log covers."""
    log = event_log(spark, root)
    bounds = log.agg(F.min(sm.utc_day()).alias("lo"), F.max(sm.utc_day()).alias("hi")).first()
    if bounds["lo"] is None:
        return sm.daily_summary(log, EMP, "1970-01-01", "1969-12-31")
    return sm.daily_summary(log, EMP, bounds["lo"], bounds["hi"])


def monthly_department_turnover(spark: SparkSession, root: str, months: Sequence[dt.date] = REPORT_MONTHS) -> DataFrame:
    """Average staff and payroll of every department over whole months, and how many people left."""
    return sm.monthly_turnover(event_log(spark, root), EMP, months)


def payroll_bridge(spark: SparkSession, root: str, months: Sequence[dt.date] = PAYROLL_MONTHS) -> DataFrame:
    """What took every department's payroll from the start to the end of each month."""
    return sm.payroll_bridge(event_log(spark, root), EMP, months)


def department_freshness(spark: SparkSession, root: str, ts_ms: int = AS_OF_MS) -> DataFrame:
    """Per department at ``ts_ms``: live employees and how long ago the newest and oldest of
    their last changes were captured, to spot departments whose data went stale."""
    live = st.live_rows(st.state_as_of(event_log(spark, root), EMP, ts_ms))
    return live.groupBy(EMP.group_by).agg(
        F.count(F.lit(1)).alias("headcount"),
        (F.lit(ts_ms) - F.max("cdc_ts_ms")).alias("newest_age_ms"),
        (F.lit(ts_ms) - F.min("cdc_ts_ms")).alias("oldest_age_ms"),
    )


def department_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Department names of live employees that differ only in case or surrounding spaces."""
    return sm.department_name_collisions(st.live_rows(st.current_state(event_log(spark, root), EMP)), EMP)


def approx_department_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile salary per department of live employees."""
    return sm.approx_quantiles(st.live_rows(st.current_state(event_log(spark, root), EMP)), EMP)


DEPARTMENT_SUMMARY_SQL = summary_over("(SELECT * FROM silver_state WHERE is_deleted = FALSE)")

DEPARTMENT_SUMMARY_AS_OF_SQL = summary_over(
    f"({state_of(where=f'cdc_ts_ms <= {AS_OF_MS}')}) AS s WHERE NOT is_deleted"
)

DAILY_DEPARTMENT_SUMMARY_SQL = f"""
WITH bounds AS (
  SELECT min({utc_day()}) AS lo, max({utc_day()}) AS hi FROM bronze_history
), days AS (
  SELECT CAST(d AS DATE) AS day FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), versions AS (
  SELECT days.day, b.* FROM days JOIN bronze_history b ON {utc_day('b.cdc_ts_ms')} <= days.day
  QUALIFY row_number() OVER (PARTITION BY days.day, b.emp_id ORDER BY {LOG_DESC}) = 1
)
{summary_over("versions WHERE cdc_op IS DISTINCT FROM 'd'", by="day")}"""

DEPARTMENT_NAME_COLLISIONS_SQL = f"""
WITH live AS ({state_of()}),
names AS (
  SELECT dept_name, count(*) AS headcount,
         lower(regexp_replace(dept_name, '^\\s+|\\s+$', '', 'g')) AS folded
  FROM live WHERE NOT is_deleted AND dept_name IS NOT NULL GROUP BY dept_name
)
SELECT folded, dept_name, headcount FROM names
QUALIFY count(*) OVER (PARTITION BY folded) >= 2"""

DEPARTMENT_FRESHNESS_SQL = f"""
SELECT dept_name, count(*) AS headcount, {AS_OF_MS} - max(cdc_ts_ms) AS newest_age_ms,
       {AS_OF_MS} - min(cdc_ts_ms) AS oldest_age_ms
FROM ({state_of(where=f'cdc_ts_ms <= {AS_OF_MS}')}) WHERE NOT is_deleted GROUP BY dept_name"""

MONTHLY_DEPARTMENT_TURNOVER_SQL = f"""
WITH m AS (
  SELECT CAST(d AS DATE) AS month, epoch_ms(d) AS a, epoch_ms(d + INTERVAL 1 MONTH) AS b
  FROM (VALUES {", ".join(f"(TIMESTAMP '{m}')" for m in REPORT_MONTHS)}) t(d)
),
v AS (
  SELECT *, lead(cdc_ts_ms) OVER (PARTITION BY emp_id ORDER BY {LOG_ASC}) AS until FROM bronze_history
),
s AS (
  SELECT month, dept_name, any_value(b - a) AS len,
         sum(greatest(0, least(coalesce(until, b), b) - greatest(cdc_ts_ms, a))) AS ms,
         sum(coalesce(salary, 0) * greatest(0, least(coalesce(until, b), b) - greatest(cdc_ts_ms, a))) AS pay
  FROM v, m WHERE cdc_op IS DISTINCT FROM 'd' GROUP BY ALL
),
l AS (
  SELECT month, dept_name, any_value(b - a) AS len, count(DISTINCT emp_id) AS leavers
  FROM bronze_history JOIN m ON cdc_ts_ms >= a AND cdc_ts_ms < b WHERE cdc_op = 'd' GROUP BY ALL
)
SELECT coalesce(s.month, l.month) AS month, coalesce(s.dept_name, l.dept_name) AS dept_name,
       coalesce(ms, 0) / coalesce(s.len, l.len) AS avg_headcount,
       CAST(coalesce(pay, 0) AS DOUBLE) / coalesce(s.len, l.len) AS avg_payroll, coalesce(leavers, 0) AS leavers,
       CASE WHEN ms > 0 THEN coalesce(leavers, 0) / (ms / s.len) END AS turnover
FROM s FULL JOIN l ON s.month = l.month AND s.dept_name IS NOT DISTINCT FROM l.dept_name
WHERE ms > 0 OR leavers > 0"""

PAYROLL_BRIDGE_SQL = f"""
WITH m AS (
  SELECT CAST(d AS DATE) AS month, epoch_ms(d) AS a, epoch_ms(d + INTERVAL 1 MONTH) AS b
  FROM (VALUES {", ".join(f"(TIMESTAMP '{m}')" for m in PAYROLL_MONTHS)}) t(d)
),
o AS (
  SELECT month, emp_id, dept_name, coalesce(salary, 0) AS pay FROM (
    SELECT * FROM m JOIN bronze_history ON cdc_ts_ms < a
    QUALIFY row_number() OVER (PARTITION BY month, emp_id ORDER BY {LOG_DESC}) = 1
  ) WHERE cdc_op <> 'd'
),
c AS (
  SELECT month, emp_id, dept_name, coalesce(salary, 0) AS pay FROM (
    SELECT * FROM m JOIN bronze_history ON cdc_ts_ms < b
    QUALIFY row_number() OVER (PARTITION BY month, emp_id ORDER BY {LOG_DESC}) = 1
  ) WHERE cdc_op <> 'd'
),
booked AS (
  SELECT o.month, o.dept_name, o.pay AS opening, 0 AS joined, CASE WHEN c.emp_id IS NULL THEN o.pay ELSE 0 END AS departed,
         0 AS moved_in, CASE WHEN c.emp_id IS NOT NULL AND c.dept_name IS DISTINCT FROM o.dept_name THEN o.pay ELSE 0 END AS moved_out,
         CASE WHEN c.emp_id IS NOT NULL AND c.dept_name IS NOT DISTINCT FROM o.dept_name THEN c.pay - o.pay ELSE 0 END AS pay_changes,
         0 AS closing
  FROM o LEFT JOIN c USING (month, emp_id)
  UNION ALL
  SELECT c.month, c.dept_name, 0, CASE WHEN o.emp_id IS NULL THEN c.pay ELSE 0 END, 0,
         CASE WHEN o.emp_id IS NOT NULL AND c.dept_name IS DISTINCT FROM o.dept_name THEN c.pay ELSE 0 END, 0, 0, c.pay
  FROM c LEFT JOIN o USING (month, emp_id)
)
SELECT month, dept_name, {", ".join(
    f"CAST(sum({c}) AS DECIMAL(20, 2)) AS {c}"
    for c in ("opening", "joined", "departed", "moved_in", "moved_out", "pay_changes", "closing")
)}
FROM booked GROUP BY month, dept_name"""
