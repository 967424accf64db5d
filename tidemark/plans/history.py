"""Jobs over the warehouse event log (the ``bronze_history`` table of a table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rows import change_id
from tidemark.operators import history
from tidemark.operators.state import (
    conform,
    current_state as rebuild_state,
    latest_in_batch as latest_rows_in_batch,
    mark_deletes,
    state_as_of as rebuild_state_as_of,
)
from tidemark.operators.summary import approx_daily_distinct, batch_metrics as count_batches
from tidemark.plans.sqltext import LOG_ASC, LOG_DESC, ROW_LIST, distinct_changes, state_of, utc_day
from tidemark.session import new_work_dir
from tidemark.sinks.compaction import CompactedLog
from tidemark.sinks.parquet import publish_batches, read_current, replace_table
from tidemark.sources.tables import read_table
from tidemark.spec import EMP

# History before 2026-02-01 00:00:00 UTC is compacted.
COMPACT_BEFORE_MS = 1769904000000

# The reporting moment of the point-in-time jobs: 2026-01-15 00:00:00 UTC.
AS_OF_MS = 1768435200000


def event_log(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse event log with the key in its row type."""
    log = read_table(spark, root, "bronze_history")
    return log.withColumn(EMP.key, F.col(EMP.key).cast(EMP.type_of(EMP.key)))


def parquet_history_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole event log as stored, repeated rows kept."""
    return event_log(spark, root)


def dedupe_reloaded_batches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The event log without the copies that reloaded batches left; the first load wins.

    The cleaned log is written as a new version of ``target`` (a fresh work
    folder by default) and read back from there.
    """
    log = event_log(spark, root)
    cleaned = history.distinct_changes(log, EMP).select(*log.columns)
    target = target or new_work_dir(spark, "event-log")
    replace_table(cleaned, target)
    return read_current(spark, target)


def compact_event_log(spark: SparkSession, root: str, cutoff_ms: int = COMPACT_BEFORE_MS) -> DataFrame:
    """The event log with one row per employee for all history before the cutoff.

    The log is published as an event-log folder with one batch per day of loading, then compacted.
    """
    rows = event_log(spark, root)
    log = CompactedLog(spark, f"{new_work_dir(spark, 'compaction')}/log", rows.schema)
    day = F.coalesce(F.unix_date(F.to_date("ingested_at")), F.lit(0))
    publish_batches(rows.withColumn("load_day", day), log.folder, "load", "load_day")
    log.compact(EMP.key, cutoff_ms)
    return log.read()


def employee_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every employee with the interval it was valid for."""
    return history.history_intervals(history.distinct_changes(event_log(spark, root), EMP), EMP)


def department_moves(spark: SparkSession, root: str) -> DataFrame:
    """Every move of an employee between departments, deletes skipped over."""
    return history.group_moves(history.distinct_changes(event_log(spark, root), EMP), EMP)


def daily_department_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per day and department: inserts, deletes, moves in and moves out."""
    changes = history.distinct_changes(event_log(spark, root), EMP)
    return history.daily_group_flows(changes, history.group_moves(changes, EMP), EMP)


def revived_keys(spark: SparkSession, root: str) -> DataFrame:
    """Employees deleted and later inserted again."""
    return history.revived_keys(history.distinct_changes(event_log(spark, root), EMP), EMP)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Changes loaded after a newer change of the same employee."""
    return history.late_loads(event_log(spark, root), EMP)


def soft_delete_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its soft-delete flag and operation."""
    return mark_deletes(event_log(spark, root)).select("bronze_id", "is_deleted", "last_cdc_op")


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Events fitted to the compacted-log layout."""
    return conform(mark_deletes(event_log(spark, root)), EMP.compacted_schema)


def event_id(spark: SparkSession, root: str) -> DataFrame:
    """A deterministic id per event, shared by repeated loads of one change."""
    log = event_log(spark, root)
    return log.select("bronze_id", change_id([EMP.key, "cdc_op", "cdc_ts_ms", "cdc_lsn"]).alias("event_id"))


def latest_in_batch(spark: SparkSession, root: str) -> DataFrame:
    """The latest event of each employee within each micro-batch."""
    latest = latest_rows_in_batch(event_log(spark, root), EMP)
    return latest.select("ingested_at", EMP.key, "bronze_id", *EMP.event_schema.names[:3], *EMP.value_columns)


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every employee rebuilt from the whole log."""
    return rebuild_state(event_log(spark, root), EMP)


def state_as_of(spark: SparkSession, root: str, ts_ms: int = AS_OF_MS) -> DataFrame:
    """State of every employee as it stood at ``ts_ms``."""
    return rebuild_state_as_of(event_log(spark, root), EMP, ts_ms)


def batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per micro-batch of the log."""
    return count_batches(event_log(spark, root), EMP)


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Changes per day and operation: rows, distinct changes and employees."""
    return history.daily_change_counts(event_log(spark, root), EMP)


def approx_daily_distinct_changed(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct employees changed per day."""
    return approx_daily_distinct(event_log(spark, root), EMP.key)


PARQUET_HISTORY_SCAN_SQL = f"""
SELECT bronze_id, cdc_op, cdc_ts_ms, cdc_lsn, CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST}, ingested_at
FROM bronze_history"""

DEDUPE_RELOADED_BATCHES_SQL = f"""
SELECT bronze_id, cdc_op, cdc_ts_ms, cdc_lsn, CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST}, ingested_at
FROM ({distinct_changes()})"""

EMPLOYEE_HISTORY_INTERVALS_SQL = f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       cdc_ts_ms AS valid_from_ms, lead(cdc_ts_ms) OVER w AS valid_to_ms,
       cdc_op, cdc_op IS NOT DISTINCT FROM 'd' AS is_deleted, {ROW_LIST}
FROM ({distinct_changes()})
WINDOW w AS (PARTITION BY emp_id ORDER BY {LOG_ASC})"""

DEPARTMENT_MOVES_SQL = f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id, cdc_ts_ms, cdc_lsn, from_dept, to_dept FROM (
  SELECT emp_id, cdc_ts_ms, cdc_lsn, dept_name AS to_dept,
         lag(dept_name) OVER w AS from_dept, row_number() OVER w AS pos
  FROM ({distinct_changes("cdc_op IS DISTINCT FROM 'd'")})
  WINDOW w AS (PARTITION BY emp_id ORDER BY {LOG_ASC})
) WHERE pos > 1 AND from_dept IS DISTINCT FROM to_dept"""

DAILY_DEPARTMENT_FLOWS_SQL = f"""
WITH moves AS ({DEPARTMENT_MOVES_SQL}),
flows AS (
  SELECT {utc_day()} AS day, dept_name,
         CAST(cdc_op = 'c' AS BIGINT) AS inserts, CAST(cdc_op = 'd' AS BIGINT) AS deletes,
         CAST(0 AS BIGINT) AS moves_in, CAST(0 AS BIGINT) AS moves_out
  FROM ({distinct_changes()}) WHERE cdc_op IN ('c', 'd')
  UNION ALL
  SELECT {utc_day()}, to_dept, 0, 0, 1, 0 FROM moves
  UNION ALL
  SELECT {utc_day()}, from_dept, 0, 0, 0, 1 FROM moves
)
SELECT day, dept_name, CAST(sum(inserts) AS BIGINT) AS inserts, CAST(sum(deletes) AS BIGINT) AS deletes,
       CAST(sum(moves_in) AS BIGINT) AS moves_in, CAST(sum(moves_out) AS BIGINT) AS moves_out
FROM flows GROUP BY day, dept_name"""

REVIVED_KEYS_SQL = f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id,
       count(*) FILTER (WHERE cdc_op = 'd') AS deletes,
       count(*) FILTER (WHERE cdc_op = 'c' AND prev_op = 'd') AS revivals,
       max(CASE WHEN is_last THEN cdc_op END) AS last_op
FROM (
  SELECT emp_id, cdc_op, lag(cdc_op) OVER w AS prev_op,
         row_number() OVER w = count(*) OVER (PARTITION BY emp_id) AS is_last
  FROM ({distinct_changes()})
  WINDOW w AS (PARTITION BY emp_id ORDER BY {LOG_ASC})
) GROUP BY emp_id HAVING count(*) FILTER (WHERE cdc_op = 'c' AND prev_op = 'd') > 0"""

LATE_EVENTS_SQL = """
WITH b AS (SELECT *, coalesce(cdc_lsn, -9223372036854775808) AS l FROM bronze_history),
best AS (
  SELECT x.bronze_id, x.emp_id, x.cdc_op, x.cdc_ts_ms, x.cdc_lsn, x.l AS xl,
         y.cdc_ts_ms AS yts, y.cdc_lsn AS ylsn, y.l AS yl
  FROM b x JOIN b y ON x.emp_id = y.emp_id AND y.bronze_id < x.bronze_id
  QUALIFY row_number() OVER (PARTITION BY x.bronze_id ORDER BY y.cdc_ts_ms DESC, y.l DESC) = 1
)
SELECT bronze_id, CAST(emp_id AS INTEGER) AS emp_id, cdc_op, cdc_ts_ms, cdc_lsn,
       yts AS newer_ts_ms, ylsn AS newer_lsn
FROM best WHERE yts > cdc_ts_ms OR (yts = cdc_ts_ms AND yl > xl)"""

SOFT_DELETE_FLAG_SQL = """
SELECT bronze_id, cdc_op IS NOT DISTINCT FROM 'd' AS is_deleted, cdc_op AS last_cdc_op
FROM bronze_history"""

CONFORM_COLUMNS_SQL = f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST}, cdc_op IS NOT DISTINCT FROM 'd' AS is_deleted,
       cdc_op AS last_cdc_op, cdc_ts_ms
FROM bronze_history"""

LATEST_IN_BATCH_SQL = f"""
SELECT ingested_at, CAST(emp_id AS INTEGER) AS emp_id, bronze_id, cdc_op, cdc_ts_ms, cdc_lsn, {ROW_LIST}
FROM bronze_history
QUALIFY row_number() OVER (PARTITION BY ingested_at, emp_id ORDER BY {LOG_DESC}) = 1"""

CURRENT_STATE_SQL = state_of()

STATE_AS_OF_SQL = state_of(where=f"cdc_ts_ms <= {AS_OF_MS}")

BATCH_METRICS_SQL = f"""
WITH latest AS ({LATEST_IN_BATCH_SQL}),
per_key AS (
  SELECT ingested_at, count(*) AS latest_rows, count(*) FILTER (WHERE cdc_op = 'd') AS deleted_rows
  FROM latest GROUP BY ingested_at
), per_op AS (
  SELECT ingested_at, count(*) AS input_rows,
         count(*) FILTER (WHERE cdc_op = 'r') AS r_rows, count(*) FILTER (WHERE cdc_op = 'c') AS c_rows,
         count(*) FILTER (WHERE cdc_op = 'u') AS u_rows, count(*) FILTER (WHERE cdc_op = 'd') AS d_rows
  FROM bronze_history GROUP BY ingested_at
)
SELECT o.ingested_at, input_rows, latest_rows, deleted_rows, r_rows, c_rows, u_rows, d_rows
FROM per_op o JOIN per_key k ON o.ingested_at IS NOT DISTINCT FROM k.ingested_at"""

DAILY_CHANGE_COUNTS_SQL = f"""
SELECT day, cdc_op, CAST(sum(n) AS BIGINT) AS rows, count(*) AS changes,
       count(DISTINCT emp_id) AS employees
FROM (
  SELECT {utc_day()} AS day, cdc_op, emp_id, cdc_ts_ms, cdc_lsn, count(*) AS n
  FROM bronze_history GROUP BY ALL
) GROUP BY day, cdc_op"""

COMPACT_EVENT_LOG_SQL = f"""
SELECT bronze_id, cdc_op, cdc_ts_ms, cdc_lsn, CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST}, ingested_at
FROM bronze_history
QUALIFY cdc_ts_ms >= {COMPACT_BEFORE_MS} OR row_number() OVER (
  PARTITION BY emp_id, cdc_ts_ms >= {COMPACT_BEFORE_MS} ORDER BY {LOG_DESC}) = 1"""
