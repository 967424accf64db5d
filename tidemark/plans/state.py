"""Jobs that merge the event log into the warehouse state dump (``silver_state``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rows import rows_differ
from tidemark.operators import state as st
from tidemark.operators.summary import summarize
from tidemark.plans.history import event_log
from tidemark.plans.sqltext import ROW_LIST, differs, merged_state, state_of, summary_over
from tidemark.sources.tables import read_table
from tidemark.spec import EMP

# Clock of the sync-time job: 2026-03-01 00:00:00 UTC.
SYNC_CLOCK = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def state_dump(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse state table as dumped, the key in its row type."""
    dump = read_table(spark, root, "silver_state")
    return dump.withColumn(EMP.key, F.col(EMP.key).cast(EMP.type_of(EMP.key)))


def live_rows(spark: SparkSession, root: str) -> DataFrame:
    """State rows that are not soft-deleted."""
    return st.live_rows(state_dump(spark, root))


def merge_last_arrival(spark: SparkSession, root: str) -> DataFrame:
    """State after every batch is upserted in load order, the batch row always winning."""
    return st.merge_all(state_dump(spark, root), event_log(spark, root), EMP, guard=False)


def merge_guarded(spark: SparkSession, root: str) -> DataFrame:
    """State after every event is merged, older rows never replacing newer ones."""
    return st.merge_all(state_dump(spark, root), event_log(spark, root), EMP, guard=True)


def jdbc_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Content of the warehouse state table after every staged batch is upserted.

    Each batch's latest row per key replaces the key's row whatever its age and
    stamps ``last_synced_at`` with the batch's load time; keys never staged keep
    the dump's row.
    """
    merged = st.merge_all(
        state_dump(spark, root), event_log(spark, root), EMP, guard=False, stamp="last_synced_at"
    )
    return merged.drop("cdc_ts_ms", "cdc_lsn")


def merge_effects(spark: SparkSession, root: str) -> DataFrame:
    """Keys the rebuilt state would insert, update, leave unchanged or leave untouched."""
    batch = st.current_state(event_log(spark, root), EMP)
    return st.merge_effects(state_dump(spark, root), batch, EMP)


def audit_timestamps(spark: SparkSession, root: str, now=SYNC_CLOCK) -> DataFrame:
    """Per key: the merge action and the sync time it leaves."""
    batch = st.current_state(event_log(spark, root), EMP)
    return st.stamp_sync_time(state_dump(spark, root), batch, EMP, now)


def unguarded_merge_drift(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose last-arrival state differs from the order-guarded state."""
    a = merge_last_arrival(spark, root).alias("a")
    g = merge_guarded(spark, root).alias("g")
    compare = EMP.value_columns + ["is_deleted", "last_cdc_op"]
    j = a.join(g, F.col(f"a.{EMP.key}") == F.col(f"g.{EMP.key}"), "inner")
    return j.where(rows_differ("a", "g", compare)).select(
        F.col(f"a.{EMP.key}").alias(EMP.key),
        F.col("a.cdc_ts_ms").alias("arrival_ts_ms"),
        F.col("g.cdc_ts_ms").alias("guarded_ts_ms"),
        F.col("a.is_deleted").alias("arrival_deleted"),
        F.col("g.is_deleted").alias("guarded_deleted"),
    )


def incremental_department_summary(spark: SparkSession, root: str) -> DataFrame:
    """Department summary over the guarded state (no full-history rescan of the summary input)."""
    return summarize(st.live_rows(merge_guarded(spark, root)), EMP)


LIVE_ROWS_SQL = f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST}, is_deleted, last_cdc_op, last_synced_at
FROM silver_state WHERE is_deleted = FALSE"""

MERGE_LAST_ARRIVAL_SQL = merged_state(guard=False)

MERGE_GUARDED_SQL = merged_state(guard=True)

JDBC_UPSERT_SQL = f"""
SELECT emp_id, {ROW_LIST}, is_deleted, last_cdc_op, last_synced_at
FROM ({merged_state(guard=False, stamp=True)})"""

_COMPARED = f"""
FROM silver_state s FULL OUTER JOIN ({state_of()}) b ON CAST(s.emp_id AS INTEGER) = b.emp_id"""

_ACTION = f"""
CASE WHEN s.emp_id IS NULL THEN 'insert' WHEN b.emp_id IS NULL THEN 'untouched'
     WHEN {differs('s', 'b')} THEN 'update' ELSE 'unchanged' END"""

MERGE_EFFECTS_SQL = f"""
SELECT count(*) FILTER (WHERE action = 'insert') AS inserted,
       count(*) FILTER (WHERE action = 'update') AS updated,
       count(*) FILTER (WHERE action = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE action = 'untouched') AS untouched
FROM (SELECT {_ACTION} AS action {_COMPARED})"""

AUDIT_TIMESTAMPS_SQL = f"""
SELECT CAST(coalesce(s.emp_id, b.emp_id) AS INTEGER) AS emp_id, {_ACTION} AS action,
       CASE WHEN {_ACTION} IN ('insert', 'update')
            THEN TIMESTAMPTZ '2026-03-01 00:00:00+00' ELSE s.last_synced_at END AS last_synced_at
{_COMPARED}"""

UNGUARDED_MERGE_DRIFT_SQL = f"""
SELECT a.emp_id, a.cdc_ts_ms AS arrival_ts_ms, g.cdc_ts_ms AS guarded_ts_ms,
       a.is_deleted AS arrival_deleted, g.is_deleted AS guarded_deleted
FROM ({MERGE_LAST_ARRIVAL_SQL}) a JOIN ({MERGE_GUARDED_SQL}) g ON a.emp_id = g.emp_id
WHERE {differs('a', 'g')}"""

INCREMENTAL_DEPARTMENT_SUMMARY_SQL = summary_over(
    f"({MERGE_GUARDED_SQL}) AS g WHERE is_deleted = FALSE"
)
