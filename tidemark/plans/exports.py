"""Jobs over nightly full exports of the source table (``emp_exports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quality import constraint_violations, split_valid
from tidemark.operators.state import current_state, latest_per_key, live_rows, to_state
from tidemark.operators.summary import summarize
from tidemark.plans.history import event_log
from tidemark.plans.sqltext import ROW, ROW_LIST, differs, state_of
from tidemark.session import new_work_dir
from tidemark.sinks.parquet import publish_batch, read_current, read_log, replace_table
from tidemark.sources.snapshots import consecutive_diffs, corrective_events, snapshot_changes
from tidemark.sources.tables import read_table
from tidemark.spec import EMP

# Parameters of the opening snapshot: the export it starts from and the capture
# time and log position given to its events (2026-03-01 00:00:00 UTC).
SNAPSHOT_EXPORT = "2026-03-01"
SNAPSHOT_TS_MS = 1772323200000
SNAPSHOT_LSN = 0

# The export that lost changes are recovered from, and its time (00:00 UTC).
RECOVERY_EXPORT = "2026-04-30"
RECOVERY_TS_MS = 1777507200000


def exports(spark: SparkSession, root: str) -> DataFrame:
    """The nightly full exports of the source table, all dates."""
    return read_table(spark, root, "emp_exports")


def constraint_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every warehouse-constraint violation of the exported rows.

    Rows without violations are written to ``<target>/valid`` and the
    violations to ``<target>/rejects``; the rejects are read back.
    """
    rows = exports(spark, root)
    violations = constraint_violations(rows, EMP, scope=["export_date"])
    target = target or new_work_dir(spark, "constraints")
    replace_table(split_valid(rows, violations, EMP, ["export_date"]), f"{target}/valid")
    replace_table(violations, f"{target}/rejects")
    return read_current(spark, f"{target}/rejects")


def initial_snapshot(
    spark: SparkSession,
    root: str,
    export_date: str = SNAPSHOT_EXPORT,
    ts_ms: int = SNAPSHOT_TS_MS,
    lsn: int = SNAPSHOT_LSN,
) -> DataFrame:
    """Snapshot-read events that start an event log from one full export."""
    day = exports(spark, root).where(F.col("export_date") == F.lit(export_date).cast("date"))
    return snapshot_changes(day.drop("export_date"), EMP, ts_ms, lsn)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and delete events between every export and the one before it."""
    diffs = consecutive_diffs(exports(spark, root), EMP)
    return diffs.withColumn(EMP.key, F.col(EMP.key).cast(EMP.type_of(EMP.key)))


def recover_lost_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Events that repair the warehouse after lost changes, from the latest full export.

    They are appended to the event log ``<target>/events``.  The repaired state and department
    summary become new versions of ``<target>/state`` and ``<target>/summary``.
    """
    state = current_state(event_log(spark, root), EMP)
    export = exports(spark, root).where(F.col("export_date") == F.lit(RECOVERY_EXPORT).cast("date"))
    target = target or new_work_dir(spark, "recovery")
    publish_batch(corrective_events(state, export, EMP, RECOVERY_TS_MS), f"{target}/events", "recovery", 0)
    events = read_log(spark, f"{target}/events", EMP.event_schema)
    # One row per employee and correction, so the log is not read again.
    repaired = latest_per_key(state.unionByName(to_state(events, EMP)), [EMP.key], ["cdc_ts_ms"])
    replace_table(repaired, f"{target}/state")
    replace_table(summarize(live_rows(read_current(spark, f"{target}/state")), EMP), f"{target}/summary")
    return events.drop("cdc_lsn")


INITIAL_SNAPSHOT_SQL = f"""
SELECT DISTINCT 'r' AS cdc_op, CAST({SNAPSHOT_TS_MS} AS BIGINT) AS cdc_ts_ms,
       CAST({SNAPSHOT_LSN} AS BIGINT) AS cdc_lsn, CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST}
FROM emp_exports WHERE export_date = DATE '{SNAPSHOT_EXPORT}'"""

SNAPSHOT_DIFF_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM emp_exports),
d AS (
  SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS prev
  FROM (SELECT DISTINCT export_date FROM e)
),
n AS (SELECT e.* FROM e JOIN d USING (export_date) WHERE d.prev IS NOT NULL),
o AS (SELECT e.*, d.export_date AS nxt FROM e JOIN d ON e.export_date = d.prev)
SELECT coalesce(n.export_date, o.nxt) AS export_date,
       CASE WHEN o.emp_id IS NULL THEN 'c' WHEN n.emp_id IS NULL THEN 'd' ELSE 'u' END AS cdc_op,
       CAST(coalesce(n.emp_id, o.emp_id) AS INTEGER) AS emp_id,
       {", ".join(f"CASE WHEN n.emp_id IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in ROW)}
FROM n FULL OUTER JOIN o ON n.emp_id = o.emp_id AND n.export_date = o.nxt
WHERE o.emp_id IS NULL OR n.emp_id IS NULL OR {differs('n', 'o', ROW)}"""

_WIDTHS = EMP.warehouse_widths

CONSTRAINT_REJECTS_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM emp_exports)\nSELECT DISTINCT export_date, emp_id, reason FROM (\n"
    + "\n  UNION ALL\n".join(
        [
            f"  SELECT export_date, emp_id, 'too_long_{c}' AS reason FROM r WHERE length({c}) > {n}"
            for c, n in _WIDTHS.items()
        ]
        + [
            f"  SELECT export_date, emp_id, 'null_{c}' FROM r WHERE {c} IS NULL"
            for c in EMP.not_null
        ]
        + [
            "  SELECT export_date, emp_id, 'duplicate_key' FROM r"
            " GROUP BY export_date, emp_id HAVING count(*) > 1"
        ]
    )
    + "\n)"
)

RECOVER_LOST_CHANGES_SQL = f"""
WITH s AS (SELECT * FROM ({state_of()}) WHERE NOT is_deleted),
e AS (SELECT DISTINCT * FROM emp_exports WHERE export_date = DATE '{RECOVERY_EXPORT}')
SELECT CASE WHEN s.emp_id IS NULL THEN 'c' WHEN e.emp_id IS NULL THEN 'd' ELSE 'u' END AS cdc_op,
       CAST({RECOVERY_TS_MS} AS BIGINT) AS cdc_ts_ms, CAST(coalesce(e.emp_id, s.emp_id) AS INTEGER) AS emp_id,
       {", ".join(f"CASE WHEN e.emp_id IS NULL THEN s.{c} ELSE e.{c} END AS {c}" for c in ROW)}
FROM s FULL OUTER JOIN e ON s.emp_id = e.emp_id
WHERE s.emp_id IS NULL OR e.emp_id IS NULL OR {differs('s', 'e', ROW)}"""
