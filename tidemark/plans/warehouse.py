"""Creation and first load of the warehouse's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.history import event_log
from tidemark.plans.sqltext import summary_over
from tidemark.plans.state import state_dump
from tidemark.plans.summary import department_summary
from tidemark.session import new_work_dir
from tidemark.sinks.catalog import TableDefinition, column_report
from tidemark.sinks.warehouse import ParquetWarehouse
from tidemark.spec import EMP
from tidemark.streaming.stages import warehouse_summary_schema

_STAGED = T.StructType(
    [*EMP.row.fields, T.StructField("is_deleted", T.BooleanType()), T.StructField("last_cdc_op", T.StringType())]
)

# Event log, current state, the batch being merged into it, and the department summary.
EVENTS = TableDefinition("emp_bronze", EMP.log_schema, ("bronze_id",), ("cdc_op", "cdc_ts_ms", "emp_id"), append_only=True)
STATE = TableDefinition(
    "emp_silver", T.StructType([*_STAGED.fields, T.StructField("last_synced_at", T.TimestampType())]), ("emp_id",)
)
STAGING = TableDefinition("emp_silver_staging", _STAGED)
SUMMARY = TableDefinition(
    "dept_summary_gold",
    warehouse_summary_schema(EMP),
    ("dept_name",),
    ("headcount", "avg_salary", "min_salary", "max_salary"),
)


def warehouse_first_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Set up the warehouse under ``target`` and report every column: its declaration and values held.

    All four tables exist before the first row is loaded. Rows that a table refuses are kept in
    the table ``rejects``. The staging table stays empty until the first batch is merged.
    """
    warehouse = ParquetWarehouse(spark, target or new_work_dir(spark, "warehouse"))
    tables = (EVENTS, STATE, STAGING, SUMMARY)
    for table in tables:
        warehouse.create(table)
    warehouse.load(event_log(spark, root), EVENTS.name)
    warehouse.load(state_dump(spark, root), STATE.name)
    summary = department_summary(spark, root).withColumn("recomputed_at", F.current_timestamp())
    warehouse.load(summary, SUMMARY.name)
    return reduce(DataFrame.unionByName, [column_report(warehouse.rows(t.name), t) for t in tables])


def _report_sql(table: TableDefinition, source: str) -> str:
    accepted = " AND ".join(f"{c} IS NOT NULL" for c in table.not_null) or "TRUE"
    return "\nUNION ALL\n".join(
        f"SELECT '{table.name}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"{f.name in table.key} AS in_key, {f.name in table.not_null} AS required, count({f.name}) AS filled "
        f"FROM {source} WHERE {accepted}"
        for f in table.schema.fields
    )


WAREHOUSE_FIRST_LOAD_SQL = f"""
WITH summary AS (
  SELECT *, now() AS recomputed_at FROM ({summary_over("(SELECT * FROM silver_state WHERE is_deleted = FALSE)")})
),
staging AS (SELECT * FROM silver_state WHERE FALSE)
{_report_sql(EVENTS, "bronze_history")}
UNION ALL
{_report_sql(STATE, "silver_state")}
UNION ALL
{_report_sql(STAGING, "staging")}
UNION ALL
{_report_sql(SUMMARY, "summary")}"""
