"""Replay-safe appends and versioned replacement of Parquet folders."""

import os
import tempfile
import uuid

import pytest
from tidemark.sinks.jdbc import create_table_statement, upsert_statement
from tidemark.spec import EMP


@pytest.fixture()
def folder(spark):
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    return os.path.join(tempfile.mkdtemp(prefix="sink-", dir=root), "t")


def test_sql_statements_name_every_column():
    cols = [c for c in EMP.state_schema.names if c not in ("emp_id", "cdc_ts_ms", "cdc_lsn")]
    merge = upsert_statement("emp_silver", "emp_silver_staging", "emp_id", cols)
    assert merge.startswith("MERGE INTO emp_silver")
    assert all(f'"{c}"' in merge for c in cols)
    mysql = upsert_statement("emp_silver", "emp_silver_staging", "emp_id", cols, dialect="mysql")
    assert "ON DUPLICATE KEY UPDATE" in mysql
    ddl = create_table_statement("emp_silver", EMP.state_schema, EMP, key=["emp_id"])
    assert '"dept_name" VARCHAR(100)' in ddl and "PRIMARY KEY" in ddl


def test_guarded_merge_statement_compares_change_order():
    cols = [c for c in EMP.state_schema.names if c != "emp_id"]
    merge = upsert_statement("s", "st", "emp_id", cols, guard=True)
    assert 'WHEN MATCHED AND (t."cdc_ts_ms" IS NULL OR s."cdc_ts_ms" > t."cdc_ts_ms"' in merge
    with pytest.raises(ValueError):
        upsert_statement("s", "st", "emp_id", cols, dialect="mysql", guard=True)
