"""Declared warehouse tables refuse whole rows and keep them as rejects."""

import json
import tempfile

import pytest

from helpers import data_dir
from tidemark.plans.warehouse import EVENTS, SUMMARY, warehouse_first_load
from tidemark.sinks.jdbc import create_table_statement
from tidemark.spec import EMP


def _state_rows(spark):
    return spark.createDataFrame(
        [(1, "x" * 90, "Ann"), (2, None, None), (None, "Sales", "Bo"), (3, "Sales", "Cy"), (3, "Legal", "Cy")],
        "emp_id long, dept_name string, first_name string",
    )


def test_first_load_declares_every_column(spark):
    report = {(r.table_name, r.column_name): r for r in warehouse_first_load(spark, data_dir("sf0.001")).collect()}
    assert {t for t, _ in report} == {"emp_bronze", "emp_silver", "emp_silver_staging", "dept_summary_gold"}
    assert report[SUMMARY.name, "recomputed_at"].filled == report[SUMMARY.name, "dept_name"].filled > 0
    assert not any(r.filled or r.in_key for (t, _), r in report.items() if t == "emp_silver_staging")


def test_database_tables_are_as_wide_as_the_source():
    ddl = create_table_statement(EVENTS.name, EVENTS.schema, EMP, EVENTS.key, EVENTS.required)
    assert '"email" VARCHAR(255)' in ddl and '"cdc_op" VARCHAR(255) NOT NULL' in ddl
    assert 'PRIMARY KEY ("bronze_id")' in ddl
