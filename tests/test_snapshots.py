"""Changes derived from full exports: snapshot events, and diffs that replay one export into the next."""

from pyspark.sql import functions as F

from helpers import data_dir
from tidemark.operators.state import current_state, live_rows, merge_batch, to_state
from tidemark.plans.exports import  exports, recover_lost_changes
from tidemark.plans.history import event_log
from tidemark.sources.snapshots import diff_changes, snapshot_changes
from tidemark.spec import EMP


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _export(spark, day):
    rows = exports(spark, data_dir("sf0.001")).where(F.col("export_date") == F.lit(day).cast("date"))
    return rows.drop("export_date").withColumn(EMP.key, F.col(EMP.key).cast("int"))


def test_diff_applied_to_the_old_export_gives_the_new_one(spark):
    days = sorted(r[0] for r in exports(spark, data_dir("sf0.001")).select("export_date").distinct().collect())
    for old_day, new_day in zip(days, days[1:]):
        old, new = _export(spark, old_day), _export(spark, new_day)
        state = to_state(snapshot_changes(old, EMP, 0), EMP)
        changes = diff_changes(old, new, EMP).withColumn("cdc_ts_ms", F.lit(1)).withColumn(
            "cdc_lsn", F.lit(1)
        )
        merged = merge_batch(state, to_state(changes, EMP), EMP, guard=True)
        assert _rows(live_rows(merged).select(*EMP.columns)) == _rows(new.dropDuplicates())


def test_snapshot_events_are_reads_of_every_distinct_row(spark):
    day = _export(spark, "2026-03-01")
    events = snapshot_changes(day, EMP, 1772323200000, 0)
    assert {r.cdc_op for r in events.select("cdc_op").distinct().collect()} == {"r"}
    assert events.count() == day.dropDuplicates().count()
