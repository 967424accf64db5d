"""Merges into current state: batch-by-batch merges equal the one-pass fold over the whole log."""

import random

from pyspark.sql import functions as F

from helpers import data_dir
from tidemark.operators.state import (
    LOG_ORDER,
    conform,
    latest_per_key,
    mark_deletes,
    merge_all,
    merge_batch,
    tracked_state_schema,
)
from tidemark.plans.history import event_log
from tidemark.plans.state import state_dump
from tidemark.spec import EMP


def _rows(df):
    return sorted(tuple(r) for r in df.select(*EMP.state_schema.names).collect())


def test_guarded_merge_ignores_batching_and_order(spark):
    root = data_dir("sf0.001")
    dump, log = state_dump(spark, root), event_log(spark, root).cache()
    whole = merge_all(dump, log, EMP, guard=True)
    times = [r[0] for r in log.select("ingested_at").distinct().collect()]
    random.Random(3).shuffle(times)
    groups = [times[i::4] for i in range(4)]
    current = dump
    # Shuffled groups of load batches, the first group applied a second time at the end.
    for group in groups + groups[:1]:
        batch = log.where(F.col("ingested_at").isin(group))
        latest = conform(
            mark_deletes(latest_per_key(batch, [EMP.key], LOG_ORDER)), tracked_state_schema(EMP)
        )
        current = merge_batch(current, latest, EMP, guard=True).cache()
    assert _rows(current) == _rows(whole)
    spark.catalog.clearCache()


def test_last_arrival_merge_equals_batches_applied_in_load_order(spark):
    root = data_dir("sf0.001")
    dump, log = state_dump(spark, root), event_log(spark, root).cache()
    whole = merge_all(dump, log, EMP, guard=False)
    times = sorted(r[0] for r in log.select("ingested_at").distinct().collect())
    current = dump
    for chunk in [times[i : i + 40] for i in range(0, len(times), 40)]:
        batch = log.where(F.col("ingested_at").isin(chunk))
        latest = conform(
            mark_deletes(latest_per_key(batch, [EMP.key], ["ingested_at", *LOG_ORDER])),
            tracked_state_schema(EMP),
        )
        current = merge_batch(current, latest, EMP, guard=False).cache()
    assert _rows(current) == _rows(whole)
    spark.catalog.clearCache()
