"""Bucketed per-key scans equal plain per-key computations, including across bucket borders."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.sequence import (
    dense_ranks,
    time_bucket,
    with_next,
    with_position,
    with_previous,
    with_running_max,
)


def _rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Key 1 is hot: about a third of all rows.
        key = 1 if rng.random() < 0.33 else rng.randint(2, 15)
        ts = rng.randint(0, 60) if rng.random() > 0.05 else None
        rows.append((key, ts, i, rng.choice(["a", "b", None])))
    return rows


def _sorted_by_key(rows):
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for k in by:
        by[k].sort(key=lambda r: ((r[1] is not None, r[1] if r[1] is not None else 0), r[2]))
    return by


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_previous_next_position(spark, width):
    rows = _rows(width)
    df = spark.createDataFrame(rows, "k int, ts int, id int, v string")
    bucket = time_bucket("ts", width)
    out = with_previous(df, ["k"], ["ts", "id"], ["v", "id"], bucket)
    out = with_next(out, ["k"], ["ts", "id"], ["id"], bucket)
    out = with_position(out, ["k"], ["ts", "id"], bucket, name="pos")
    got = {r.id: r for r in out.collect()}
    for key, seq in _sorted_by_key(rows).items():
        for i, r in enumerate(seq):
            g = got[r[2]]
            assert g.pos == i + 1
            assert g.prev_exists == (i > 0)
            assert g.prev_id == (seq[i - 1][2] if i > 0 else None)
            assert g.prev_v == (seq[i - 1][3] if i > 0 else None)
            assert g.next_exists == (i < len(seq) - 1)
            assert g.next_id == (seq[i + 1][2] if i < len(seq) - 1 else None)


@pytest.mark.parametrize("width", [3, 50])
def test_running_max(spark, width):
    rng = random.Random(width)
    rows = [(rng.randint(1, 4), i, rng.randint(0, 20)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, load int, v int")
    out = with_running_max(
        df, ["k"], ["load"], F.col("v"), F.floor(F.col("load") / width).cast("bigint"), "m"
    )
    got = {r.load: r.m for r in out.collect()}
    best = {}
    for k, load, v in rows:
        assert got[load] == best.get(k)
        best[k] = v if best.get(k) is None else max(best[k], v)


def test_dense_ranks_across_tasks(spark):
    rng = random.Random(5)
    values = [(rng.choice([None] + list(range(50))),) for _ in range(400)]
    df = spark.createDataFrame(values, "v int").repartition(7)
    got = {r.v: r.rank for r in dense_ranks(df, "v").collect()}
    distinct = sorted({v for (v,) in values}, key=lambda x: (x is not None, x or 0))
    assert got == {v: i + 1 for i, v in enumerate(distinct)}
