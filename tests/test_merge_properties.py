"""Property: guarded merges give the same state however the events are batched and ordered."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.state import (
    LOG_ORDER,
    conform,
    latest_per_key,
    mark_deletes,
    merge_all,
    merge_batch,
    tracked_state_schema,
)
from tidemark.spec import EMP

SCHEMA = ", ".join(
    ["bronze_id bigint", "cdc_op string", "cdc_ts_ms bigint", "cdc_lsn bigint", "emp_id int",
     "first_name string", "last_name string", "dept_name string", "city_location string",
     "designation string", "salary decimal(10,2)", "hire_date date", "status string",
     "email string", "updated_at timestamp", "ingested_at timestamp"]
)

event = st.tuples(
    st.integers(1, 4),  # key
    st.sampled_from(["c", "u", "d"]),
    st.integers(0, 2),  # capture time, with ties
    st.one_of(st.none(), st.integers(0, 1)),  # log position, sometimes missing
    st.sampled_from(["A", "B", None]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(event, min_size=1, max_size=25), st.integers(1, 4), st.integers(0, 1000))
def test_guarded_state_ignores_batching(spark, events, parts, seed):
    rows = [
        (i, op, ts, lsn, key, "F", "L", dept, "C", "D", None, None, "ACTIVE", "e", None, None)
        for i, (key, op, ts, lsn, dept) in enumerate(events)
    ]
    log = spark.createDataFrame(rows, SCHEMA)
    empty = spark.createDataFrame([], EMP.state_schema)
    expected = sorted(map(tuple, merge_all(empty, log, EMP, guard=True).collect()))
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    state = empty
    for k in range(parts):
        chunk = shuffled[k::parts]
        if not chunk:
            continue
        batch = spark.createDataFrame(chunk, SCHEMA)
        latest = conform(
            mark_deletes(latest_per_key(batch, [EMP.key], LOG_ORDER)), tracked_state_schema(EMP)
        )
        state = merge_batch(state, latest, EMP, guard=True)
    got = state.select(*EMP.state_schema.names)
    assert sorted(map(tuple, got.collect())) == expected
