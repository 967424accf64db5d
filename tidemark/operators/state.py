"""Event log to current state: latest row per key, soft deletes and merges.

Every "latest per key" here is a rank-1 window.  Catalyst plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most one row per key: a key that holds a large share of the log costs no more
after the shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.rows import latest_first, rows_differ
from tidemark.spec import TableSpec

# Order of events of one key: capture time, then log position, then load order.
LOG_ORDER = ("cdc_ts_ms", "cdc_lsn", "bronze_id")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the latest row of each key by ``order`` descending, NULLs lowest."""
    w = Window.partitionBy(*keys).orderBy(*latest_first(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the earliest row of each key by ``order`` ascending, NULLs lowest."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def is_delete(op: Column) -> Column:
    """True exactly when the operation is ``d``; any other value, NULL included, is false."""
    return op.eqNullSafe(F.lit("d"))


def mark_deletes(events: DataFrame) -> DataFrame:
    """Add ``is_deleted`` (the op is ``d``) and ``last_cdc_op`` (the op, unchanged)."""
    return events.withColumn("is_deleted", is_delete(F.col("cdc_op"))).withColumn(
        "last_cdc_op", F.col("cdc_op")
    )


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Fit a frame to a layout: its columns in order and types, extra columns dropped.

    A column missing from the input is added from ``defaults`` when given there,
    else as NULL; ``is_deleted`` defaults to false.
    """
    defaults = {"is_deleted": False, **(defaults or {})}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def to_state(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Event rows in the current-state layout (row, flag, last op, time, position)."""
    return conform(mark_deletes(events), spec.state_schema)


def current_state(
    log: DataFrame, spec: TableSpec, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Latest row of every key over the whole log, deletes kept as flagged rows."""
    return to_state(latest_per_key(log, [spec.key], order), spec)


def state_as_of(
    log: DataFrame, spec: TableSpec, ts_ms: int, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """State of every key as it stood at ``ts_ms`` (changes stamped at or before it)."""
    return current_state(log.where(F.col("cdc_ts_ms") <= F.lit(ts_ms)), spec, order)


def live_rows(state: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted; a NULL flag counts as deleted."""
    return state.where(F.col("is_deleted") == F.lit(False))


def latest_in_batch(
    log: DataFrame, spec: TableSpec, batch: str = "ingested_at", order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Latest event of each key within each micro-batch (rows sharing ``batch``)."""
    return latest_per_key(log, [batch, spec.key], order)


def dump_as_state(dump: DataFrame, spec: TableSpec) -> DataFrame:
    """A state table dump in the state layout, its position unknown (NULL)."""
    return conform(dump, spec.state_schema)


def merge_all(
    state: DataFrame,
    log: DataFrame,
    spec: TableSpec,
    guard: bool,
    batch: str = "ingested_at",
    order: Sequence[str] = LOG_ORDER,
    stamp: str | None = None,
) -> DataFrame:
    """Final state after applying every micro-batch of ``log`` to ``state``.

    The state is older than every event.  With ``guard=False`` the batches apply
    in ``batch`` order and a batch's latest row always replaces the key's state,
    so the key ends with its latest row of its last batch.  With ``guard=True`` a
    row replaces state only if it is not older, so the key ends with its latest
    event whatever the batching.  Both folds are a rank-1 selection per key over
    ``(origin, [batch,] order)``, so no batch is applied one at a time.

    With ``stamp``, that column is kept from ``state`` for keys no batch touches
    and set to the winning row's ``batch`` value (its load time) otherwise.
    """
    rank_cols = ["_origin"] + ([] if guard else [batch]) + list(order)
    extra = [c for c in rank_cols[1:] if c not in spec.state_schema.names]
    layout = spec.state_schema
    if stamp:
        layout = T.StructType(layout.fields + [T.StructField(stamp, T.TimestampType())])
    old = conform(state, layout).select(
        *spec.state_schema.names,
        *[F.lit(None).cast(log.schema[c].dataType).alias(c) for c in extra],
        *([F.col(stamp).alias("_stamp")] if stamp else []),
        F.lit(0).alias("_origin"),
    )
    new = mark_deletes(log).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.state_schema.fields],
        *extra,
        *([F.col(batch).cast("timestamp").alias("_stamp")] if stamp else []),
        F.lit(1).alias("_origin"),
    )
    latest = latest_per_key(old.unionByName(new), [spec.key], rank_cols)
    out = conform(latest, spec.state_schema)
    if stamp:
        out = latest.select(*out.columns, F.col("_stamp").alias(stamp))
    return out


def tracked_state_schema(spec: TableSpec, order: Sequence[str] = LOG_ORDER) -> T.StructType:
    """The state layout plus the order columns it lacks (the event id), which a guarded
    merge needs to break exact ties the same way whatever the batching."""
    extra = [
        T.StructField(c, T.LongType()) for c in order if c not in spec.state_schema.names
    ]
    return T.StructType(spec.state_schema.fields + extra)


def merge_batch(
    state: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    guard: bool,
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Merge one deduplicated batch (state layout, one row per key) into state.

    Keys only in state stay as they are; keys only in the batch are inserted.
    For keys in both, the batch row wins unless ``guard`` is on and it is older
    than the state row by ``order`` (NULL lowest); on a full tie the batch row
    wins.  The result keeps the order columns, so that merging batches in any
    grouping and order ends in the same state, and merging one twice changes
    nothing.
    """
    layout = tracked_state_schema(spec, order)
    old = conform(state, layout).withColumn("_origin", F.lit(0))
    new = conform(batch, layout).withColumn("_origin", F.lit(1))
    rank = (list(order) + ["_origin"]) if guard else ["_origin"]
    return conform(latest_per_key(old.unionByName(new), [spec.key], rank), layout)


def compare_states(
    state: DataFrame, batch: DataFrame, spec: TableSpec, compare: Sequence[str] | None = None
) -> DataFrame:
    """Full outer join of two state tables on the key with the merge action of each key.

    ``action`` is ``insert`` (only in ``batch``), ``untouched`` (only in
    ``state``), ``update`` (in both, some compared column differs, NULL equal to
    NULL) or ``unchanged``.  Compared columns default to the row columns,
    ``is_deleted`` and ``last_cdc_op``.
    """
    compare = list(compare or (spec.value_columns + ["is_deleted", "last_cdc_op"]))
    s, b = state.alias("s"), batch.alias("b")
    j = s.join(b, F.col(f"s.{spec.key}") == F.col(f"b.{spec.key}"), "full_outer")
    action = (
        F.when(F.col(f"s.{spec.key}").isNull(), F.lit("insert"))
        .when(F.col(f"b.{spec.key}").isNull(), F.lit("untouched"))
        .when(rows_differ("s", "b", compare), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return j.withColumn("action", action).withColumn(
        "_key", F.coalesce(F.col(f"s.{spec.key}"), F.col(f"b.{spec.key}"))
    )


def merge_effects(state: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """One row counting the keys a merge inserts, updates, leaves unchanged and leaves untouched."""
    actions = compare_states(state, batch, spec)
    return actions.agg(
        *[
            F.count_if(F.col("action") == F.lit(a)).alias(name)
            for a, name in (
                ("insert", "inserted"),
                ("update", "updated"),
                ("unchanged", "unchanged"),
                ("untouched", "untouched"),
            )
        ]
    )


def stamp_sync_time(
    state: DataFrame, batch: DataFrame, spec: TableSpec, now, column: str = "last_synced_at"
) -> DataFrame:
    """Per key: the merge action and the sync time, set to ``now`` where a row is inserted
    or changed and kept from ``state`` otherwise."""
    actions = compare_states(state, batch, spec)
    stamped = F.when(F.col("action").isin("insert", "update"), F.lit(now).cast("timestamp"))
    return actions.select(
        F.col("_key").cast(spec.type_of(spec.key)).alias(spec.key),
        F.col("action"),
        stamped.otherwise(F.col(f"s.{column}")).alias(column),
    )
