"""Per-key change history: distinct changes, versions, moves, revivals and late loads.

Sequential questions ("what was the previous change of this key?") use the
bucketed scans of :mod:`tidemark.operators.sequence`, so a key that owns a
large share of the log is split across tasks instead of landing on one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import (
    time_bucket,
    with_neighbours,
    with_previous,
    with_running_max,
)
from tidemark.operators.state import earliest_per_key, is_delete
from tidemark.operators.summary import utc_day
from tidemark.spec import TableSpec

# A change is identified by its key, operation, capture time and log position.
CHANGE_IDENTITY = ("cdc_op", "cdc_ts_ms", "cdc_lsn")

# Default bucket width of per-key scans over capture time: one hour.
HOUR_MS = 3_600_000


def distinct_changes(
    log: DataFrame, spec: TableSpec, tiebreak: Sequence[str] = ("bronze_id",)
) -> DataFrame:
    """One row per distinct change (key, op, time, position; NULL equal to NULL).

    Repeated loads of one change collapse to the copy that sorts first by ``tiebreak``.
    """
    return earliest_per_key(log, [spec.key, *CHANGE_IDENTITY], tiebreak)


def _order(tiebreak: Sequence[str]) -> list[str]:
    return ["cdc_ts_ms", "cdc_lsn", *tiebreak]


def history_intervals(
    changes: DataFrame,
    spec: TableSpec,
    tiebreak: Sequence[str] = ("bronze_id",),
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Every version of every key with its validity interval.

    ``version`` counts from 1 in change order; ``valid_to_ms`` is the next
    version's capture time (NULL for the last).
    """
    order = _order(tiebreak)
    bucket = time_bucket("cdc_ts_ms", bucket_ms)
    linked = with_neighbours(
        changes, [spec.key], order, bucket, following=["cdc_ts_ms"], position="version"
    )
    return linked.select(
        spec.key,
        "version",
        F.col("cdc_ts_ms").alias("valid_from_ms"),
        F.col("next_cdc_ts_ms").alias("valid_to_ms"),
        "cdc_op",
        is_delete(F.col("cdc_op")).alias("is_deleted"),
        *spec.value_columns,
    )


def group_moves(
    changes: DataFrame,
    spec: TableSpec,
    tiebreak: Sequence[str] = ("bronze_id",),
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Every change of a key's group between consecutive non-delete changes.

    Deletes are skipped over, so a re-insert into another group is a move.
    NULL differs from any value; two NULLs are equal.
    """
    g = spec.group_by
    kept = changes.where(~is_delete(F.col("cdc_op")))
    linked = with_previous(
        kept, [spec.key], _order(tiebreak), [g], time_bucket("cdc_ts_ms", bucket_ms)
    )
    moved = linked.where(F.col("prev_exists") & ~F.col(f"prev_{g}").eqNullSafe(F.col(g)))
    return moved.select(
        spec.key,
        "cdc_ts_ms",
        "cdc_lsn",
        F.col(f"prev_{g}").alias("from_dept"),
        F.col(g).alias("to_dept"),
    )


def daily_group_flows(changes: DataFrame, moves: DataFrame, spec: TableSpec) -> DataFrame:
    """Per UTC day and group: inserts, deletes, moves in and moves out."""
    g = spec.group_by
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def part(df, group_col, ins, dels, min_, mout):
        return df.select(
            utc_day().alias("day"),
            F.col(group_col).alias(g),
            ins.alias("inserts"),
            dels.alias("deletes"),
            min_.alias("moves_in"),
            mout.alias("moves_out"),
        )

    ops = changes.where(F.col("cdc_op").isin("c", "d"))
    op_part = part(
        ops,
        g,
        F.when(F.col("cdc_op") == "c", one).otherwise(zero),
        F.when(F.col("cdc_op") == "d", one).otherwise(zero),
        zero,
        zero,
    )
    ins = part(moves, "to_dept", zero, zero, one, zero)
    outs = part(moves, "from_dept", zero, zero, zero, one)
    flows = op_part.unionByName(ins).unionByName(outs)
    return flows.groupBy("day", g).agg(
        *[F.sum(c).alias(c) for c in ("inserts", "deletes", "moves_in", "moves_out")]
    )


def revived_keys(
    changes: DataFrame,
    spec: TableSpec,
    tiebreak: Sequence[str] = ("bronze_id",),
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Keys deleted and later inserted again: deletes, revivals and the last operation."""
    order = _order(tiebreak)
    bucket = time_bucket("cdc_ts_ms", bucket_ms)
    linked = with_neighbours(
        changes, [spec.key], order, bucket, previous=["cdc_op"], following=["cdc_ts_ms"]
    )
    per_key = linked.groupBy(spec.key).agg(
        F.count_if(is_delete(F.col("cdc_op"))).alias("deletes"),
        F.count_if((F.col("cdc_op") == "c") & is_delete(F.col("prev_cdc_op"))).alias("revivals"),
        F.max(F.when(~F.col("next_exists"), F.col("cdc_op"))).alias("last_op"),
    )
    return per_key.where(F.col("revivals") > 0)


def late_loads(
    log: DataFrame, spec: TableSpec, load_order: str = "bronze_id", bucket: int = 1_000_000
) -> DataFrame:
    """Rows loaded after a newer change of the same key, with the newest change loaded before.

    Changes are ordered by ``(cdc_ts_ms, cdc_lsn)`` with NULL lowest; a row is
    late when some earlier-loaded row of its key is strictly newer.
    """
    ts = F.struct(F.col("cdc_ts_ms").alias("ts"), F.col("cdc_lsn").alias("lsn"))
    scanned = with_running_max(
        log,
        [spec.key],
        [load_order],
        ts,
        F.floor(F.col(load_order) / F.lit(bucket)).cast("bigint"),
        name="_newer",
    )
    late = scanned.where(F.col("_newer").isNotNull() & (ts < F.col("_newer")))
    return late.select(
        load_order,
        spec.key,
        "cdc_op",
        "cdc_ts_ms",
        "cdc_lsn",
        F.col("_newer.ts").alias("newer_ts_ms"),
        F.col("_newer.lsn").alias("newer_lsn"),
    )


def daily_change_counts(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Per UTC day and operation: rows, distinct changes and distinct keys.

    Distinct changes count ``(key, time, position)`` with NULL equal to NULL,
    which ``count(DISTINCT ...)`` would not, so rows are first grouped per change.
    """
    per_change = log.groupBy(
        utc_day().alias("day"), "cdc_op", spec.key, "cdc_ts_ms", "cdc_lsn"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_change.groupBy("day", "cdc_op").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct(spec.key).alias("employees"),
    )


def most_changed(events: DataFrame, spec: TableSpec, top: int = 20) -> DataFrame:
    """The ``top`` keys with the most distinct changes, ranked (ties: smaller key first)."""
    per_key = (
        events.select(spec.key, *CHANGE_IDENTITY)
        .dropDuplicates([spec.key, *CHANGE_IDENTITY])
        .groupBy(spec.key)
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    ranking = [F.col("changes").desc(), F.col(spec.key).asc()]
    leaders = per_key.orderBy(*ranking).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*ranking)).alias("rank"), spec.key, "changes"
    )
