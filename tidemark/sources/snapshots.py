"""Change events derived from full copies of a source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import rows_differ
from tidemark.operators.sequence import dense_ranks
from tidemark.operators.state import conform, live_rows
from tidemark.spec import TableSpec


def snapshot_changes(rows: DataFrame, spec: TableSpec, ts_ms: int, lsn: int = 0) -> DataFrame:
    """Every row of a full copy as a snapshot-read (``r``) event; repeated rows count once."""
    events = rows.dropDuplicates().select(
        F.lit("r").alias("cdc_op"),
        F.lit(ts_ms).cast("bigint").alias("cdc_ts_ms"),
        F.lit(lsn).cast("bigint").alias("cdc_lsn"),
        *spec.columns,
    )
    return conform(events, spec.event_schema)


def diff_changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Insert, update and delete events that turn one full copy into the next.

    ``c`` for keys only in ``new``, ``d`` (with the old row) for keys only in
    ``old``, ``u`` for keys whose row columns differ (NULL equal to NULL, text
    exact).  Versions between the two copies are not visible.
    """
    k = spec.key
    o, n = old.dropDuplicates().alias("o"), new.dropDuplicates().alias("n")
    j = o.join(n, F.col(f"o.{k}") == F.col(f"n.{k}"), "full_outer")
    op = (
        F.when(F.col(f"o.{k}").isNull(), F.lit("c"))
        .when(F.col(f"n.{k}").isNull(), F.lit("d"))
        .when(rows_differ("o", "n", spec.value_columns), F.lit("u"))
    )
    side = F.col(f"n.{k}").isNull()
    cols = [
        F.when(side, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in spec.columns
    ]
    return j.select(op.alias("cdc_op"), *cols).where(F.col("cdc_op").isNotNull())


def corrective_events(state: DataFrame, copy: DataFrame, spec: TableSpec, ts_ms: int) -> DataFrame:
    """Events that make the live rows of ``state`` equal a full ``copy`` of the source.

    They bear the copy's time ``ts_ms``, which is later than every change in the state.
    """
    events = diff_changes(live_rows(state).select(*spec.columns), copy.select(*spec.columns), spec)
    events = events.withColumn("cdc_ts_ms", F.lit(ts_ms).cast("bigint"))
    return conform(events, spec.event_schema)


def consecutive_diffs(copies: DataFrame, spec: TableSpec, date: str = "export_date") -> DataFrame:
    """:func:`diff_changes` between every copy and the one before it, keyed by the later date.

    Each row is paired with the previous copy's row of its key through a join on
    ``(key, date)``, so all consecutive copies are compared in one pass.
    """
    k = spec.key
    rows = copies.dropDuplicates()
    ranks = dense_ranks(rows.where(F.col(date).isNotNull()), date)
    prev = (
        ranks.alias("a")
        .join(ranks.alias("b"), F.col("b.rank") == F.col("a.rank") - 1)
        .select(F.col(f"a.{date}").alias(date), F.col(f"b.{date}").alias("_prev"))
    )
    later = rows.join(prev, date, "inner")
    earlier = rows.join(
        prev.select(F.col(date).alias("_next"), F.col("_prev").alias(date)), date, "inner"
    )
    o = earlier.alias("o")
    n = later.alias("n")
    cond = (F.col(f"o.{k}") == F.col(f"n.{k}")) & (F.col("o._next") == F.col(f"n.{date}"))
    j = o.join(n, cond, "full_outer")
    op = (
        F.when(F.col(f"o.{k}").isNull(), F.lit("c"))
        .when(F.col(f"n.{k}").isNull(), F.lit("d"))
        .when(rows_differ("o", "n", spec.value_columns), F.lit("u"))
    )
    side = F.col(f"n.{k}").isNull()
    cols = [
        F.when(side, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in spec.columns
    ]
    out_date = F.coalesce(F.col(f"n.{date}"), F.col("o._next")).alias(date)
    return j.select(out_date, op.alias("cdc_op"), *cols).where(F.col("cdc_op").isNotNull())
