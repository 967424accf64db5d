"""Ordered scans within a key that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  In change logs one key (a service account, a busy partition) can
hold a large share of all rows, so the scans here cut each key's sequence into
buckets along its leading order column, scan every bucket on its own, and then
stitch the buckets together from one summary row per bucket:

1. rows are ranked within ``(key, bucket)``; a bucket is as large as the rows
   of one key within one bucket width, whatever the key;
2. each bucket contributes one summary row (its last row, count or maximum);
3. a window over the summaries of one key (one row per non-empty bucket)
   carries values across bucket borders;
4. the summaries are joined back on ``(key, bucket)``.

The bucket expression must never decrease along the order, which holds for
any ``floor(leading_order_column / width)``.  NULL sorts lowest throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

_B = "_seq_bucket"


def _join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of per-bucket summaries onto rows by key and bucket, NULL equal to NULL."""
    on = [*keys, _B]
    s = summary.select(
        *[F.col(c).alias(f"_seq_j_{c}") for c in on],
        *[c for c in summary.columns if c not in on],
    )
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_seq_j_{c}"))
        cond = term if cond is None else cond & term
    return rows.join(s, cond, "left").drop(*[f"_seq_j_{c}" for c in on])


def time_bucket(column: str, width: int) -> Column:
    """Bucket of a numeric order column: ``floor(column / width)``."""
    return F.floor(F.col(column) / F.lit(width)).cast("bigint")


def _order(order: Sequence[str], descending: bool) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_last() for c in order]
    return [F.col(c).asc_nulls_first() for c in order]


def _bucket_order(descending: bool) -> Column:
    return F.col(_B).desc_nulls_last() if descending else F.col(_B).asc_nulls_first()


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    position: str | None = None,
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
) -> DataFrame:
    """Previous-row values, next-row values and positions within each key, in one scan.

    Adds ``prev_prefix + c`` for each column of ``previous`` and
    ``next_prefix + c`` for each column of ``following``, taken from the
    neighbouring rows of the same key, plus ``prev_prefix + "exists"`` and
    ``next_prefix + "exists"``; with ``position`` also the 1-based position of
    each row within its key.  One window ranks the rows of each bucket; one
    summary row per bucket (its size, first and last row) carries values
    across bucket borders.
    """
    keys, order, previous, following = list(keys), list(order), list(previous), list(following)
    within = Window.partitionBy(*keys, _B).orderBy(*_order(order, False))
    whole_bucket = Window.partitionBy(*keys, _B)
    d = df.withColumn(_B, bucket).select(
        "*",
        F.row_number().over(within).alias("_seq_pos"),
        F.count(F.lit(1)).over(whole_bucket).alias("_seq_n"),
        *[F.lag(F.col(c)).over(within).alias(prev_prefix + c) for c in previous],
        *[F.lead(F.col(c)).over(within).alias(next_prefix + c) for c in following],
    )
    first, last = F.col("_seq_pos") == 1, F.col("_seq_pos") == F.col("_seq_n")
    head = F.struct(*[F.col(c) for c in following]) if following else F.lit(None)
    tail = F.struct(*[F.col(c) for c in previous]) if previous else F.lit(None)
    edges = (
        d.where(first | last)
        .groupBy(*keys, _B)
        .agg(
            F.max("_seq_n").alias("_seq_size"),
            F.first(F.when(first, head), ignorenulls=True).alias("_seq_head"),
            F.first(F.when(last, tail), ignorenulls=True).alias("_seq_tail"),
        )
    )
    across = Window.partitionBy(*keys).orderBy(_bucket_order(False))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = edges.select(
        *keys,
        _B,
        F.coalesce(F.sum("_seq_size").over(earlier), F.lit(0)).alias("_seq_before"),
        F.lag("_seq_tail").over(across).alias("_seq_prev_tail"),
        F.lead("_seq_head").over(across).alias("_seq_next_head"),
        F.lag(F.lit(True)).over(across).alias("_seq_had_prev"),
        F.lead(F.lit(True)).over(across).alias("_seq_had_next"),
    )
    joined = _join_back(d, summary, keys)
    out = [
        *df.columns,
        *[
            F.when(first, F.col("_seq_prev_tail")[c])
            .otherwise(F.col(prev_prefix + c))
            .alias(prev_prefix + c)
            for c in previous
        ],
        *[
            F.when(last, F.col("_seq_next_head")[c])
            .otherwise(F.col(next_prefix + c))
            .alias(next_prefix + c)
            for c in following
        ],
    ]
    if previous:
        had = F.when(first, F.coalesce(F.col("_seq_had_prev"), F.lit(False))).otherwise(F.lit(True))
        out.append(had.alias(prev_prefix + "exists"))
    if following:
        had = F.when(last, F.coalesce(F.col("_seq_had_next"), F.lit(False))).otherwise(F.lit(True))
        out.append(had.alias(next_prefix + "exists"))
    if position:
        out.append((F.col("_seq_before") + F.col("_seq_pos")).cast("int").alias(position))
    return joined.select(*out)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each carried column from the previous row of the same key,
    and ``prefix + "exists"`` (false for the first row of a key)."""
    return with_neighbours(df, keys, order, bucket, previous=carry, prev_prefix=prefix)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` from the next row of the same key, and ``prefix + "exists"``."""
    return with_neighbours(df, keys, order, bucket, following=carry, next_prefix=prefix)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Add the 1-based position of each row within its key, in order."""
    return with_neighbours(df, keys, order, bucket, position=name)


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    name: str = "running_max",
) -> DataFrame:
    """Add the greatest ``value`` among the earlier rows of the same key (NULL when none)."""
    keys, order = list(keys), list(order)
    within = Window.partitionBy(*keys, _B).orderBy(*_order(order, False))
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    d = df.withColumn(_B, bucket).withColumn("_seq_v", value)
    d = d.withColumn("_seq_in", F.max("_seq_v").over(earlier))
    peaks = d.groupBy(*keys, _B).agg(F.max("_seq_v").alias("_seq_peak"))
    across = (
        Window.partitionBy(*keys)
        .orderBy(_bucket_order(False))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = peaks.select(*keys, _B, F.max("_seq_peak").over(across).alias("_seq_before"))
    joined = _join_back(d, before, keys)
    return joined.select(*df.columns, F.greatest("_seq_in", "_seq_before").alias(name))


def dense_ranks(values: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` with its 1-based rank in ascending order, NULL first.

    The distinct values are range-sorted across tasks; each task numbers its own
    values and adds the count of all earlier tasks, taken from one row per task,
    so no task ever holds all values.  The numbered values are checkpointed to
    the shared folder, so both uses see the same task split.
    """
    ensure_checkpoint_dir(values.sparkSession)
    ordered = values.select(column).distinct().orderBy(F.col(column).asc_nulls_first())
    tagged = ordered.select(
        column,
        F.spark_partition_id().alias("_seq_part"),
        F.monotonically_increasing_id().alias("_seq_id"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_seq_part").agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_id").alias("_seq_first")
    )
    earlier = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task: small enough for a single ordered window and a broadcast.
    before = F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_before")
    offsets = sizes.select("_seq_part", "_seq_first", before)
    ranked = tagged.join(F.broadcast(offsets), "_seq_part")
    rank = F.col("_seq_before") + (F.col("_seq_id") - F.col("_seq_first")) + F.lit(1)
    return ranked.select(column, rank.cast("bigint").alias("rank"))
