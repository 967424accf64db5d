"""Grouped summaries of state and of the event log.

All of them are hash aggregates with a partial (map-side) phase, so a hot
group costs one partial row per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.rows import mean_2dp
from tidemark.operators.sequence import time_bucket, with_next
from tidemark.operators.state import LOG_ORDER, is_delete, latest_per_key
from tidemark.spec import TableSpec


def summarize(live: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Headcount and mean, minimum and maximum of the measure per group of live rows.

    Groups are the stored values exactly (case and spaces matter; NULL is a
    group).  The mean ignores NULL measures and is NULL when a group has none;
    groups without rows have no output row.
    """
    group, measure = spec.group_by, spec.measure
    return live.groupBy(*by, group).agg(
        F.count(F.lit(1)).alias("headcount"),
        mean_2dp(measure).alias(f"avg_{measure}"),
        F.min(measure).alias(f"min_{measure}"),
        F.max(measure).alias(f"max_{measure}"),
    )


def utc_day(ts_ms_column: str = "cdc_ts_ms"):
    """UTC calendar date of an epoch-millisecond column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts_ms_column) / F.lit(86_400_000)).cast("int"))


def daily_summary(
    log: DataFrame,
    spec: TableSpec,
    first_day,
    last_day,
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """The summary as it stood at the end of every day from ``first_day`` to ``last_day``.

    Each key's latest change of each day is a version that holds from that day
    until the day of the key's next version.  Every live version is spread over
    the days it holds and aggregated per ``(day, group)``; the partial aggregate
    folds the spread rows inside each map task, so only one row per task and
    ``(day, group)`` reaches the shuffle.  A key's versions number at most its
    active days, so even a very hot key keeps a small window.
    """
    key = spec.key
    d = log.withColumn("day", utc_day())
    versions = latest_per_key(d, [key, "day"], order)
    w = Window.partitionBy(key).orderBy("day")
    end = F.date_add(F.lit(last_day).cast(T.DateType()), 1)
    versions = versions.withColumn("until", F.coalesce(F.lead("day").over(w), end))
    live = versions.where(~is_delete(F.col("cdc_op")))
    start = F.greatest(F.col("day"), F.lit(first_day).cast(T.DateType()))
    spread = live.withColumn(
        "day", F.explode(F.sequence(start, F.date_sub(F.col("until"), 1)))
    ).where(F.col("day") <= F.lit(last_day).cast(T.DateType()))
    return summarize(spread, spec, by=["day"])


def monthly_turnover(log: DataFrame, spec: TableSpec, months: Sequence[dt.date], bucket_ms: int = 3_600_000) -> DataFrame:
    """Per month (given by its first day, UTC) and group: average headcount and payroll, and leavers.

    Every version of a key adds the milliseconds that it was live in each month, so averages
    cover all moments and not a sample of days.  A NULL measure adds nothing to the payroll.
    A key that left a group twice in a month counts once.  Groups that were empty all month
    and lost nobody have no row.
    """
    key, group, measure, at = spec.key, spec.group_by, spec.measure, F.col("cdc_ts_ms")
    spans = [(m, _utc_ms(m), _utc_ms((m + dt.timedelta(days=31)).replace(day=1))) for m in months]
    month = F.explode(
        F.array(*(F.struct(F.lit(m).alias("first"), F.lit(a).alias("start"), F.lit(b).alias("end")) for m, a, b in spans))
    )
    rows = log.select(key, group, measure, "cdc_op", *LOG_ORDER)
    versions = with_next(rows, [key], LOG_ORDER, ["cdc_ts_ms"], time_bucket("cdc_ts_ms", bucket_ms))
    live = versions.where(~is_delete(F.col("cdc_op"))).withColumn("m", month)
    until = F.least(F.coalesce("next_cdc_ts_ms", "m.end"), "m.end")
    held = live.withColumn("ms", until - F.greatest(at, F.col("m.start"))).where("ms > 0")
    pay = F.coalesce(F.col(measure), F.lit(0)) * F.col("ms").cast("decimal(13,0)")
    staff = held.groupBy(F.col("m.first").alias("month"), group).agg(F.sum("ms").alias("ms"), F.sum(pay).alias("pay"))
    left = rows.where(is_delete(F.col("cdc_op"))).withColumn("m", month)
    left = left.where((at >= F.col("m.start")) & (at < F.col("m.end"))).select(F.col("m.first").alias("month"), group, key)
    left = left.distinct().groupBy("month", group).agg(F.count("*").alias("leavers"))
    both = staff.unionByName(left, allowMissingColumns=True).groupBy("month", group)
    sums = both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ms", "pay", "leavers")))
    next_month = F.add_months("month", 1)
    length = F.datediff(next_month, "month") * F.lit(86_400_000.0)
    staff_avg = F.col("ms") / length
    return sums.select(
        "month",
        group,
        staff_avg.alias("avg_headcount"),
        (F.col("pay").cast("double") / length).alias("avg_payroll"),
        "leavers",
        F.when(F.col("ms") > 0, F.col("leavers") / staff_avg).alias("turnover"),
    )


def payroll_bridge(log: DataFrame, spec: TableSpec, months: Sequence[dt.date]) -> DataFrame:
    """How the measure's total in each group got from the start to the end of each month.

    Every key counts under one cause: it ``joined`` or ``departed`` (live at one end only), moved
    between groups (``moved_out`` of the old, ``moved_in`` to the new) or stayed, where the
    difference is ``pay_changes``.  So ``opening + joined - departed + moved_in - moved_out +
    pay_changes = closing``.  A NULL measure counts as 0 and a NULL group is a group.

    All moments are taken from one pass over the log: each key keeps its latest row before every
    moment in one aggregation, which combines rows before the shuffle and so bears busy keys.
    """
    key, group, measure = spec.key, spec.group_by, spec.measure
    ends = [(m, (m + dt.timedelta(days=31)).replace(day=1)) for m in months]
    moments = sorted({day for span in ends for day in span})
    order = F.struct(*LOG_ORDER)
    held = F.struct(F.col(group).alias("group"), F.coalesce(measure, F.lit(0)).alias("pay"), is_delete(F.col("cdc_op")).alias("gone"))
    latest = log.groupBy(key).agg(
        *[F.max_by(held, F.when(F.col("cdc_ts_ms") < _utc_ms(day), order)).alias(f"at_{day:%Y%m%d}") for day in moments]
    )
    spans = [
        F.struct(F.lit(a).alias("month"), F.col(f"at_{a:%Y%m%d}").alias("was"), F.col(f"at_{b:%Y%m%d}").alias("now"))
        for a, b in ends
    ]
    staff = latest.select(F.inline(F.array(*spans)))
    before, after = (F.coalesce(~F.col(f"{side}.gone"), F.lit(False)) for side in ("was", "now"))
    stayed = F.col("was.group").eqNullSafe(F.col("now.group"))
    opening, closing = F.col("was.pay"), F.col("now.pay")
    causes = {
        "opening": (opening, None),
        "joined": (None, F.when(~before, closing)),
        "departed": (F.when(~after, opening), None),
        "moved_in": (None, F.when(before & ~stayed, closing)),
        "moved_out": (F.when(after & ~stayed, opening), None),
        "pay_changes": (F.when(after & stayed, closing - opening), None),
        "closing": (None, closing),
    }

    def entry(side: int, where: str) -> F.Column:
        amounts = [
            F.coalesce(sides[side] if sides[side] is not None else F.lit(0), F.lit(0)).cast("decimal(20,2)").alias(name)
            for name, sides in causes.items()
        ]
        return F.struct(F.col(f"{where}.group").alias(group), *amounts)

    entries = F.array_compact(F.array(F.when(before, entry(0, "was")), F.when(after, entry(1, "now"))))
    booked = staff.select("month", F.inline(entries))
    return booked.groupBy("month", group).agg(*[F.sum(c).cast("decimal(20,2)").alias(c) for c in causes])


def _utc_ms(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000


def batch_metrics(
    log: DataFrame, spec: TableSpec, batch: str = "ingested_at", order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Per micro-batch: rows in, distinct keys, keys whose latest row deletes, rows per op."""
    per_op = log.groupBy(batch).agg(
        F.count(F.lit(1)).alias("input_rows"),
        *[F.count_if(F.col("cdc_op") == F.lit(op)).alias(f"{op}_rows") for op in "rcud"],
    )
    latest = latest_per_key(log.select(batch, spec.key, "cdc_op", *order), [batch, spec.key], order)
    per_key = latest.groupBy(batch).agg(
        F.count(F.lit(1)).alias("latest_rows"),
        F.count_if(is_delete(F.col("cdc_op"))).alias("deleted_rows"),
    )
    j = per_op.join(per_key, per_op[batch].eqNullSafe(per_key[batch]), "left").select(
        per_op[batch].alias(batch),
        "input_rows",
        "latest_rows",
        "deleted_rows",
        "r_rows",
        "c_rows",
        "u_rows",
        "d_rows",
    )
    return j


def department_name_collisions(live: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored group names that differ only in case or surrounding white space."""
    g = spec.group_by
    named = live.where(F.col(g).isNotNull()).groupBy(g).agg(F.count(F.lit(1)).alias("headcount"))
    # (?U) makes \s match every Unicode white-space character, not only ASCII ones.
    folded = named.withColumn(
        "folded", F.lower(F.regexp_replace(F.col(g), r"(?U)^\s+|\s+$", ""))
    )
    w = Window.partitionBy("folded")
    return (
        folded.withColumn("_names", F.count(F.lit(1)).over(w))
        .where(F.col("_names") >= 2)
        .select("folded", g, "headcount")
    )


def approx_quantiles(
    live: DataFrame, spec: TableSpec, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the measure per group (rank error about ``1/accuracy``)."""
    g, m = spec.group_by, spec.measure
    mtype = live.schema[m].dataType
    q = F.percentile_approx(m, list(quantiles), accuracy)
    agg = live.where(F.col(m).isNotNull()).groupBy(g).agg(q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select(g, *[F.col("_q")[i].cast(mtype).alias(n) for i, n in enumerate(names)])


def approx_daily_distinct(log: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ``column`` values per UTC day of the capture time."""
    return log.groupBy(utc_day().alias("day")).agg(
        F.approx_count_distinct(column, rsd).cast("bigint").alias("employees")
    )
