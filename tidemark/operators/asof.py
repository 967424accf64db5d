"""As-of join: each row with the latest earlier event of its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import time_bucket, with_running_max

# Rows of the busiest key that one bucket of its sequence should hold.
BUCKET_ROWS = 50_000


def bucket_width(rows: DataFrame, key: str, time: str, target: int = BUCKET_ROWS) -> int:
    """Width of time buckets in which the busiest key has about ``target`` rows."""
    per_key = rows.groupBy(key).agg(F.count("*").alias("n"))
    busiest = per_key.agg(F.max("n")).first()[0] or 0
    low, high = rows.agg(F.min(time), F.max(time)).first()
    if low is None:
        return 1
    return max(1, (high - low + 1) * target // max(busiest, target))


def as_of(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    order: Sequence[str],
    take: Sequence[str],
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """``rows`` with the ``take`` columns of the latest event of their ``key`` at or before ``time``.

    The latest is the greatest by ``order``, NULLs lowest, whose first column is the event's time
    in the unit of ``time``. It counts whenever it was loaded. Without such an event the columns
    are NULL; rows with a NULL key or time have none.

    Both inputs are put in one sequence per key, in which a running maximum carries the latest
    event along. Busy keys are cut into time buckets that are scanned apart, so no task reads
    the whole of a key and no row meets all events of its key.
    """
    event = F.struct(*[F.col(c) for c in order], F.struct(*take).alias("_taken"))
    whole = F.struct(*[F.col(c) for c in rows.columns])
    found = rows.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(1).alias("_late"), whole.alias("_row"))
    seen = events.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
    seen = seen.select(F.col(key).alias("_k"), F.col(order[0]).alias("_t"), F.lit(0).alias("_late"), event.alias("_event"))
    both = found.unionByName(seen, allowMissingColumns=True)
    bucket = time_bucket("_t", bucket_width(both, "_k", "_t", bucket_rows))
    scanned = with_running_max(both, ["_k"], ["_t", "_late"], F.col("_event"), bucket, "_latest")
    known = F.when(F.col("_k").isNotNull() & F.col("_t").isNotNull(), F.col("_latest._taken"))
    out = scanned.where("_late = 1").select("_row.*", known.alias("_known"))
    return out.select(*rows.columns, *[F.col("_known")[c].alias(c) for c in take])


def covered_by(
    events: DataFrame,
    notes: DataFrame,
    key: str,
    order: Sequence[str],
    note_id: str,
    count: str,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """``events`` with the notes made since the event before: their ``count`` and the latest ``note_id``.

    A note covers only the next event of its ``key``, one at the same position included, and no
    event if there is none. ``order`` names the position in both inputs: non-negative integers,
    time first, NULLs lowest; no two events of a key share one. Equally late notes are told apart by the greater ``note_id``.

    The sequence of each key is scanned backwards, in which a running maximum carries the next
    event along; busy keys are cut into time buckets as in :func:`as_of`.
    """
    back = [-F.coalesce(F.col(c), F.lit(-1)) for c in order]
    places = [f"_p{i}" for i in range(len(order))]
    at = [c.alias(p) for c, p in zip(back, places)]
    event = F.struct(*[F.col(c) for c in events.columns]).alias("_event")
    note = F.struct(*[-c for c in back], F.col(note_id).alias("id")).alias("_note")
    both = notes.select(F.col(key).alias("_k"), *at, F.lit(1).alias("_late"), note).unionByName(
        events.select(F.col(key).alias("_k"), *at, F.lit(0).alias("_late"), event), allowMissingColumns=True
    )
    bucket = time_bucket(places[0], bucket_width(both, "_k", places[0], bucket_rows))
    following = F.when(F.col("_late") == 0, F.struct(*places, "_event"))
    scanned = with_running_max(both, ["_k"], [*places, "_late"], following, bucket, "_next")
    # Every event stands for itself too, so that those without notes remain.
    owner = F.when(F.col("_late") == 0, F.col("_event")).otherwise(F.col("_next._event"))
    owned = scanned.where(F.col("_k").isNotNull()).select(owner.alias("_owner"), "_note").where("_owner IS NOT NULL")
    found = owned.groupBy("_owner").agg(F.count("_note").alias(count), F.max("_note").alias("_last"))
    return found.select("_owner.*", count, F.col("_last.id").alias(note_id))
