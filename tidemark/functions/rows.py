"""Row-level helpers: null-safe comparison, ordering, identifiers and rounding."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_first(order: Sequence[str]) -> list[Column]:
    """Sort columns putting the latest row first, with NULLs counting as lowest."""
    return [F.col(c).desc_nulls_last() for c in order]


def earliest_first(order: Sequence[str]) -> list[Column]:
    """Sort columns putting the earliest row first, with NULLs counting as lowest."""
    return [F.col(c).asc_nulls_first() for c in order]


def differing_columns(left: str, right: str, columns: Iterable[str]) -> Column:
    """Sorted names of the columns whose values differ between two aliased sides.

    NULL equals NULL; text is compared exactly.
    """
    names = sorted(columns)
    flags = [
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in names
    ]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def rows_differ(left: str, right: str, columns: Iterable[str]) -> Column:
    """True when any of the columns differs between two aliased sides (NULL equals NULL)."""
    result = F.lit(False)
    for c in columns:
        result = result | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return result


def change_id(columns: Sequence[str]) -> Column:
    """Deterministic text id of a change, equal exactly when the columns agree (NULL equals NULL).

    Each value is tagged with whether it is NULL before hashing, so NULL and
    any text value never collide; SHA-256 keeps accidental collisions out of reach.
    """
    parts = []
    for c in columns:
        value = F.col(c).cast("string")
        parts.append(F.when(value.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), value)))
    joined = F.concat_ws("\u0001", *parts)
    return F.sha2(joined, 256)


def source_position(partition: Column, offset: Column) -> Column:
    """Unique 64-bit id of a record, ordered by offset and then partition.

    Offsets stay below 2^47 and partitions below 2^16, so the id neither
    overflows nor collides.
    """
    return offset * F.lit(1 << 16) + partition.cast(T.LongType())


def mean_2dp(measure: str) -> Column:
    """Mean of the non-null values, rounded half away from zero to 6, then to 2 decimals.

    Spark's average of ``decimal(p, s)`` is ``decimal(p + 4, s + 4)``, rounded half
    up; rounding that to 2 places gives the two-step rounding of the warehouse.
    """
    return F.round(F.avg(measure), 2).cast(T.DecimalType(11, 2))
