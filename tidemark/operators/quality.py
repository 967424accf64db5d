"""Row checks against warehouse constraints, and reconciliation of two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import differing_columns
from tidemark.spec import TableSpec


def constraint_violations(
    rows: DataFrame, spec: TableSpec, scope: Sequence[str] = (), widths: dict | None = None
) -> DataFrame:
    """One row per ``(scope, key, reason)`` a row violates.

    Reasons: ``too_long_<column>`` for text over its width (Unicode characters),
    ``null_<column>`` for a NULL in a NOT NULL column, and ``duplicate_key`` when
    one scope holds two different rows for a key.  Identical repeated rows count
    once.
    """
    widths = spec.warehouse_widths if widths is None else widths
    scope = list(scope)
    distinct = rows.dropDuplicates()
    checks = [
        F.when(F.char_length(F.col(c)) > F.lit(n), F.lit(f"too_long_{c}")) for c, n in widths.items()
    ]
    checks += [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in spec.not_null]
    per_row = distinct.select(
        *scope, spec.key, F.explode(F.array_compact(F.array(*checks))).alias("reason")
    )
    dupes = (
        distinct.groupBy(*scope, spec.key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*scope, spec.key, F.lit("duplicate_key").alias("reason"))
    )
    return per_row.unionByName(dupes).dropDuplicates()


def split_valid(rows: DataFrame, violations: DataFrame, spec: TableSpec, scope=()) -> DataFrame:
    """Rows without any violation; a NULL key or scope matches its own violations."""
    keys = [*scope, spec.key]
    rows, bad = rows.dropDuplicates(), violations.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = [rows[k].eqNullSafe(bad[f"_{k}"]) for k in keys]
    return rows.join(bad, same, "left_anti")


def cut_to_widths(df: DataFrame, widths: dict) -> DataFrame:
    """Cut text columns to the given widths in characters, as a narrower table stores them."""
    return df.select(
        *[
            F.substring(F.col(c), 1, widths[c]).alias(c) if c in widths else F.col(c)
            for c in df.columns
        ]
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    spec: TableSpec,
    missing_left: str,
    missing_right: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keys whose rows disagree between two tables of one key each.

    ``kind`` is ``missing_right`` for keys only in ``left``, ``missing_left``
    for keys only in ``right`` and ``different`` when some compared column
    differs (NULL equal to NULL); ``columns`` lists the differing names, sorted.
    """
    columns = list(columns or spec.value_columns)
    k = spec.key
    j = left.alias("l").join(right.alias("r"), F.col(f"l.{k}") == F.col(f"r.{k}"), "full_outer")
    diff = differing_columns("l", "r", columns)
    kind = (
        F.when(F.col(f"r.{k}").isNull(), F.lit(missing_right))
        .when(F.col(f"l.{k}").isNull(), F.lit(missing_left))
        .when(F.size(diff) > 0, F.lit("different"))
    )
    empty = F.array().cast("array<string>")
    out = j.select(
        F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).cast(spec.type_of(k)).alias(k),
        kind.alias("kind"),
        F.when(kind == F.lit("different"), diff).otherwise(empty).alias("columns"),
    )
    return out.where(F.col("kind").isNotNull())
