"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def shared_path(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that all executors share."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    This ends the lineage, so a lost executor costs one task and not the whole chain, and
    the planner learns the table's real size before it chooses how to join it.
    """
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`stored`, and the shuffles behind ``df`` leave the executors' disks as soon as it is written."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        # The setting counts for plans made from here on.
        return stored(df.select("*"), name)
    finally:
        conf.set(setting, before)


def text_key(text: Column) -> Column:
    """With a document's id, tells rows apart where an id repeats with another text."""
    return F.xxhash64(text)


def without(docs: DataFrame, rejected: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text key are not in ``rejected`` (``doc_id``, ``text_key``)."""
    out = rejected.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = docs[doc_id].eqNullSafe(out["_id"]) & (text_key(docs[text]) == out["_key"])
    return docs.join(out, same, "left_anti")


# Bits of a row filter: 16 a row, up to 8 MB in all.
LEAST_BITS, MOST_BITS = 16, 26


def row_filter(rows: DataFrame, *columns: str) -> Callable[[Column], Column]:
    """A test on ``xxhash64`` of a row that passes all of ``rows`` and few others.

    It keeps wide rows out of a shuffle; a join decides afterwards. Its size has a bound, beyond
    which it lets more rows pass.
    """
    bits = min(MOST_BITS, max(LEAST_BITS, (16 * rows.count()).bit_length()))
    slot = F.xxhash64(*columns).bitwiseAND((1 << bits) - 1)
    bit = F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")
    words = rows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    held = rows.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_hold(hashed: pd.Series) -> pd.Series:
        place = hashed.to_numpy() & ((1 << bits) - 1)
        return pd.Series((held.value[place >> 6] >> (place & 63)) & 1 == 1)

    return may_hold
