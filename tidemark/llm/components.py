"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``); root is its component's least.

    Each round hangs a node's larger neighbours on its least one, then does the same with its
    smaller neighbours. Trees flatten into stars in a logarithmic number of rounds, and no
    round gathers the neighbours of a node: every step is a minimum and a join.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stored(down.filter("a != b").distinct(), "links")
    seen = _fingerprint(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(smaller.union(least).distinct(), "links")
        now = _fingerprint(stars)
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct()
            )
        seen = now


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free checksum: equal when a round changed nothing."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(20,0)"))).first())


def merge_labels(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give the components of ``x`` and ``y`` their common least label."""
    while len(x):
        p, q = label[x], label[y]
        np.minimum.at(label, np.maximum(p, q), np.minimum(p, q))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up
        open_ = label[x] != label[y]
        x, y = x[open_], y[open_]
