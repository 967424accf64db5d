"""Centroid clustering of vectors by Lloyd's rounds, with the dimensions dealt over the cluster.

Vectors are cut into tiles of rows and blocks of columns. Each block is compared with its slice
of the centroids only; the partial distances of a tile's blocks are added up by key, and the sum's
least entry is the nearest centroid. The labels go back to the blocks, and each block of columns
averages its own slice. All sums are whole numbers, so neither the order of the rows nor a
repeated task changes a result. Only the centroids pass through the driver.

A component x counts as ``floor(scale * x)``. Vectors that are NULL, have another length or hold a
NULL, a NaN or an infinity are left out. Repeated rows and repeated ids are vectors of their own.
With fewer vectors than clusters, every vector starts a cluster; an empty table gives an empty
result. Components too large for distances to fit 64 bits count as the largest that do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3

# Columns of a block, and the most numbers in one tile of rows.
WIDTH = 32
TILE = 1 << 19
TILES_A_TASK = 8


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components as whole numbers, of every complete vector."""
    most = float(isqrt((1 << 62) // dimensions) // 2)
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    x = F.col("embedding").cast("array<double>")
    ints = F.transform(x, lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(most)), F.lit(-most))))
    return vectors.filter((F.size(x) == dimensions) & F.forall(x, sound)).select("vec_id", ints.alias("v"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """A draw of ``clusters`` vectors that depends on ``seed`` and their ids only."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).select("v").collect()
    return np.array([r.v for r in rows], np.int64)


def tiles(vectors: DataFrame, width: int = WIDTH, size: int = TILE) -> DataFrame:
    """The vectors as ``tile``, ``block``, ``ids`` (with a tile's first block) and ``numbers``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0)
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            height = max(1, size // rows.shape[1])
            for at in range(0, len(rows), height):
                blocks = [rows[at : at + height, c : c + width].tobytes() for c in range(0, rows.shape[1], width)]
                n = len(blocks)
                held = pa.array([ids[at : at + height].to_pylist()] + [None] * (n - 1), pa.list_(pa.int64()))
                columns = [pa.array([tile] * n), pa.array(range(n), pa.int32()), held, pa.array(blocks, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["tile", "block", "ids", "numbers"])
                tile += 1

    shape = "tile long, block int, ids array<long>, numbers binary"
    return vectors.select(F.col("vec_id").cast("long"), "v").mapInArrow(cut, shape)


class Blocks:
    """The column blocks of all vectors, keyed and partitioned by (tile, block)."""

    def __init__(self, tiles: DataFrame, dimensions: int, width: int = WIDTH):
        self.width, self.starts = width, range(0, dimensions, width)
        widths = [min(width, dimensions - s) for s in self.starts]
        self.tasks = max(1, -(-tiles.filter("block = 0").count() // TILES_A_TASK))
        self.parts = self.tasks * len(widths)
        numbers = tiles.select("tile", "block", "numbers").rdd.map(
            lambda r: ((r.tile, r.block), np.frombuffer(r.numbers, np.int64).reshape(-1, widths[r.block]))
        )
        self.numbers = numbers.partitionBy(self.parts)

    def slices(self, centroids: np.ndarray) -> list[np.ndarray]:
        return [centroids[:, s : s + self.width] for s in self.starts]

    def distances(self, centroids: np.ndarray) -> RDD:
        """By tile, the exact squared distance of each of its vectors to each centroid."""
        slices = self.slices(centroids)

        def partial(row):
            (tile, block), x = row
            return tile, np.stack([np.square(x - c).sum(axis=1) for c in slices[block]])

        return self.numbers.map(partial).reduceByKey(np.add, self.tasks)

    def updated(self, centroids: np.ndarray) -> np.ndarray:
        """The centroids after one round; one without vectors stays where it is."""
        slices, blocks = self.slices(centroids), range(len(self.starts))
        small = np.min_scalar_type(len(centroids))

        def spread(row):
            label = row[1].argmin(axis=0).astype(small)
            return [((row[0], b), label) for b in blocks]

        def sums(row):
            (_, block), (x, label) = row
            total = np.zeros_like(slices[block])
            np.add.at(total, label, x)
            return block, (total, np.bincount(label, minlength=len(total)))

        def mean(row):
            block, (total, count) = row
            return block, np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], slices[block])

        # Partitioned like the blocks, the labels meet them without moving them.
        labels = self.distances(centroids).flatMap(spread).partitionBy(self.parts)
        added = self.numbers.join(labels, self.parts).map(sums).reduceByKey(
            lambda a, b: (a[0] + b[0], a[1] + b[1]), len(blocks)
        )
        new = dict(added.map(mean).collect())
        return np.concatenate([new[b] for b in blocks], axis=1)


def clustered(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
    width: int = WIDTH,
    tile: int = TILE,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every complete vector, and the centroids."""
    spark = vectors.sparkSession
    whole = whole_vectors(vectors.select("vec_id", "embedding"), dimensions, scale)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    cut = stored(tiles(whole, width, tile), "vector-tiles")
    blocks = Blocks(cut, dimensions, width)
    for _ in range(rounds):
        new = blocks.updated(centroids)
        if np.array_equal(new, centroids):
            break
        centroids = new
    nearest = blocks.distances(centroids).map(
        lambda row: (row[0], row[1].argmin(axis=0).tolist(), row[1].min(axis=0).tolist())
    )
    found = spark.createDataFrame(nearest, "tile long, cluster array<int>, distance array<long>")
    rows = cut.filter("block = 0").select("tile", "ids").join(found, "tile")
    rows = rows.select(F.inline(F.arrays_zip("ids", "cluster", "distance"))).withColumnRenamed("ids", "vec_id")
    return stored(rows, "clustered-vectors"), centroids


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, the inertia of the cluster and of all, and a centroid digest."""
    rows, centroids = clustered(read_table(spark, folder, "embeddings"))
    largest = (1 << 63) - 1
    sums = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s"))
    inertia = {r.cluster: int(r.s) for r in sums.collect()}
    whole = min(sum(inertia.values()), largest)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    facts = spark.createDataFrame(
        [(c, min(s, largest), whole, digest(c)) for c, s in sorted(inertia.items())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return rows.join(F.broadcast(facts), "cluster").select("vec_id", *facts.columns[:1], "distance", *facts.columns[1:])
