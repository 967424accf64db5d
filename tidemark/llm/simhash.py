"""Near duplicates by SimHash fingerprints and a binary trie joined with itself.

Fingerprints are the leaves of a binary trie. The join walks pairs of its nodes from the
root, adds up the bits in which they differ and leaves a pair once that exceeds the limit.
To spread the walk, a fingerprint enters 15 tries, each led by two of its six bit chunks:
two fingerprints within four bits agree on two chunks at least, so in one of the tries they
share the leading node, and each leading node is one independent piece of work.

Exact copies share one leaf. Documents without words have fingerprint zero and link like
any other; NULL texts have no words. A NULL document id never names a group that has another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import stored, text_key
from tidemark.llm.components import components, merge_labels
from tidemark.sources.tables import read_table

SHINGLE = 4
MAX_BITS = 4
SEED = 42

SIGN = np.uint64(1 << 63)

# Lowest bit and width of each chunk of a fingerprint.
CHUNKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))

# A leading node with more leaves is cut into parts, and pairs of parts are walked apart.
PART = 20_000


def fingerprint(text: str | None, width: int = SHINGLE) -> int:
    """The 64-bit SimHash of ``text`` over shingles of ``width`` words, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    hashed = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((hashed(joined[s:e], SEED) for s, e in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        block = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``fp`` within ``max_bits`` bits.

    Fingerprints in reach of each other end up connected; the links of a leading node form a
    forest, so their number stays below the number of leaves whatever the size of a group.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the tries find up to {MAX_BITS} differing bits")
    chunk = [F.shiftrightunsigned("fp", low).bitwiseAND((1 << width) - 1) for low, width in CHUNKS]
    heads = [
        F.lit(t << 22).cast("long") + F.shiftleft(chunk[i], 11) + chunk[j]
        for t, (i, j) in enumerate(combinations(range(len(CHUNKS)), 2))
    ]
    leaves = prints.select("fp", F.explode(F.array(*heads)).alias("head"))
    crowded = stored(leaves.groupBy("head").count().filter(F.col("count") > PART), "crowded-nodes")
    parts = F.coalesce(F.ceil(F.col("count") / PART), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(F.col("own"), other) * F.col("parts") + F.greatest(F.col("own"), other),
    )
    work = (
        leaves.join(crowded, "head", "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("head", F.explode(pairs).alias("pair"), "fp")
        .repartition("head", "pair")
        .sortWithinPartitions("head", "pair", "fp")
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, pair, fp in _whole_nodes(batches):
            # Spark sorts negative numbers first; with the sign turned the order is that of the bits.
            a, b = join_trie(np.stack([head, pair]), fp.view(np.uint64) ^ SIGN, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array((x ^ SIGN).view(np.int64)) for x in (a, b)], ["a", "b"])

    return work.mapInArrow(walk, "a long, b long")


def _whole_nodes(batches: Iterator[pa.RecordBatch], least: int = 100_000):
    """Columns of the sorted rows in runs of ``least`` rows or more that end with a node's last leaf."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if sum(len(x[0]) for x in held) < least:
            continue
        head, pair, fp = (np.concatenate(c) for c in zip(*held))
        new = np.flatnonzero((head[1:] != head[:-1]) | (pair[1:] != pair[:-1])) + 1
        cut = new[-1] if len(new) else 0
        if cut:
            yield head[:cut], pair[:cut], fp[:cut]
        held = [[head[cut:], pair[cut:], fp[cut:]]]
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def join_trie(groups: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of links between the leaves ``fp`` of each group that lie within ``max_bits``.

    ``groups`` (keys by column) and ``fp`` are sorted. A node is a range of leaves; the walk
    goes down one bit at a time with all open node pairs at once, and takes them in pieces so
    that memory stays bounded. Two single leaves are compared at once in the bits that remain.
    """
    n = len(fp)
    edge = np.flatnonzero(np.any(groups[:, 1:] != groups[:, :-1], axis=0)) + 1
    lo, hi = np.concatenate(([0], edge)), np.concatenate((edge, [n]))
    keep = hi - lo > 1
    lo, hi = lo[keep], hi[keep]
    label = np.arange(n)
    todo = [(63, lo, hi, lo, hi, np.zeros(len(lo), np.int64))]
    while todo:
        bit, a0, a1, b0, b1, diff = todo.pop()
        if len(a0) > 1_000_000:
            half = len(a0) // 2
            todo += [(bit, *(x[half:] for x in (a0, a1, b0, b1, diff))), (bit, *(x[:half] for x in (a0, a1, b0, b1, diff)))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = (label[x] != label[y]) & (np.bitwise_count(fp[x] ^ fp[y]) <= max_bits)
        merge_labels(label, x[near], y[near])
        a0, a1, b0, b1, diff = (v[~single] for v in (a0, a1, b0, b1, diff))
        if not len(a0) or bit < 0:
            continue
        zero = np.concatenate(([0], np.cumsum((fp >> np.uint64(bit)) & np.uint64(1) == 0)))
        am, bm = a0 + zero[a1] - zero[a0], b0 + zero[b1] - zero[b0]
        same = a0 == b0
        step = [
            (a0, am, b0, bm, diff),
            (am, a1, bm, b1, diff),
            (a0, am, bm, b1, diff + 1),
            tuple(v[~same] for v in (am, a1, b0, bm, diff + 1)),
        ]
        a0, a1, b0, b1, diff = (np.concatenate(c) for c in zip(*step))
        alive = (a1 > a0) & (b1 > b0) & (diff <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        todo.append((bit - 1, *(v[alive] for v in (a0, a1, b0, b1, diff))))
    linked = np.flatnonzero(label != np.arange(n))
    return fp[linked], fp[label[linked]]


def grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``fp``, ``root`` and ``component_id`` for every document."""
    rows = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _fingerprints("text").alias("fp")), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(near_links(prints)).withColumnRenamed("node", "fp")
    prints = stored(
        prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "fingerprint-roots"
    )
    first = prints.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(prints.join(first, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the least document id of its near-duplicate group."""
    rows = grouped(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group, the one with the least id."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    stay = grouped(docs.select("doc_id", "text")).groupBy("root").agg(first)
    stay = stored(stay.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")), "survivors")
    # Kept together, the documents' own columns never meet the names used here.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_key(F.col("text")).alias("key"))
    same = keyed["doc_id"].eqNullSafe(stay["_id"]) & (keyed["key"] == stay["_key"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["doc_id", "key"]).select("row.*")
