"""Documents whose sets of word n-grams nearly agree, joined by vertical partitioning.

N-grams are ordered by their hash, and the order is cut into fragments. Two sets that reach the
least similarity differ in fewer n-grams than there are fragments, so they agree on all of one:
equal fragments lead to the candidates. Candidates meet in groups of bounded size. There the
order is cut again, each fragment counts what every pair has in common in it, and the counts are
summed per pair; a pair leaves as soon as the rest cannot make up for what is missing.

Equal sets count once. A group sends on a forest of links, so their number stays below that of the
sets however many copies there are. Very large groups are cut into parts that meet pair by pair.

Words are what stands between ASCII white space, with A to Z lowered. A text with fewer words than
an n-gram has one n-gram, all of its words. NULL and empty texts have none and link with nothing,
not even with each other. Repeated rows are copies like any other. A NULL document id never names
a group that has another. N-grams and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import row_filter, stored, text_key
from tidemark.llm.components import components, merge_labels
from tidemark.sources.tables import read_table

WORDS = 3
PERCENT = 90

# A group with more sets or n-grams than this is cut into parts.
PART_SETS = 1000
PART_GRAMS = 2_000_000

# More levels than there can be, as a power of two.
LEVELS = 128

# N-grams of a fragment when common ones are counted, and pairs looked at together.
FRAGMENT = 1024
PAIRS = 1 << 17

# Word hashes that a worker keeps; beyond that it starts afresh.
KEPT_WORDS = 500_000

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD], np.uint64)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * MULTIPLIERS[1]
    return x ^ (x >> np.uint64(29))


def ngrams(text: bytes | None, known: WordHashes, width: int = WORDS) -> np.ndarray:
    """The hashes of the text's distinct n-grams, in order."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        grams = _mixed(grams * MULTIPLIERS[0] + hashed[i : len(hashed) - width + 1 + i])
    return np.unique(grams)


@lru_cache
def edges(percent: int) -> np.ndarray:
    """Least set size of each level. A level is wider than two similar sets can differ in size."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] * 5 // 4, sizes[-1] * 100 // percent) + 1)
    return np.array(sizes)


def levels(size: int, percent: int) -> list[int]:
    """The level of a set, and the next if similar sets may be there. They meet at the larger one's."""
    own = int(np.searchsorted(edges(percent), size, side="right")) - 1
    return [own, own + 1][: 1 + int(size * 100 >= percent * edges(percent)[own + 1])]


def marks(grams: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """A hash of every fragment of the set, at each of its levels.

    A level has one fragment more than similar sets can differ by. The lowest bits name the level.
    """
    out = []
    summed = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(grams))))
    for at in levels(len(grams), percent):
        largest = int(edges(percent)[at + 1]) - 1
        n = (100 - percent) * 2 * largest // (100 + percent) + 1
        if n == 1:
            continue
        cuts = np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n)
        ends = np.concatenate(([0], np.searchsorted(grams, cuts), [len(grams)]))
        place = np.arange(at << 32, (at << 32) + n, dtype=np.uint64) * MULTIPLIERS[0]
        hashed = _mixed(summed[ends[1:]] - summed[ends[:-1]] + place)
        out.append(hashed & ~np.uint64(LEVELS - 1) | np.uint64(at))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _set_key(grams: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(grams.tobytes())


def _signed(numbers: list[int] | np.ndarray) -> pa.Array:
    return pa.array(np.array(numbers, np.uint64).view(np.int64))


def similar(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of ``sets`` whose similarity is ``percent`` or more."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # N-grams of one set only cannot be common to two.
    common = held_by > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left = np.bincount(owner, minlength=len(sets))
    x, y = np.triu_indices(len(sets), 1)
    need = -(-percent * (size[x] + size[y]) // (100 + percent))
    alive = np.minimum(left[x], left[y]) >= need
    x, y, need = x[alive], y[alive], need[alive]
    overlap = np.zeros(len(x), np.int64)
    ends = np.searchsorted(column, np.arange(0, common.sum() + FRAGMENT, FRAGMENT))
    for first, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if not len(x):
            break
        held = np.zeros((len(sets), FRAGMENT), bool)
        held[owner[a:b], column[a:b] - first * FRAGMENT] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        for at in range(0, len(x), PAIRS):
            both = bits[x[at : at + PAIRS]] & bits[y[at : at + PAIRS]]
            overlap[at : at + PAIRS] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        left -= held.sum(axis=1)
        alive = overlap + np.minimum(left[x], left[y]) >= need
        x, y, need, overlap = x[alive], y[alive], need[alive], overlap[alive]
    return x, y


def document_sets(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_key`` (NULL if empty) and ``marks`` of every document.

    A task lists the marks of equal sets once.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = WordHashes(), set()
        for batch in batches:
            size, keys, found = [], [], []
            for text in batch.column(2).cast(pa.binary()):
                grams = ngrams(text.as_py(), known)
                key = _set_key(grams)
                size.append(len(grams))
                keys.append(key)
                found.append(None if key in seen else marks(grams, percent).view(np.int64))
                seen.add(key)
            keys = pa.array(np.array(keys, np.uint64).view(np.int64), mask=np.array(size, int) == 0)
            columns = [batch.column(0), batch.column(1), pa.array(size, pa.int64()), keys, pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key", "marks"])

    shape = "doc_id long, text_key long, n_shingles long, set_key long, marks array<long>"
    return docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), "text").mapInArrow(rows, shape)


def candidates(sets: DataFrame) -> DataFrame:
    """``set_key`` and ``roots``: sets of a level that agree on a fragment, perhaps by way of others, share a root."""
    marked = sets.filter("set_key IS NOT NULL").select("set_key", F.explode("marks").alias("mark"))
    shared = stored(marked.groupBy("mark").count().filter("count > 1").select("mark"), "shared-fragments")
    node = F.xxhash64("set_key", F.col("mark").bitwiseAND(LEVELS - 1))
    marked = stored(marked.join(shared, "mark").withColumn("node", node), "fragment-holders")
    hubs = marked.groupBy("mark").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b < last")
    roots = components(marked.withColumnRenamed("node", "a").join(hubs, "mark").select("a", "b"))
    places = marked.select("set_key", "node").distinct().join(roots, "node")
    return places.groupBy("set_key").agg(F.collect_set("root").alias("roots"))


def distinct_sets(sets: DataFrame) -> DataFrame:
    """Every set once: ``set_key``, the document ``one`` that stands for it, and how many hold it."""
    one = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("one")
    return sets.filter("set_key IS NOT NULL").groupBy("set_key").agg(one, F.count("*").alias("n"))


def near_links(docs: DataFrame, sets: DataFrame, distinct: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets whose similarity is ``percent`` or more."""
    chosen = candidates(sets).join(distinct, "set_key").select("roots", F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key"))
    chosen = stored(chosen, "candidate-texts")
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    may_hold = row_filter(chosen, "_id", "_key")
    keyed = keyed.filter(may_hold(F.xxhash64("doc_id", "text_key")))
    same = keyed["doc_id"].eqNullSafe(chosen["_id"]) & (keyed["text_key"] == chosen["_key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            grams = [ngrams(t.as_py(), known) for t in batch.column(1).cast(pa.binary())]
            columns = [
                batch.column(0),
                _signed([_set_key(g) for g in grams]),
                pa.array([g.tobytes() for g in grams], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["roots", "set_key", "grams"])

    members = keyed.join(chosen, same).select("roots", "text").mapInArrow(cut, "roots array<long>, set_key long, grams binary")
    members = stored(members, "candidate-sets").withColumn("root", F.explode("roots"))
    parts = F.greatest(F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum(F.octet_length("grams")) / (8 * PART_GRAMS)))
    groups = members.groupBy("root").agg(parts.cast("int").alias("parts"), F.count("*").alias("n"))
    groups = stored(groups.filter("n > 1").drop("n"), "candidate-groups")
    own, n = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"), F.col("parts")
    pairs = F.transform(F.sequence(F.lit(0), n - 1), lambda other: F.least(own, other) * n + F.greatest(own, other))
    work = members.join(groups, "root").withColumn("pair", F.explode(pairs))

    def link(group: pa.Table) -> pa.Table:
        keys = group["set_key"].to_numpy()
        label = np.arange(len(keys))
        merge_labels(label, *similar([np.frombuffer(g.as_py(), np.uint64) for g in group["grams"]], percent))
        linked = np.flatnonzero(label != np.arange(len(keys)))
        return pa.table({"a": keys[linked], "b": keys[label[linked]]})

    return work.groupBy("root", "pair").applyInArrow(link, "a long, b long")


def grouped(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the least id of its group) for every document."""
    docs = docs.select("doc_id", "text")
    sets = stored(document_sets(docs, percent), "document-sets")
    distinct = stored(distinct_sets(sets), "distinct-sets")
    roots = components(near_links(docs, sets, distinct, percent)).withColumnRenamed("node", "set_key")
    copied = distinct.join(roots, "set_key", "left").filter("root IS NOT NULL OR n > 1")
    copied = stored(copied.select("set_key", F.coalesce("root", "set_key").alias("root"), "one.doc_id"), "linked-sets")
    named = copied.join(copied.groupBy("root").agg(F.min("doc_id").alias("first")), "root").select("set_key", "first")
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of distinct word triples and the least id among its near copies."""
    return grouped(read_table(spark, folder, "documents"))
