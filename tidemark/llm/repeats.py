"""Periodic runs of words, found as maximal pairs of a text's suffixes, and texts without them.

A run is a stretch of words that repeats its first ``period`` words at least four times over and
cannot be extended. Its first and second period begin a maximal pair: the two suffixes agree over
all of the run but one period, then differ, and different words stand to their left. So the pairs
of the suffixes' LCP-interval tree whose distance is at most a third of what they share are the
runs, and nothing has to be extended. The tree is built bottom-up over the suffixes that have an
equal passage near enough; every node keeps its positions in order, each with its left word.

Words are what stands between ASCII white space. NULL and empty texts have no words and no runs,
and their collapsed text is empty. Every row is judged by itself, so repeated rows give equal
results. Time grows with n log n words of a text, however it repeats; one text must fit a task.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest run in words, and how often it must hold its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4

# Texts are sorted together until they hold this many words.
TOGETHER = 200_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Suffixes:
    """The suffixes of a sequence in which each text ends with a number of its own.

    ``levels[k]`` ranks the passages of 2^k words in order; equal ones share a rank.
    """

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        count = np.bincount(numbers)
        rank = (np.cumsum(count) - count)[numbers]
        self.levels = [rank.astype(np.int32)]
        self.paired = np.zeros(n, bool)
        twice = np.flatnonzero(count[numbers] > 1)
        width = 1
        while len(twice):
            key = rank[twice] * n + rank[twice + width]
            order = np.argsort(key, kind="stable")
            key, at = key[order], twice[order]
            before = rank[at]
            new = np.ones(len(key) + 1, bool)
            new[1:-1] = key[1:] != key[:-1]
            older = np.ones(len(key), bool)
            older[1:] = before[1:] != before[:-1]
            place = np.arange(len(key))
            first = np.maximum.accumulate(np.where(new[:-1], place, 0))
            rank[at] = before + first - np.maximum.accumulate(np.where(older, place, 0))
            width *= 2
            self.levels.append(rank.astype(np.int32))
            # A pair that shares up to twice this width is at most a third of that apart.
            near = np.flatnonzero(~new[1:-1] & ((at[1:] - at[:-1]) * (LEAST_PERIODS - 1) < 2 * width))
            if width >= LEAST_WORDS - 2:
                self.paired[at[near]] = self.paired[at[near + 1]] = True
            twice = np.sort(at[~(new[:-1] & new[1:])])
        self.rank = rank

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions with an equal passage nearby, in suffix order, and what each shares with the last."""
        at = np.flatnonzero(self.paired)
        at = at[np.argsort(self.rank[at])]
        shared = np.zeros(len(at), np.int64)
        a, b = at[:-1], at[1:]
        for k in reversed(range(len(self.levels))):
            level, have = self.levels[k], shared[1:]
            shared[1:] += (level[a + have] == level[b + have]).astype(np.int64) << k
        return at, shared


def _joined(node: list[int], child: list[int], shared: int, left: list[int], found: dict) -> list[int]:
    """Both position lists as one; pairs near enough with different left words go to ``found``."""
    if len(node) < len(child):
        node, child = child, node
    reach = shared // (LEAST_PERIODS - 1)
    for p in child:
        i = bisect(node, p)
        for q in node[max(i - 1, 0) : i + 1]:
            period = abs(p - q)
            if period <= reach and shared + period >= LEAST_WORDS and left[p] != left[q]:
                run = min(p, q), shared + period
                found[run] = min(period, found.get(run, period))
    if len(child) * 8 > len(node):
        return sorted(node + child)
    for p in child:
        insort(node, p)
    return node


def word_runs(numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence built as for :class:`Suffixes`."""
    at, shared = Suffixes(numbers).leaves()
    left = [-1, *numbers.tolist()]
    found: dict[tuple[int, int], int] = {}
    open_nodes: list[tuple[int, list[int]]] = []
    last: list[int] = []
    for p, depth in zip([*at.tolist(), -1], [*shared.tolist(), 0]):
        while open_nodes and open_nodes[-1][0] > depth:
            above, node = open_nodes.pop()
            last = _joined(node, last, above, left, found)
        if open_nodes and open_nodes[-1][0] == depth:
            open_nodes[-1] = depth, _joined(open_nodes[-1][1], last, depth, left, found)
        elif depth >= LEAST_WORDS - 1:
            open_nodes.append((depth, last))
        last = [p]
    runs = ((start, length, period) for (start, length), period in found.items())
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapsed(texts: list[list[bytes]]) -> Iterator[tuple[list, bytes]]:
    """The runs of each text (a list of words), and the text with one period left of each."""
    numbers, starts, n = [], [], 0
    size = 0
    for words in texts:
        known = dict.fromkeys(words)
        known = dict(zip(known, range(n, n + len(known))))
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        n += len(known) + 1
        numbers.append(np.array([n - 1]))
        starts.append(size)
        size += len(words) + 1
    runs: list[list] = [[] for _ in texts]
    found = word_runs(np.concatenate(numbers)) if texts else []
    owner = np.searchsorted(starts, [r[0] for r in found], side="right") - 1
    for t, (start, length, period) in zip(owner.tolist(), found):
        runs[t].append((start - starts[t], length, period))
    for words, own in zip(texts, runs):
        kept, done = [], 0
        for first, end in sorted((start + period, start + length) for start, length, period in own):
            kept += words[done:first]
            done = max(done, end)
        yield own, b" ".join(kept + words[done:])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: list[list[bytes]] = []
        held = at = 0
        for i, text in enumerate(batch.column(1).cast(pa.binary()), 1):
            texts.append((text.as_py() or b"").split())
            held += len(texts[-1])
            if held < TOGETHER and i < batch.num_rows:
                continue
            runs, left = zip(*_collapsed(texts))
            columns = [
                batch.column(0)[at:i],
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], pa.list_(RUN)),
                pa.array(left, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])
            texts, held, at = [], 0, i


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (by start, then period) and the ``collapsed`` text of every document."""
    shape = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_rows, shape)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its longest run (the first of equals), and digests of all runs and of the collapsed text.

    ``exponent_milli`` says how many thousandths of its period the run holds.
    """
    by_length = F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapsed_runs(docs).withColumn("top", F.get(F.array_sort(by_length), 0))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
