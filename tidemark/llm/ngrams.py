"""Katz back-off language model over words, counted and evaluated at corpus scale.

Counts of words and of word pairs are tables spread over the cluster. Good-Turing discounts take
some probability from seen pairs; each context gives what it has left to the words not seen after
it, in proportion to their own probability, so every distribution adds up to exactly one.

Every word and every pair of the training texts counts, however rare. The ``SENT_WORDS`` most common
words and ``SENT_PAIRS`` most common pairs are also sent to every task. That decides where a value is
looked up and never what it is: all other words, contexts and pairs come from tables, by joins.

Almost every text has pairs that are seen once, so pairs are by far the largest table. They are sorted and
compressed in blocks, which take a few bytes a pair where a row takes dozens.

A text's score is the sum of its words' back-off scores and, for each seen pair, the pair's gain
over that.

A NULL or empty text consists of the end token. Without training documents every word is unknown.
Repeated rows count, and are scored, as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import stored_alone
from tidemark.llm.language import held_out
from tidemark.sources.tables import read_table

# So many words and pairs at most are sent to every task.
SENT_WORDS = 1_000_000
SENT_PAIRS = 4_000_000

# Good-Turing discounts apply to counts up to this one.
DISCOUNTED = 5

# Texts are read together until they have so many words, which bounds a task's memory.
PIECE = 1_000_000

# About so many words of the training texts share a block of pairs.
BLOCK = 4_000_000


def _hash(word: bytes) -> int:
    """63 bits, so that an id is never negative."""
    return xxhash.xxh3_64_intdigest(word) >> 1


# No word holds a space, so this stands for the end of a text.
END = np.array([_hash(b" ")])


def word_ids(text: str | None) -> np.ndarray:
    """Hashes of the words in lower case (A to Z only), and the end token."""
    words = (text or "").encode().lower().split()
    words.append(b" ")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return (hashes >> np.uint64(1)).view(np.int64)


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word ids of several texts in a row, and the place where each text starts."""
    held, size = [], 0
    for text in texts:
        held.append(word_ids(text.as_py()))
        size += len(held[-1])
        if size >= PIECE:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Factor for each count: Good-Turing's expected count over the count; the last is for all higher ones."""
    out = np.ones(DISCOUNTED + 2)
    for r in range(1, DISCOUNTED + 1):
        now, above = of_counts.get(r, 0), of_counts.get(r + 1, 0)
        if now and above:
            out[r] = min(max((r + 1) * above / now / r, 0.1), 1.0)
    return out


def _factor(d: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return d[np.minimum(counts, DISCOUNTED + 1)]


@dataclass
class Model:
    """What every task knows. A word's code is its place in ``words`` or, if it is not there, the
    complement of its id; the place after the last word stands for the start of a text."""

    tokens: int
    types: int
    word_discounts: np.ndarray
    unknown: float  # probability of a word that training lacks
    words: np.ndarray  # sorted ids
    counts: np.ndarray  # by place; the last, 0, is for all other words
    pair_discounts: np.ndarray
    # By place of the context.
    link_log: np.ndarray  # log10 of what one discounted count of a pair is worth, over the back-off weight
    backoff_log: np.ndarray
    pairs: np.ndarray  # sorted keys
    gains: np.ndarray

    def codes(self, ids: np.ndarray) -> np.ndarray:
        places = find(self.words, ids)
        return np.where(places >= 0, places, ~ids)

    def before(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The code before each one, in texts that begin at ``starts``."""
        out = np.roll(codes, 1)
        out[starts] = len(self.words)
        return out

    def blocks(self, keys: np.ndarray) -> np.ndarray:
        """The number of the block that holds each key. Pairs stay with their context unless it is very common."""
        first = np.maximum(keys >> 32, 0)
        count = self.counts[np.where(keys >= 0, first, -1)]
        # Only the start of a text has no count here.
        together = (keys >= 0) & (count > 0) & (count < BLOCK // 16)
        mixed = np.where(together, first, keys).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(33)) % np.uint64(32 + self.tokens // BLOCK)).astype(np.int32)

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        known = _factor(self.word_discounts, counts) * counts / max(1, self.tokens)
        return np.where(counts > 0, known, self.unknown)

    def base_log(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))

    def context_logs(self, total: np.ndarray, seen: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``link_log`` and ``backoff_log`` of contexts that occur ``total`` times.

        ``seen`` adds up the discounted counts of the words after them, ``lower`` those words' own probability.
        """
        total = np.maximum(total, 1).astype(float)
        # A context whose words are all kept at full count still leaves room for one more token.
        share = np.minimum(1 / total, total / (total + 1) / np.maximum(seen, 1e-300))
        backoff = np.log10((1 - seen * share) / np.maximum(1 - lower, 1e-12))
        return np.log10(share) - backoff, backoff

    def gain(self, n: np.ndarray, link_log: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """log10 of a seen pair's probability over what backing off would give."""
        return np.log10(_factor(self.pair_discounts, n) * n) + link_log - np.log10(lower)

    def common_gain(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The same for pairs of the model's own words."""
        return self.gain(n, self.link_log[keys >> 32], self.word_probability(self.counts[keys & 0xFFFFFFFF]))


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in the sorted ``table``, -1 for those it lacks."""
    if not len(table):
        return np.full(len(keys), -1)
    # Neighbouring keys touch the same part of a large table, so they are searched in order.
    order = np.argsort(keys)
    at = np.empty(len(keys), int)
    at[order] = np.minimum(np.searchsorted(table, keys[order]), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One integer for each pair of codes: both places, or a negative hash if either word has none."""
    # The added 1 keeps a pair with place 0 apart from its second word alone.
    hashed = (first + 1) * np.int64(0x1E3779B97F4A7C15) + second | np.iinfo(np.int64).min
    return np.where((first >= 0) & (second >= 0), first << 32 | second, hashed)


def word_counts(texts: DataFrame) -> DataFrame:
    """``key`` (a word's id) and ``n`` over all texts; each task adds up its own before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _ in pieces(batch.column(0)):
                yield _batch(("key", "n"), *np.unique(ids, return_counts=True))

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


BLOCKS = "block int, size int, data binary"


def packed(blocks: np.ndarray, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One compressed row for each block, sorted by key."""
    order = np.lexsort((keys, blocks))
    blocks = blocks[order]
    table = np.stack([c[order].view(np.int64) for c in (keys, *columns)])
    ends = np.append(np.flatnonzero(np.diff(blocks)) + 1, len(blocks)) if len(blocks) else np.empty(0, int)
    starts = np.append(0, ends[:-1])[: len(ends)]
    data = []
    for start, end in zip(starts, ends):
        part = table[:, start:end].copy()
        part[0, 1:] -= table[0, start : end - 1]
        # Bytes of the same rank lie together, as the higher ones are mostly zero.
        planes = np.stack([(part >> shift).astype(np.uint8) for shift in range(0, 64, 8)], axis=1)
        data.append(pa.compress(planes.tobytes(), "zstd", asbytes=True))
    sizes = pa.array(ends - starts, pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(blocks[starts]), sizes, pa.array(data, pa.binary())], ["block", "size", "data"])


def unpacked(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """The ``width`` columns of all rows, one after the other."""
    parts = [np.empty((width, 0), np.int64)]
    for size, data in zip(rows["size"].to_pylist(), rows["data"]):
        planes = np.frombuffer(pa.decompress(data.as_buffer(), size * width * 8, "zstd"), np.uint8)
        part = np.ascontiguousarray(planes.reshape(width, 8, size).transpose(0, 2, 1)).view(np.int64)[:, :, 0]
        part[0] = np.cumsum(part[0])
        parts.append(part)
    return np.concatenate(parts, axis=1)


def pair_counts(texts: DataFrame, model: Model) -> DataFrame:
    """Blocks of all pairs, the start of a text included: key, both codes and count.

    The codes are 0 where the key tells them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for ids, starts in pieces(batch.column(0)):
                second = model.codes(ids)
                first = model.before(second, starts)
                keys, at, n = np.unique(pair_keys(first, second), return_index=True, return_counts=True)
                yield packed(model.blocks(keys), keys, *np.where(keys < 0, (first[at], second[at]), 0), n)

    def add(rows: pa.Table) -> pa.Table:
        keys, first, second, n = unpacked(rows, 4)
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        at = order[new]
        block = np.full(len(at), rows["block"][0].as_py(), np.int32)
        return pa.Table.from_batches([packed(block, keys[at], first[at], second[at], np.add.reduceat(n[order], new))])

    return texts.mapInArrow(run, BLOCKS).groupBy("block").applyInArrow(add, BLOCKS)


def common_pairs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the pairs in ``rows`` whose words the model has."""
    keys, _, _, n = unpacked(rows, 4)
    return keys[keys >= 0], n[keys >= 0]


def rare_pairs(pairs: DataFrame) -> DataFrame:
    """``first``, ``second`` and ``n`` of the pairs with a word that the model lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *columns = unpacked(batch, 4)
            yield _batch(("first", "second", "n"), *(c[keys < 0] for c in columns))

    return pairs.mapInArrow(run, "first long, second long, n long")


def pair_levels(pairs: DataFrame) -> DataFrame:
    """How many pairs have each count ``n``: ``times``, and ``common`` for those of common words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _, _, n = unpacked(batch, 4)
            levels, at, times = np.unique(n, return_inverse=True, return_counts=True)
            common = np.bincount(at[keys >= 0], minlength=len(levels))
            yield _batch(("n", "times", "common"), levels, times, common)

    found = pairs.mapInArrow(run, "n long, times long, common long")
    return found.groupBy("n").agg(F.sum("times").alias("times"), F.sum("common").alias("common"))


def _batch(names: tuple[str, ...], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], list(names))


def _sums(at: np.ndarray, size: int, *columns: np.ndarray) -> list[np.ndarray]:
    """Each column added up by place; without rows ``bincount`` would return integers."""
    return [np.bincount(at, c, size).astype(float) for c in columns]


def _of_counts(levels: DataFrame) -> dict[int, int]:
    return {r["n"]: r["times"] for r in levels.filter(F.col("n") <= DISCOUNTED + 1).collect()}


def least_count(levels: DataFrame, most: int) -> int:
    """A count that at most ``most`` of all ``times`` reach: the least one, or from 64 on a power of two."""
    power = F.pow(F.lit(2), F.length(F.bin("n")) - 1).cast("long")
    levels = levels.groupBy(F.when(F.col("n") < 64, F.col("n")).otherwise(power).alias("level")).agg(F.sum("times").alias("times"))
    least = None
    for r in levels.orderBy(F.desc("level")).collect():  # at most 120 rows
        most -= r["times"]
        if most < 0:
            return least or 2 * r["level"]
        least = r["level"]
    return 1


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all ``docs`` (``text``), and the table of what it does not hold itself.

    The table has blocks of keys (a word's code or a pair's key), counts and what each adds to a score. For pairs
    of common words the last is left out, as it follows from the count.
    """
    texts = docs.select("text")
    table = stored_alone(word_counts(texts), "word-counts")
    ends = F.sum(F.when(F.col("key") == int(END[0]), F.col("n")))
    tokens, types, starts = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(ends, F.lit(0))).first()
    levels = table.groupBy("n").agg(F.count("*").alias("times"))
    least = least_count(levels, SENT_WORDS)
    common = table.filter(F.col("n") >= least).toArrow().sort_by("key")
    of_words = _of_counts(levels)
    d = discounts(of_words)
    lost = sum(n * r * (1 - d[r]) for r, n in of_words.items() if r <= DISCOUNTED)
    # At least half a token is left to unknown words, taken from all others alike.
    unknown = lost / tokens if tokens else 1.0
    if tokens and unknown < 0.5 / tokens:
        unknown = 0.5 / (tokens + 0.5)
        d = d * (1 - unknown) / (1 - lost / tokens)
    none = np.empty(0, np.int64)
    counts = np.append(common["n"].to_numpy(), 0)
    model = Model(tokens, types, d, unknown, common["key"].to_numpy(), counts, none, none, none, none, none)
    pairs = stored_alone(pair_counts(texts, model), "pair-counts")
    levels = pair_levels(pairs)
    model.pair_discounts = discounts(_of_counts(levels))
    least_sent = least_count(levels.select("n", F.col("common").alias("times")), SENT_PAIRS)
    rare = table.filter(F.col("n") < least).select(F.bitwise_not("key").alias("word"), "n")
    return model, _look_up_table(model, pairs, rare, starts, least_sent)


def _look_up_table(model: Model, pairs: DataFrame, rare: DataFrame, starts: int, least: int) -> DataFrame:
    """Weigh all contexts, give the model those of its own words and pairs counted ``least`` times, and return the rest."""
    # Only words that the model lacks are joined, so no common word becomes a join key.
    others = rare_pairs(pairs)
    apart = others.filter("second < 0").join(rare.select(F.col("word").alias("second"), F.col("n").alias("n_second")), "second")
    apart = apart.select("first", "second", "n", "n_second")
    others = stored_alone(others.filter("second >= 0").withColumn("n_second", F.lit(0).cast("long")).union(apart), "pairs-of-rare-words")

    # One shuffle brings a rare word's count and what follows it together.
    zero = F.lit(0.0)
    parts = _context_sums(model, pairs, others).select(F.col("first").alias("word"), F.lit(0).cast("long").alias("n"), "seen", "lower")
    parts = parts.union(rare.select("word", "n", zero, zero))
    contexts = stored_alone(parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "seen", "lower"))), "contexts")
    own = contexts.filter("word >= 0").select("word", "seen", "lower").toArrow()
    seen, lower = np.zeros(len(model.counts)), np.zeros(len(model.counts))
    seen[own["word"].to_numpy()], lower[own["word"].to_numpy()] = own["seen"].to_numpy(), own["lower"].to_numpy()
    # Every text has one end, so as many texts start.
    model.link_log, model.backoff_log = model.context_logs(np.append(model.counts[:-1], starts), seen, lower)

    shared = pairs.sparkSession.sparkContext.broadcast(model)

    def word_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            word, n, seen, lower = (c.to_numpy() for c in batch.columns)
            _, backoff = model.context_logs(n, seen, lower)
            more = np.log10(model.word_probability(n) / model.unknown) + backoff
            yield packed(model.blocks(word), word, n, more)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n, seen, lower = (c.to_numpy() for c in batch.columns)
            yield _batch(("first", "link"), word, shared.value.context_logs(n, seen, lower)[0])

    def pair_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            first, second, n, n_second, link = (c.to_numpy() for c in batch.columns)
            link = np.where(first >= 0, model.link_log[np.maximum(first, 0)], link)
            keys = pair_keys(first, second)
            yield packed(model.blocks(keys), keys, np.zeros_like(n), model.gain(n, link, _lower(model, second, n_second)))

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = common_pairs(batch)
            keys, n = keys[n >= least], n[n >= least]
            yield packed(np.zeros(len(keys), np.int32), keys, n)

    def seldom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = common_pairs(batch)
            keys, n = keys[n < least], n[n < least]
            yield packed(shared.value.blocks(keys), keys, n, np.zeros(len(n)))

    words = contexts.filter("word < 0")
    linked = others.filter("first >= 0").withColumn("link", F.lit(0.0)).union(
        others.filter("first < 0").join(words.mapInArrow(links, "first long, link double"), "first").select(*others.columns, "link")
    )
    held = pairs.mapInArrow(often, BLOCKS).toArrow()
    keys = np.empty(sum(held["size"].to_pylist()), np.int64)
    gains, end = np.empty(len(keys)), 0
    # One block at a time, so that only the result needs room.
    for at in range(len(held)):
        found, n = unpacked(held.slice(at, 1), 2)
        part = slice(end, end := end + len(found))
        keys[part], gains[part] = found, model.common_gain(found, n)
    order = np.argsort(keys)
    model.pairs, model.gains = keys[order], gains[order]
    rest = words.mapInArrow(word_values, BLOCKS).union(linked.mapInArrow(pair_values, BLOCKS))
    return rest.union(pairs.mapInArrow(seldom, BLOCKS))


def _lower(model: Model, second: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """The second words' own probability; ``n_second`` counts those that the model lacks."""
    return model.word_probability(np.where(second >= 0, model.counts[np.maximum(second, 0)], n_second))


def _context_sums(model: Model, pairs: DataFrame, others: DataFrame) -> DataFrame:
    """Parts of ``seen`` and ``lower`` by ``first``, from blocks of common words' pairs and rows of all others."""
    shared = pairs.sparkSession.sparkContext.broadcast(model)
    names, types = ("first", "seen", "lower"), "first long, seen double, lower double"

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            keys, n = common_pairs(batch)
            first, at = np.unique(keys >> 32, return_inverse=True)
            seen, lower = _factor(model.pair_discounts, n) * n, _lower(model, keys & 0xFFFFFFFF, n)
            yield _batch(names, first, *_sums(at, len(first), seen, lower))

    def add_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            first, second, n, n_second = (c.to_numpy() for c in batch.columns)
            yield _batch(names, first, _factor(model.pair_discounts, n) * n, _lower(model, second, n_second))

    return pairs.mapInArrow(add_common, types).union(others.mapInArrow(add_others, types))


SCORED = (
    T.StructType()
    .add("n_tokens", T.LongType())
    .add("n_known", T.LongType())
    .add("base_score", T.DoubleType())
    .add("score", T.DoubleType())
    .add("open", T.ArrayType(T.LongType()))
)


def evaluate(model: Model, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each text's counts and scores as if training lacked all that the model does not hold, and the keys of that."""
    codes = model.codes(ids)
    before = model.before(codes, starts)
    keys = pair_keys(before, codes)
    at = find(model.pairs, keys)
    counts = model.counts[np.maximum(codes, -1)]
    value = np.log10(model.word_probability(counts)) + np.append(model.backoff_log, 0)[np.maximum(before, -1)]
    value += np.append(model.gains, 0)[at]
    open_ = np.stack((codes < 0, at < 0), axis=1)
    rest = np.stack((codes, keys), axis=1)[open_]
    total = lambda x: np.add.reduceat(x, starts)
    ends = np.append(0, np.cumsum(total(open_.sum(axis=1)))).astype(np.int32)
    known = total((codes >= 0).astype(np.int64))
    columns = [total(np.ones_like(codes)), known, total(model.base_log(counts)), total(value)]
    return pa.StructArray.from_arrays([*map(pa.array, columns), pa.ListArray.from_arrays(ends, rest)], SCORED.names)


def score(docs: DataFrame, model: Model, lookup: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with token counts and log10 probabilities."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([evaluate(shared.value, *piece) for piece in pieces(texts)])

    own = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*own).alias("own"), scored("text").alias("s"))
    rows = stored_alone(rows.withColumn("row", F.monotonically_increasing_id()), "scored-documents")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, open_ = batch.columns
            keys = open_.flatten().to_numpy()
            yield packed(shared.value.blocks(keys), keys, np.repeat(row.to_numpy(), open_.value_lengths().to_numpy()))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        model = shared.value
        keys, row = unpacked(asked, 2)
        table, n, more = unpacked(held, 3)
        order = np.argsort(table)
        at = find(table[order], keys)
        keys, row, at = keys[at >= 0], row[at >= 0], order[at[at >= 0]]
        n, more, common = n[at], more.view(float)[at], keys >= 0
        more[common] = model.common_gain(keys[common], n[common])
        n[common] = 0  # only words add to the counts
        row, at = np.unique(row, return_inverse=True)
        known = np.bincount(at[n > 0], minlength=len(row))
        sums = _sums(at, len(row), np.log10(2 * n + 1), more)
        return pa.Table.from_batches([_batch(("row", "known", "base", "more"), row, known, *sums)])

    asked = rows.select("row", "s.open").mapInArrow(ask, BLOCKS).groupBy("block")
    found = asked.cogroup(lookup.groupBy("block")).applyInArrow(answer, "row long, known long, base double, more double")
    found = found.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "base", "more")))
    add = lambda a, b: F.col(f"s.{a}") + F.coalesce(b, F.lit(0))
    return rows.join(found, "row", "left").select(
        "own.*",
        "s.n_tokens",
        add("n_known", "known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        add("base_score", "base").alias("base_score"),
        add("score", "more").alias("score"),
    )


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 5, 1))
    model, lookup = train(docs.filter(~F.col("held_out")))
    return score(docs, model, lookup)
