"""Benchmark decontamination by a prefix-filtered join of word sequences.

Benchmark items are cut into windows of 13 words. A document that holds a window holds all of
its words, so one word is enough to find it: the rarest in the corpus is the window's prefix.
Documents offer only positions whose word may be a prefix, with the words around them. After
the join on that word, the window must lie inside the document and match word for word.

Words are runs of ASCII digits and letters (in lower case) and of all other characters beyond
ASCII. NULL and empty texts have no words; an item without words has no window. Items with the
same id count once, and an item without an id is listed as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_key, without
from tidemark.sources.tables import read_table

WINDOW = 13
MIN_PERCENT_HIT = 5

# Bits of the filter that tells which words may matter; its size does not depend on the data.
FILTER_BITS = 1 << 18

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of ``text``, with only the letters A to Z lowered."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    split = F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(split, "")


def windows(benchmark: DataFrame) -> DataFrame:
    """``item_id`` (as text), ``window`` (its words): 13 words, or all of a shorter item."""
    w = F.col("w")
    cut = F.when(
        F.size(w) > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.slice(w, i, WINDOW)),
    ).otherwise(F.array(w))
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words(F.col("text")).alias("w")
    )
    return items.filter(F.size(w) > 0).select("item_id", F.explode(cut).alias("window")).distinct()


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FILTER_BITS)).cast("int")


class WordFilter:
    """A bit map over hashed words: no word of ``listed`` is missed, few others pass."""

    def __init__(self, listed: DataFrame, word: str):
        bits = [0] * (FILTER_BITS // 64)
        for (slot,) in listed.select(_slot(F.col(word))).distinct().collect():
            bits[slot >> 6] |= 1 << (slot & 63)
        signed = (b - (1 << 64) if b >> 63 else b for b in bits)
        self.bits = F.split(F.lit(",".join(map(str, signed))), ",").cast("array<bigint>")

    def may_hold(self, word: Column) -> Column:
        slot = _slot(word)
        return F.getbit(F.get(self.bits, F.shiftright(slot, 6)), slot.bitwiseAND(63)) == 1


def prefixes(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``found`` windows with their rarest word ``token`` and its place ``at``.

    Words are counted over all documents. Windows with a word that no document has are left out.
    """
    listed = stored(found.select(F.explode("window").alias("token")).distinct(), "benchmark-words")
    held = WordFilter(listed, "token")
    spoken = docs.select(F.explode(words(F.col(text))).alias("token")).filter(held.may_hold(F.col("token")))
    counts = stored(listed.join(spoken.groupBy("token").count(), "token"), "word-counts")
    placed = found.select("item_id", "window", F.posexplode("window").alias("at", "token"))
    rarest = F.min(F.struct("count", "token", "at")).alias("rarest")
    chosen = placed.join(counts, "token").groupBy("item_id", "window").agg(rarest, F.count("*").alias("n"))
    return chosen.filter(F.col("n") == F.size("window")).select("item_id", "window", "rarest.token", "rarest.at")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` of all documents."""
    needles = stored(prefixes(windows(benchmark), docs), "benchmark-prefixes")
    held = WordFilter(needles, "token")
    w = F.col("w")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("w"))
    places = F.filter(
        F.transform(w, lambda x, i: F.when(held.may_hold(x), i)), lambda i: i.isNotNull()
    )
    rows = rows.withColumn("places", places)
    # Around a place: up to a window's words less one on either side.
    reach = WINDOW - 1
    near = F.transform(
        "places",
        lambda i: F.struct(
            i.alias("place"), F.slice(w, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + WINDOW).alias("near")
        ),
    )
    rows = stored(rows.select("doc_id", "text_key", F.size(w).cast("long").alias("n_words"), near.alias("near")), "candidates")
    seen = rows.filter(F.size("near") > 0).select("doc_id", "text_key", "n_words", F.inline("near"))
    seen = seen.withColumn("token", F.get("near", F.least("place", F.lit(reach))))
    start, size = F.col("place") - F.col("at"), F.size("window")
    skipped = F.greatest(F.col("place") - reach, F.lit(0))
    hits = (
        seen.join(needles, "token")
        .filter((start >= 0) & (start + size <= F.col("n_words")))
        .filter(F.slice("near", start - skipped + 1, size) == F.col("window"))
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct(start.alias("start"), size.alias("size"))).alias("spans"),
            F.collect_set("item_id").alias("items"),
        )
    )
    covered = F.array_distinct(
        F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    )
    hits = hits.select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.size(covered).cast("long").alias("hit"), "items"
    )
    same = rows["doc_id"].eqNullSafe(hits["_id"]) & (rows["text_key"] == hits["_key"])
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return rows.join(hits, same, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.sort_array(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= MIN_PERCENT_HIT * F.col("n_words"))).alias("contaminated"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents that are not contaminated by the folder's benchmark."""
    found = contamination(docs.select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return without(docs, stored(found.filter("contaminated").select("doc_id", "text_key"), "contaminated"))
