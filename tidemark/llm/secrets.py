"""Secret scans over a ledger of blobs.

Texts are addressed by their SHA-256. The ledger, a Parquet table, holds what each version of
the rules found in each blob. A scan reads the addresses of all documents, looks only into blobs
that the ledger lacks for the current rules, adds them, and joins the findings back to every
document that holds the blob. A second scan of the same documents looks into none.

A NULL text is the empty blob. Documents without findings return zero counts.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import shared_path, stored, text_key
from tidemark.sources.tables import read_table

RULES_VERSION = 2
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
# An assignment up to its value, and the rest of the value from any place in it.
NAME = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?=[A-Za-z0-9+/_.=-])""", re.I | re.A)
VALUE = re.compile(r"[A-Za-z0-9+/_.=-]+")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

FOUND = (
    T.StructType()
    .add("n_assign", T.LongType())
    .add("n_access", T.LongType())
    .add("n_hex", T.LongType())
    .add("base_sha256", T.StringType())
    .add("spans", T.StringType())
)
LEDGER = T.StructType([T.StructField("blob", T.StringType()), T.StructField("rules", T.IntegerType()), *FOUND])

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind as (start, end, kind), by start."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return _ordered(spans)


def all_spans(text: str) -> list[Span]:
    """Base spans and assignments that an earlier match hides, as in ``secret: token: <value>``."""
    spans, end = set(base_spans(text)), 0
    for m in NAME.finditer(text) if "=" in text or ":" in text else ():
        # A name inside a value shares the value's end, so no character is read twice.
        if m.end() >= end:
            end = VALUE.match(text, m.end()).end()
        if end - m.end() >= 6:
            spans.add((m.start(), end, "assign"))
    return _ordered(spans)


def _ordered(spans) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


@F.pandas_udf(FOUND)
def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base = base_spans(text)
        kinds = [kind for *_, kind in base]
        digest = hashlib.sha256(_listed(base).encode()).hexdigest()
        rows.append((*map(kinds.count, KINDS), digest, _listed(all_spans(text))))
    return pd.DataFrame(rows, columns=FOUND.names)


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_ledger(docs: DataFrame, ledger: str) -> None:
    """Scan the blobs of ``docs`` that the table at ``ledger`` lacks for these rules, and add them.

    One document stands for each blob, chosen from addresses alone, so no group of copies
    meets in one task. An empty table is created where there is none.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == RULES_VERSION)
    blobs = docs.select(blob_id(F.col("text")).alias("blob"), "doc_id")
    unseen = blobs.groupBy("blob").agg(F.min("doc_id").alias("holder")).join(known, "blob", "left_anti")
    unseen = stored(unseen, "unseen-blobs")
    texts = docs.select(blob_id(F.col("text")).alias("_blob"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    same = (texts["_blob"] == unseen["blob"]) & texts["doc_id"].eqNullSafe(unseen["holder"])
    found = texts.join(unseen, same, "left_semi").select("_blob", _scan("text").alias("found"))
    found = found.dropDuplicates(["_blob"])  # of repeated rows
    found.select(F.col("_blob").alias("blob"), F.lit(RULES_VERSION).alias("rules"), "found.*").write.mode(
        "append"
    ).parquet(ledger)


def findings(docs: DataFrame, ledger: str) -> DataFrame:
    """``doc_id``, ``text_key`` and the ledger's findings for every document, after an update."""
    update_ledger(docs, ledger)
    known = docs.sparkSession.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == RULES_VERSION)
    # Stored on its own, so that a blob with very many copies can be split in the join.
    known = stored(known.drop("rules").dropDuplicates(["blob"]), "findings")
    text = F.col("text")
    rows = docs.select("doc_id", text_key(text).alias("text_key"), blob_id(text).alias("blob"))
    return rows.join(known, "blob").drop("blob")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and their places, from a new ledger."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return findings(docs, shared_path(spark, "secret-ledger")).drop("text_key")


def redact(text: str) -> str:
    """``text`` with every secret replaced, until no rule matches what is left."""
    while spans := all_spans(text):
        parts, done = [], 0
        for start, end, _ in spans:
            if start >= done:
                parts += [text[done:start], "[removed]"]
            done = max(done, end)
        text = "".join(parts) + text[done:]
    return text


@F.pandas_udf(T.StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: every document, with its secrets replaced by ``[removed]``."""
    found = findings(docs.select("doc_id", "text"), shared_path(spark, "secret-ledger"))
    dirty = found.filter("spans != ''").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    dirty = stored(dirty.distinct().withColumn("dirty", F.lit(True)), "documents-with-secrets")
    # Kept together, the documents' own columns never meet the names used here.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_key(F.col("text")).alias("key"))
    same = keyed["doc_id"].eqNullSafe(dirty["_id"]) & (keyed["key"] == dirty["_key"])
    row, clean = F.col("row"), F.col("dirty").isNull()
    # Only marked texts travel to Python; a NULL passes through it unchanged.
    fixed = _redacted(F.when(~clean, row["text"]).otherwise(""))
    marked = keyed.join(dirty, same, "left").select("row", "dirty", fixed.alias("fixed"))
    new = {"text": F.col("fixed"), "n_chars": F.length("fixed").cast("long")}
    return marked.select(
        *(F.when(clean, row[c]).otherwise(new[c]).alias(c) if c in new else row[c].alias(c) for c in docs.columns)
    )
