"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, a naive Bayes over hashed
character n-grams, predicts that bit for a text. The language whose codeword loses least against
all predictions wins; each bit weighs as much as it is right on the training documents. If the
runner-up is close, the text is flagged as ambiguous.

The model is counted over all labelled documents in one pass. Its size is the number of buckets
times the number of languages, whatever the size of the corpus. A NULL text, and one without a
letter, is ``und`` with score zero; documents without a language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import stored
from tidemark.sources.tables import read_table

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"

# Languages beyond this many are refused: the model would no longer be small.
MAX_LANGUAGES = 500

# A lead over the runner-up below this part of the winner's score is ambiguous.
CLOSE = 0.05

# Letters read at once, so that a very long text needs little more memory than a short one.
BLOCK = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's character n-grams occur in the whole text."""
    counts = np.zeros(BUCKETS, np.int64)
    lowered = text.lower()
    for at in range(0, len(lowered), BLOCK):
        # Blocks overlap, so that no n-gram is cut; those of the overlap's start count once.
        back = min(at, max(ORDERS) - 1)
        codes = np.frombuffer(lowered[at - back : at + BLOCK].encode("utf-32-le", "replace"), np.uint32)
        rolled = np.zeros(len(codes), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            n = len(codes) - order + 1
            if n <= 0:
                break
            rolled = rolled[:n] * np.uint32(0x9E3779B1) + codes[order - 1 :] + np.uint32(order)
            if order in ORDERS:
                fresh = rolled[max(0, back - order + 1) :]
                counts += np.bincount((fresh ^ (fresh >> 15)) * np.uint32(0x85EBCA6B) >> 17, minlength=BUCKETS)
    return counts


def codewords(n: int) -> np.ndarray:
    """One row of bits per language: all distinct two-way splits for few, random splits for many.

    No bit is the same for all languages or repeats another, so each adds a different question.
    """
    if n <= 5:
        splits = [[code >> i & 1 for i in range(n)] for code in range(1, 1 << (n - 1))] or [[1]]
        return np.array(splits).T
    rng = np.random.default_rng(n)
    length = 8 * int(np.ceil(np.log2(n)))
    tries = (rng.permuted(np.tile(np.arange(n) % 2, (length, 1)), axis=1).T for _ in range(50))
    distance = lambda c: (c[:, None] != c[None]).sum(axis=2)[~np.eye(n, dtype=bool)].min()
    return max(tries, key=distance)


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x buckets: log odds of an n-gram for a one
    trust: np.ndarray  # of each bit

    def margins(self, counts: np.ndarray) -> np.ndarray:
        """Mean log odds per n-gram that each bit is one; the length of a text cancels out."""
        return self.weights @ counts / max(1, counts.sum())

    def decode(self, margins: np.ndarray) -> tuple[str, float, bool]:
        """Language, score and ambiguity by the least weighted logistic loss."""
        signs = 2 * self.codes - 1
        losses = (np.logaddexp(0, -8 * signs * margins) * self.trust).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        odds /= odds.sum()
        first, second = (*np.sort(odds)[::-1], 0.0)[:2]
        return self.languages[int(losses.argmin())], float(first), bool(first - second < CLOSE * first)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model | None:
    """The model of all ``docs`` with a language; None if there are none."""
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            for language, t in zip(frame["lang"], frame["text"]):
                counts = ngram_counts(t)
                total[language] = total[language] + counts if language in total else counts
        for language, counts in total.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": language, "bucket": used, "n": counts[used]})

    counted = labelled.mapInPandas(count, "lang string, bucket int, n long")
    table = stored(counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "ngram-counts")
    languages = [r.lang for r in table.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()]
    if not languages:
        return None
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    rows = table.toPandas()  # at most buckets x languages
    counts = np.zeros((len(languages), BUCKETS))
    counts[rows["lang"].map(languages.index), rows["bucket"]] = rows["n"]
    # Languages count alike, however many documents each has.
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    codes = codewords(len(languages))
    ones = codes.T @ share / np.maximum(codes.sum(axis=0), 1)[:, None]
    zeros = (1 - codes).T @ share / np.maximum((1 - codes).sum(axis=0), 1)[:, None]
    weights = np.log(np.maximum(ones, 1e-12)) - np.log(np.maximum(zeros, 1e-12))
    if len(languages) == 1:
        weights[:] = 0
    return Model(languages, codes, weights.astype("float32"), bit_trust(share, codes, weights))


def bit_trust(share: np.ndarray, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weight of each bit: how far apart its classifier keeps the languages on either side."""
    margins = share @ weights.T
    right = ((2 * codes - 1) * margins).min(axis=0)
    trust = np.maximum(right, 1e-3)
    return trust / trust.sum() * len(trust)


def predicted(text: Column, model: Model | None) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``ambiguous``."""
    kind = (
        T.StructType()
        .add("lang_pred", T.StringType())
        .add("score", T.DoubleType())
        .add("ambiguous", T.BooleanType())
    )

    @F.pandas_udf(kind)
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            if model is None or t is None or not has_letter(t):
                rows.append((UNKNOWN, 0.0, True))
            else:
                rows.append(model.decode(model.margins(ngram_counts(t))))
        return pd.DataFrame(rows, columns=kind.names)

    return predict(text)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id, NULL never."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = train(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", predicted(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", "p.*")
