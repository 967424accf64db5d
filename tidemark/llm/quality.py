"""Quality rules for documents, with a verdict for each host.

Every document is measured with built-in functions. Failures are added up per host, each
host's failure rate is shrunk towards the corpus by a beta prior fitted to all hosts, and
documents of hosts with a high rate are rejected with the documents that fail themselves.

A document fails with too few words, too many words in repeated passages, too many symbols for
its words or too many lines that repeat an earlier one. ``base_failed`` covers the first two only.

A NULL or empty text has no words and fails. Documents without a host are judged alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import WHITE_SPACE, stored
from tidemark.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
MAX_SYMBOL_PERCENT = 30  # of the number of words
MAX_DUP_LINE_PERCENT = 30
# A single repeated line, such as a heading or a refrain, is no sign of junk in a short text.
MIN_DUP_LINES = 2
MAX_HOST_RATE = 0.5


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of :func:`quality_report` up to ``base_failed``, and ``failed``, added.

    ``n_repeat_words`` counts the words covered by five-word windows that occur twice or
    more. Only documents with such a window sort their windows to find where they lie.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumns({"_words": F.array_remove(F.split(body, WHITE_SPACE), ""), "_lines": lines})
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    df = df.withColumn(
        "_windows",
        F.when(
            F.col("n_words") > WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.col("n_words").cast("int") - (WINDOW - 1)),
                lambda i: F.xxhash64(F.slice(F.col("_words"), i, WINDOW)),
            ),
        ),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(repeats, placed))
    df = df.withColumn("_starts", F.sort_array(_repeated("_sorted")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    # The row number is always positive. It keeps the optimizer from copying all the steps above
    # into a filter on this column, once for every place that mentions them.
    base_failed = base_failed & (F.monotonically_increasing_id() >= 0)
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words")
    dup_lines = (F.col("n_dup_lines") >= MIN_DUP_LINES) & (
        100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("_n_lines")
    )
    df = df.select(
        *docs.columns,
        "n_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered("_starts"), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
    )
    df = df.withColumn("base_failed", base_failed)
    return df.withColumn("failed", F.col("base_failed") | symbols | dup_lines).drop("_n_lines")


def _repeated(windows: str) -> Column:
    """Starts of the windows that equal a neighbour in sorted order."""
    w = F.col(windows)
    marked = F.transform(
        w,
        lambda x, k: F.when(
            (F.get(w, k - 1)["x"] == x["x"]) | (F.get(w, k + 1)["x"] == x["x"]), x["i"]
        ),
    )
    return F.array_compact(marked)


def _covered(starts: str) -> Column:
    """Words under windows that begin at the sorted ``starts``."""
    s = F.col(starts)
    steps = F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.get(s, k + 1) - x))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def host_verdicts(measures: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and ``rejected``.

    The prior's mean and weight follow from the mean and variance of all hosts' rates, so a
    host with few documents stays near the corpus and one with many keeps its own rate.
    """
    hosts = stored(
        measures.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")),
        "host-failures",
    )
    a, b = beta_prior(hosts)
    rate = (F.col("n_failed") + a) / (F.col("n_docs") + a + b)
    return hosts.withColumn("rate", rate).withColumn("rejected", rate > max_rate)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Moment estimates of a beta distribution of the hosts' failure rates.

    The weight stays between 2 and 1000 documents, which also covers a single host and
    hosts with equal rates; without hosts the prior is uniform.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, var = hosts.agg(F.sum("n_failed") / F.sum("n_docs"), F.var_pop(rate)).first()
    if mean is None:
        return 1.0, 1.0
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    weight = min(max(mean * (1 - mean) / var - 1 if var else 1000.0, 2.0), 1000.0)
    return mean * weight, (1 - mean) * weight


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, the measures and ``kept`` for every document."""
    rows = stored(measured(docs.select("doc_id", "text", host)).drop("text"), "quality-measures")
    bad = stored(host_verdicts(rows, host).filter("rejected").select(F.col("host"), "rejected"), "bad-hosts")
    return (
        rows.join(bad, rows[host] == bad["host"], "left")
        .withColumn("kept", ~F.col("failed") & F.col("rejected").isNull())
        .drop("failed", "rejected", "host")
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judged(docs).drop("source")


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents that pass the rules, on hosts that pass them too."""
    # Kept together, the documents' own columns never meet the measures' names.
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text", "source")
    rows = stored(measured(whole).select("row", "source", "failed"), "judged-documents")
    bad = stored(host_verdicts(rows).filter("rejected").select("host"), "bad-hosts")
    return rows.filter(~F.col("failed")).join(bad, rows["source"] == bad["host"], "left_anti").select("row.*")
