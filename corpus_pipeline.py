"""The corpus pipeline: documents in, encoded training documents out.

Each stage takes ``(spark, docs, folder)`` and works on all rows that the stage before it kept.
Its result is written as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.bpe import encode_documents
from tidemark.llm.common import stored
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.quality import reject_low_quality
from tidemark.llm.secrets import redact_secrets
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.sources.tables import read_table

STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
