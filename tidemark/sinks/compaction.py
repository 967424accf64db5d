"""Event logs whose old history is compacted, so that a refresh no longer rescans everything.

An event log is a folder of published batches that streams keep adding to. Compaction writes the
log's rows as a version beside it: everything from a cutoff on, and of the older rows the latest
per key. The version lists the batches it covers; readers take the newest version together with
the batches it does not cover. They switch when it is complete, the log itself is never changed,
and a batch that lands meanwhile is neither lost nor read twice.

State rebuilt from a compacted log equals that of the full log now and for any moment from the
cutoff on. Batches that the newest version covers are only needed by streams that start anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.state import LOG_ORDER, latest_per_key
from tidemark.sinks.parquet import current_version, publish_version, read_note, version_number, write_note

# Size of the files that small batches are merged into.
FILE_BYTES = 256 << 20


def compacted(log: DataFrame, key: str, cutoff_ms: int) -> DataFrame:
    """``log`` from the cutoff on, and the latest older row of every key. Deletes count like other rows."""
    old = F.coalesce(F.col("cdc_ts_ms") < cutoff_ms, F.lit(True))
    return log.where(~old).unionByName(latest_per_key(log.where(old), [key], LOG_ORDER))


class CompactedLog:
    """An event-log folder and its compacted versions (in ``_compacted``, which streams do not read)."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.versions = f"{self.folder}/_compacted"

    def _file_system(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _size(self, path: str) -> int:
        fs, p = self._file_system(path)
        return fs.getContentSummary(p).getLength()

    def batches(self) -> list[str]:
        """Names of the log's published batches."""
        fs, p = self._file_system(self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return [n for n in names if n[0] not in "_."]

    def _covered(self) -> dict:
        version = current_version(self.spark, self.versions)
        return {"batches": [], "cutoff_ms": None, "bytes": 0} if version is None else read_note(self.spark, f"{version}/_covers.json")

    def _read(self, batches: list[str]) -> DataFrame:
        version = current_version(self.spark, self.versions)
        paths = [f"{self.folder}/{b}" for b in batches] + ([version] if version else [])
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def read(self) -> DataFrame:
        """The newest version and every batch that it does not cover."""
        covered = set(self._covered()["batches"])
        return self._read([b for b in self.batches() if b not in covered])

    def compact(self, key: str, cutoff_ms: int) -> bool:
        """Write the log as it stands as the next version, compacted before ``cutoff_ms``.

        A cutoff before that of the newest version counts as the same. Returns False, writing
        nothing, when there is nothing new to compact or another run was first.
        """
        number, covered, batches = version_number(self.spark, self.versions), self._covered(), self.batches()
        new = [b for b in batches if b not in set(covered["batches"])]
        cutoff_ms = max(cutoff_ms, covered["cutoff_ms"] or cutoff_ms)
        if not new and cutoff_ms == covered["cutoff_ms"] or not batches:
            return False
        size = covered["bytes"] + sum(self._size(f"{self.folder}/{b}") for b in new)
        staged = f"{self.versions}/_staging/{uuid.uuid4().hex}"
        rows = compacted(self._read(new), key, cutoff_ms)
        rows.coalesce(-(-size // FILE_BYTES) or 1).write.parquet(staged)
        note = {"batches": sorted({*covered["batches"], *new}), "cutoff_ms": cutoff_ms}
        write_note(self.spark, f"{staged}/_covers.json", {**note, "bytes": self._size(staged)})
        return publish_version(self.spark, staged, self.versions, number)
