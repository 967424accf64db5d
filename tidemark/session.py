"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every pipeline session should carry: UTC time, adaptive execution
# (runtime coalescing of small shuffles and splitting of skewed join partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "tidemark", master: str | None = None, conf: dict | None = None):
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh folder of its own, which is then set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` on the file system it names (the cluster's default one without a scheme)."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under :func:`work_root` for one run of ``name``."""
    return make_folder(spark, os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder: the shared work root's ``checkpoints``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = os.path.join(work_root(spark), "checkpoints")
    sc.setCheckpointDir(path)
    return path
