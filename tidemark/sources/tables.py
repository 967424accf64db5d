"""Batch reads of the tables a pipeline works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (a ``<name>.parquet`` file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_history(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch-read the whole history of a layer folder, every file at every depth.

    With a ``schema`` the folder may still be empty or missing and reads as no rows.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        if not is_folder(spark, path):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of the Parquet files already in a layer folder (at any depth).

    Streams should be declared with a schema up front so they can start on an
    empty folder; this reads it from existing files when none is declared.
    """
    return spark.read.option("recursiveFileLookup", "true").parquet(path).schema
