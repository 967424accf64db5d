"""Accounts of a running pipeline: where every record went, and how long every change took."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rows import source_position
from tidemark.sinks.parquet import read_log
from tidemark.sinks.warehouse import ParquetWarehouse
from tidemark.spec import TableSpec
from tidemark.streaming.pipeline import Layout, pipeline_summary
from tidemark.streaming.stages import BatchReport

POSITION = ["partition", "offset"]


def record_accounts(spark: SparkSession, landed: DataFrame, spec: TableSpec, topic: str, layout: Layout) -> DataFrame:
    """One row per measure of a pipeline at rest, with its count.

    ``landed`` holds the records that the pipeline was given.  Every position of ``topic`` counts
    once and is a tombstone, an event or a reject, so ``landed = tombstones + events + rejects``;
    a pipeline that lost or repeated a record breaks this sum.
    """
    records = landed.where(F.col("topic") == topic).select(*POSITION, F.col("value").isNull().alias("empty"))
    positions = records.groupBy(*POSITION).agg(F.bool_and("empty").alias("empty"))
    count = F.count(F.lit(1))
    state = ParquetWarehouse(spark, layout.warehouse).read("state", spec.state_schema)
    rejects = read_log(spark, layout.rejects, "partition int, offset bigint")
    parts = [
        positions.agg(count.alias("landed"), F.count_if("empty").alias("tombstones")),
        read_log(spark, layout.events, spec.log_schema).agg(count.alias("events")),
        rejects.agg(count.alias("rejects")),
        state.agg(count.alias("employees")),
        pipeline_summary(spark, layout, spec).agg(
            count.alias("departments"), F.coalesce(F.sum("headcount"), F.lit(0)).alias("headcount")
        ),
    ]
    measures = [
        p.select(F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("rows")) for c in p.columns])))
        for p in parts
    ]
    return reduce(DataFrame.unionByName, measures)


def change_delays(landed: DataFrame, log: DataFrame, report: BatchReport) -> DataFrame:
    """Per event: when its record landed, when the log and the summary had it, and the delay in seconds.

    ``landed`` gives every record's ``partition``, ``offset`` and ``landed_at``; a position that
    landed again counts from its first time.  ``report`` is the one the stages filled.  A summary
    has an event once it was rebuilt for the last part of the event's load.  An event that no
    summary has yet keeps a NULL delay.
    """
    spark = log.sparkSession
    done: dict[int, float] = {}
    for entry in report.rows:
        for load in entry.get("loads", ()):
            done[load] = max(done.get(load, 0.0), entry["finished"].timestamp())
    loads = spark.createDataFrame(
        [(load, round(at * 1_000_000)) for load, at in done.items()], "load bigint, summarized bigint"
    )
    first = landed.groupBy(source_position(F.col("partition"), F.col("offset")).alias("bronze_id")).agg(
        F.min("landed_at").alias("landed_at")
    )
    events = log.withColumn("load", F.unix_micros("ingested_at")).join(loads, "load", "left").join(first, "bronze_id")
    return events.select(
        "bronze_id",
        "landed_at",
        F.col("ingested_at").alias("logged_at"),
        F.timestamp_micros("summarized").alias("summarized_at"),
        ((F.col("summarized") - F.unix_micros("landed_at")) / F.lit(1e6)).alias("delay_seconds"),
    )
