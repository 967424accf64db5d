"""tidemark: change-data-capture pipelines on Spark.

Row-level change events of a source table are decoded into a typed, append-only
event log, reduced to the current state of every key (soft deletes, upserts),
and summarized per group, in batch jobs and Structured Streaming alike.
"""

__version__ = "0.1.0"
