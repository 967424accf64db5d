"""Jobs over the raw capture topic (the ``change_messages`` table of a table folder).

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.wire import decimal_is_valid, decode_date, decode_decimal, decode_timestamp
from tidemark.operators import audit, envelope
from tidemark.operators.asof import as_of, covered_by
from tidemark.operators.history import most_changed
from tidemark.operators.quality import cut_to_widths, reconcile
from tidemark.operators.state import (
    conform,
    current_state,
    earliest_per_key,
    latest_per_key,
    live_rows,
    mark_deletes,
)
from tidemark.sinks.parquet import read_current, replace_table
from tidemark.plans.sqltext import (
    EVENT_COLUMNS,
    ROW,
    ROW_LIST,
    classified_records,
    decoded,
    image_field,
    state_of,
    wire_decimal,
    wire_decimal_valid,
)
from tidemark.plans.sqltext import topic_events as sql_topic_events
from tidemark.session import ensure_checkpoint_dir, new_work_dir
from tidemark.sources.tables import read_table
from tidemark.spec import EMP, EMP_AUDIT, EMP_AUDIT_TOPIC, EMP_INCLUDE, EMP_TOPIC

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
# Order of topic events of one key: capture time, log position, then topic position.
TOPIC_ORDER = ("cdc_ts_ms", "cdc_lsn", "offset", "partition")

# The audited action that must come before a salary change.
REVIEW_ACTION = "SALARY_REVIEW"


def records(spark: SparkSession, root: str) -> DataFrame:
    """The landed capture-topic records, every topic, as the message bus delivered them."""
    return read_table(spark, root, "change_messages")


def parsed_records(spark: SparkSession, root: str) -> DataFrame:
    """Non-tombstone records of the employee topic, parsed once and classified, one per position."""
    topic = envelope.drop_tombstones(envelope.select_topic(records(spark, root), EMP_TOPIC))
    return envelope.parsed_positions(envelope.spread(topic), EMP)


def topic_events(spark: SparkSession, root: str, image: str = "coalesce") -> DataFrame:
    """Decoded events of the employee topic, one per record position."""
    return envelope.decoded_events(
        parsed_records(spark, root), EMP, image, keep=(*envelope.POSITION, "timestamp")
    )


def audit_actions(spark: SparkSession, root: str) -> DataFrame:
    """Actions of the audit topic with their capture time and log position; one delivered again counts once."""
    raw = envelope.drop_tombstones(envelope.select_topic(records(spark, root), EMP_AUDIT_TOPIC))
    parsed = envelope.parsed_positions(envelope.spread(raw), EMP_AUDIT)
    made = parsed.where(F.col("payload.after").isNotNull())
    actions = envelope.decoded_events(made, EMP_AUDIT, "row").where("cdc_op = 'c'")
    first = earliest_per_key(actions, [EMP_AUDIT.key], ["cdc_ts_ms", "offset", "partition"])
    return first.select(*EMP_AUDIT.columns, F.col("cdc_ts_ms").alias("ts_ms"), F.col("cdc_lsn").alias("lsn"))


def audit_actions_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every audited action with its employee's department, title and salary at that moment."""
    events = mark_deletes(topic_events(spark, root))
    take = ["dept_name", "designation", "salary", "is_deleted"]
    actions = as_of(audit_actions(spark, root), events, EMP.key, "ts_ms", TOPIC_ORDER, take)
    return actions.drop("ts_ms", "lsn")


def drop_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Every record whose value is not NULL, unchanged (repeated records stay repeated)."""
    return envelope.drop_tombstones(records(spark, root)).select(*RECORD_COLUMNS)


def parse_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Typed envelope fields of every record of the employee topic."""
    return envelope.envelope_fields(parsed_records(spark, root), EMP)


def table_include_filter(spark: SparkSession, root: str) -> DataFrame:
    """Positions of the records, on any topic, that carry changes of the captured tables."""
    parsed = envelope.parsed_positions(envelope.spread(envelope.drop_tombstones(records(spark, root))), EMP)
    return envelope.select_tables(parsed, EMP_INCLUDE).select("topic", "partition", "offset")


def change_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Operation, capture time and log position of every parseable record."""
    parsed = parsed_records(spark, root).where(F.col("payload").isNotNull())
    return envelope.change_metadata(parsed)


def _flatten(spark: SparkSession, root: str, image: str) -> DataFrame:
    events = envelope.decoded_events(parsed_records(spark, root), EMP, image, ("partition", "offset"))
    return events.select("partition", "offset", *EMP.columns)


def flatten_coalesce(spark: SparkSession, root: str) -> DataFrame:
    """Decoded rows whose fields fall back one by one from the after to the before image."""
    return _flatten(spark, root, "coalesce")


def flatten_row_image(spark: SparkSession, root: str) -> DataFrame:
    """Decoded rows taken whole from the after image, or the before image for deletes."""
    return _flatten(spark, root, "row")


def _image_values(spark: SparkSession, root: str, field: str) -> DataFrame:
    parsed = parsed_records(spark, root).where(F.col("payload").isNotNull())
    both = F.array(F.col(f"payload.before.{field}"), F.col(f"payload.after.{field}"))
    return (
        parsed.select(F.explode(both).alias("wire"))
        .where(F.col("wire").isNotNull())
        .distinct()
    )


def decode_decimal_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct wire salary with its decoded value and whether it decodes."""
    wire = F.col("wire")
    return _image_values(spark, root, "salary").where(wire != F.lit(envelope.UNREADABLE)).select(
        "wire", decode_decimal(wire).alias("salary"), decimal_is_valid(wire).alias("valid")
    )


def decode_date_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct wire hire date with its decoded date."""
    return _image_values(spark, root, "hire_date").select(
        "wire", decode_date(F.col("wire")).alias("hire_date")
    )


def decode_timestamp_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct wire update time with its decoded timestamp."""
    return _image_values(spark, root, "updated_at").select(
        "wire", decode_timestamp(F.col("wire")).alias("updated_at")
    )


def bronze_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records of the employee topic that cannot become events, each with its reason."""
    rejects = envelope.rejected_records(parsed_records(spark, root))
    return rejects.select("partition", "offset", "reason", "value")


def rejects_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records of the employee topic per day and reason, to watch decoding failures."""
    rejected = parsed_records(spark, root).where(F.col("reason").isNotNull())
    return audit.daily_rejects(rejected)


def bronze_events(spark: SparkSession, root: str) -> DataFrame:
    """The event log's rows: one decoded event per record position of the employee topic."""
    return topic_events(spark, root).select(*EMP.event_schema.names)


def dedupe_redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """One event per distinct change; the copy at the smallest topic position wins."""
    events = topic_events(spark, root)
    keys = [EMP.key, "cdc_op", "cdc_ts_ms", "cdc_lsn"]
    return earliest_per_key(events, keys, ["partition", "offset"]).select(
        *EMP.event_schema.names
    )


def _kept_updates(spark: SparkSession, root: str) -> DataFrame:
    parsed = parsed_records(spark, root)
    return parsed.where(F.col("reason").isNull() & (F.col("payload.op") == F.lit("u")))


def salary_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Updates that changed the salary, with old and new value and the change in percent."""
    changes = audit.measure_changes(_kept_updates(spark, root), EMP)
    keys = [EMP.key, "cdc_ts_ms", "cdc_lsn"]
    return earliest_per_key(changes, keys, ["offset", "partition"]).drop("partition", "offset")


def salary_review_check(spark: SparkSession, root: str) -> DataFrame:
    """Every salary change with the salary reviews on record since the employee's previous one.

    A change without reviews was made without the review that internal rules ask for.  Changes
    and reviews are parsed once into narrow tables, since finding pairs reads them several times.
    """
    ensure_checkpoint_dir(spark)
    changes = salary_change_events(spark, root).drop("pct_change").checkpoint()
    reviews = audit_actions(spark, root).where(F.col("action") == REVIEW_ACTION)
    reviews = reviews.select(EMP.key, F.col("ts_ms").alias("cdc_ts_ms"), F.col("lsn").alias("cdc_lsn"), "audit_id").checkpoint()
    found = covered_by(changes, reviews, EMP.key, ["cdc_ts_ms", "cdc_lsn"], "audit_id", "reviews")
    return found.select(*changes.columns, "reviews", "audit_id")


def changed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per update with both images, the row fields it actually changed."""
    updates = _kept_updates(spark, root).where(
        F.col("payload.before").isNotNull() & F.col("payload.after").isNotNull()
    )
    keys = [EMP.key, "cdc_ts_ms", "cdc_lsn"]
    changed = audit.changed_fields(updates, EMP)
    return earliest_per_key(changed, keys, ["offset", "partition"]).drop("partition", "offset")


def unknown_row_fields(spark: SparkSession, root: str) -> DataFrame:
    """Image members missing from the declared row schema, which decoding drops."""
    topic = envelope.drop_tombstones(envelope.select_topic(records(spark, root), EMP_TOPIC))
    return audit.unknown_fields(envelope.spread(topic), EMP)


def delete_tombstone_check(spark: SparkSession, root: str) -> DataFrame:
    """Deletes without their tombstone and tombstones without a delete.

    The records are parsed once into a narrow table (position, key, tombstone
    and delete flags) that is checkpointed to the shared folder, because the
    neighbour scans read it several times.
    """
    topic = envelope.spread(envelope.select_topic(records(spark, root), EMP_TOPIC))
    parsed = envelope.parse_envelope(topic, EMP)
    narrow = parsed.select(
        "partition",
        "offset",
        "key",
        F.col("value").isNull().alias("is_tombstone"),
        F.col("payload.op").eqNullSafe(F.lit("d")).alias("is_delete"),
    )
    ensure_checkpoint_dir(spark)
    positions = envelope.distinct_records(narrow, ("partition", "offset")).checkpoint(eager=True)
    return audit.delete_tombstone_pairs(positions)


def offset_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets per topic partition."""
    return audit.offset_gaps(records(spark, root))


def capture_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly capture and delivery lag of the employee topic's changes."""
    parsed = parsed_records(spark, root).where(F.col("reason").isNull())
    narrow = parsed.select(
        F.col("payload.op").alias("op"),
        F.col("payload.ts_ms").alias("ts_ms"),
        F.col("payload.source.ts_ms").alias("source_ts_ms"),
        "timestamp",
    )
    return audit.capture_lag(narrow)


def most_changed_employees(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The employees with the most distinct changes on the topic."""
    return most_changed(topic_events(spark, root), EMP, top)


def _latest_export(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    exports = read_table(spark, root, "emp_exports")
    if export_date is None:
        export_date = exports.agg(F.max("export_date")).first()[0]
    day = exports.where(F.col("export_date") == F.lit(export_date)).drop("export_date")
    return conform(day.dropDuplicates(), EMP.row)


def state_reconciliation(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Keys where the state rebuilt from the topic disagrees with a full export (latest by default)."""
    state = latest_per_key(topic_events(spark, root), [EMP.key], TOPIC_ORDER)
    live = state.where(~F.col("cdc_op").eqNullSafe(F.lit("d"))).select(*EMP.columns)
    export = _latest_export(spark, root, export_date)
    return reconcile(live, export, EMP, "missing_in_state", "missing_in_export")


def resnapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the topic's opening snapshot disagrees with the warehouse state before it."""
    snaps = topic_events(spark, root).where(F.col("cdc_op") == F.lit("r"))
    snapshot = earliest_per_key(snaps, [EMP.key], ["offset", "partition"]).select(*EMP.columns)
    snapshot = cut_to_widths(snapshot, EMP.warehouse_widths)
    log = read_table(spark, root, "bronze_history")
    warehouse = live_rows(current_state(log, EMP)).select(*EMP.columns)
    return reconcile(snapshot, warehouse, EMP, "missing_in_snapshot", "missing_in_warehouse")


def warehouse_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current state rebuilt from the state dump, the warehouse event log and the topic.

    Written as a new version of ``target`` (a fresh work folder by default);
    earlier versions stay readable.
    """
    log = read_table(spark, root, "bronze_history")
    dump = read_table(spark, root, "silver_state")
    cols = EMP.state_schema.names
    from_log = mark_deletes(log).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in EMP.state_schema.fields],
        F.lit(1).alias("_event"),
        F.lit(0).alias("_src"),
        F.col("bronze_id").alias("_pos"),
    )
    topic = topic_events(spark, root)
    from_topic = mark_deletes(topic).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in EMP.state_schema.fields],
        F.lit(1).alias("_event"),
        F.lit(1).alias("_src"),
        F.col("offset").alias("_pos"),
    )
    old = conform(dump, EMP.state_schema).select(
        *cols,
        F.lit(0).alias("_event"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("bigint").alias("_pos"),
    )
    everything = old.unionByName(from_log).unionByName(from_topic)
    order = ["_event", "cdc_ts_ms", "cdc_lsn", "_src", "_pos"]
    state = conform(latest_per_key(everything, [EMP.key], order), EMP.state_schema)
    target = target or new_work_dir(spark, "state")
    replace_table(state, target)
    return read_current(spark, target)


DROP_TOMBSTONES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM change_messages
WHERE value IS NOT NULL"""

OFFSET_GAP_CHECK_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_messages)
) WHERE nxt > "offset" + 1"""

BRONZE_REJECTS_SQL = f"""
SELECT "partition", "offset", reason, value FROM ({classified_records()}) WHERE reason IS NOT NULL"""

PARSE_ENVELOPE_SQL = f"""
SELECT "partition", "offset", payload_ok AS parsed,
       CASE WHEN payload_ok THEN op END AS op, CASE WHEN payload_ok THEN ts_ms END AS ts_ms,
       CASE WHEN payload_ok THEN lsn END AS lsn, CASE WHEN payload_ok THEN src_schema END AS src_schema,
       CASE WHEN payload_ok THEN src_table END AS src_table,
       CASE WHEN payload_ok THEN has_before END AS has_before,
       CASE WHEN payload_ok THEN has_after END AS has_after,
       CASE WHEN payload_ok THEN img_key END AS emp_id
FROM ({classified_records()})"""

CHANGE_METADATA_SQL = f"""
SELECT "partition", "offset", op AS cdc_op, ts_ms AS cdc_ts_ms, lsn AS cdc_lsn
FROM ({classified_records()}) WHERE payload_ok"""

TABLE_INCLUDE_FILTER_SQL = f"""
SELECT topic, "partition", "offset" FROM ({classified_records("TRUE")})
WHERE payload_ok AND src_schema || '.' || src_table IN ({", ".join(repr(x) for x in EMP_INCLUDE)})"""

FLATTEN_COALESCE_SQL = f"""
SELECT "partition", "offset", emp_id, {ROW_LIST} FROM ({sql_topic_events("coalesce")})"""

FLATTEN_ROW_IMAGE_SQL = f"""
SELECT "partition", "offset", emp_id, {ROW_LIST} FROM ({sql_topic_events("row")})"""


def _wire_values(name: str) -> str:
    return f"""
SELECT DISTINCT wire FROM (
  SELECT {image_field('before', name)} AS wire FROM ({classified_records()}) WHERE payload_ok
  UNION ALL
  SELECT {image_field('after', name)} FROM ({classified_records()}) WHERE payload_ok
) WHERE wire IS NOT NULL"""


DECODE_DECIMAL_SQL = f"""
SELECT wire, {wire_decimal('wire')} AS salary, {wire_decimal_valid('wire')} AS valid
FROM ({_wire_values('salary')})"""

DECODE_DATE_SQL = f"""
SELECT wire, {decoded('hire_date', 'wire')} AS hire_date FROM ({_wire_values('hire_date')})"""

DECODE_TIMESTAMP_SQL = f"""
SELECT wire, {decoded('updated_at', 'wire')} AS updated_at FROM ({_wire_values('updated_at')})"""

BRONZE_EVENTS_SQL = f"SELECT {EVENT_COLUMNS} FROM ({sql_topic_events()})"

DEDUPE_REDELIVERED_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS} FROM ({sql_topic_events()})
QUALIFY row_number() OVER (
  PARTITION BY emp_id, cdc_op, cdc_ts_ms, cdc_lsn ORDER BY "partition", "offset") = 1"""

_UPDATES = f"""
SELECT * FROM ({classified_records()}) WHERE reason IS NULL AND op = 'u'"""

SALARY_CHANGE_EVENTS_SQL = f"""
SELECT emp_id, cdc_ts_ms, cdc_lsn, old_salary, new_salary,
       CASE WHEN old_salary <> 0 THEN (CAST(new_salary AS DOUBLE) - CAST(old_salary AS DOUBLE))
            / CAST(old_salary AS DOUBLE) * 100.0 END AS pct_change
FROM (
  SELECT coalesce({image_field('after', 'emp_id')}, {image_field('before', 'emp_id')}) AS emp_id,
         ts_ms AS cdc_ts_ms, lsn AS cdc_lsn, "offset", "partition",
         {decoded('salary', image_field('before', 'salary'))} AS old_salary,
         {decoded('salary', image_field('after', 'salary'))} AS new_salary
  FROM ({_UPDATES})
) WHERE old_salary IS NOT NULL AND new_salary IS NOT NULL AND old_salary <> new_salary
QUALIFY row_number() OVER (PARTITION BY emp_id, cdc_ts_ms, cdc_lsn ORDER BY "offset", "partition") = 1"""

_CHANGED = ", ".join(
    f"CASE WHEN {decoded(c, image_field('before', c))} IS DISTINCT FROM "
    f"{decoded(c, image_field('after', c))} THEN '{c}' END"
    for c in sorted(ROW)
)

CHANGED_FIELDS_SQL = f"""
SELECT coalesce({image_field('after', 'emp_id')}, {image_field('before', 'emp_id')}) AS emp_id,
       ts_ms AS cdc_ts_ms, lsn AS cdc_lsn, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
FROM ({_UPDATES}) WHERE has_before AND has_after
QUALIFY row_number() OVER (
  PARTITION BY coalesce({image_field('after', 'emp_id')}, {image_field('before', 'emp_id')}), ts_ms, lsn
  ORDER BY "offset", "partition") = 1"""

MOST_CHANGED_EMPLOYEES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY changes DESC, emp_id) AS INTEGER) AS rank, emp_id, changes
FROM (
  SELECT emp_id, count(*) AS changes
  FROM (SELECT DISTINCT emp_id, cdc_op, cdc_ts_ms, cdc_lsn FROM ({sql_topic_events()}))
  GROUP BY emp_id ORDER BY changes DESC, emp_id LIMIT 20
)"""

_TOPIC_STATE = f"""
SELECT * FROM ({sql_topic_events()})
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY cdc_ts_ms DESC NULLS LAST,
  cdc_lsn DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1"""


def _reconcile(left: str, right: str, missing_left: str, missing_right: str) -> str:
    names = ", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in sorted(ROW))
    diff = f"list_filter([{names}], lambda x: x IS NOT NULL)"
    return f"""
SELECT * FROM (
  SELECT CAST(coalesce(l.emp_id, r.emp_id) AS INTEGER) AS emp_id,
         CASE WHEN r.emp_id IS NULL THEN '{missing_right}' WHEN l.emp_id IS NULL THEN '{missing_left}'
              WHEN len({diff}) > 0 THEN 'different' END AS kind,
         CASE WHEN r.emp_id IS NOT NULL AND l.emp_id IS NOT NULL THEN {diff}
              ELSE CAST([] AS VARCHAR[]) END AS columns
  FROM ({left}) l FULL OUTER JOIN ({right}) r ON l.emp_id = r.emp_id
) WHERE kind IS NOT NULL"""


STATE_RECONCILIATION_SQL = _reconcile(
    f"SELECT * FROM ({_TOPIC_STATE}) WHERE cdc_op IS DISTINCT FROM 'd'",
    "SELECT DISTINCT * FROM emp_exports WHERE export_date = (SELECT max(export_date) FROM emp_exports)",
    "missing_in_state",
    "missing_in_export",
)

_CUT = ", ".join(
    f"substr({c}, 1, {EMP.warehouse_widths[c]}) AS {c}" if c in EMP.warehouse_widths else c
    for c in ("emp_id",) + ROW
)

RESNAPSHOT_RECONCILIATION_SQL = _reconcile(
    f"""SELECT {_CUT} FROM ({sql_topic_events()}) WHERE cdc_op = 'r'
        QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY "offset", "partition") = 1""",
    f"SELECT * FROM ({state_of()}) WHERE NOT is_deleted",
    "missing_in_snapshot",
    "missing_in_warehouse",
)

CAPTURE_LAG_SUMMARY_SQL = f"""
SELECT date_trunc('hour', make_timestamp(source_ts_ms * 1000)) AS hour, count(*) AS records,
       CAST(avg(ts_ms - source_ts_ms) AS DOUBLE) AS avg_capture_ms, max(ts_ms - source_ts_ms) AS max_capture_ms,
       CAST(avg(epoch_ms("timestamp") - ts_ms) AS DOUBLE) AS avg_delivery_ms,
       max(epoch_ms("timestamp") - ts_ms) AS max_delivery_ms
FROM ({classified_records()})
WHERE reason IS NULL AND op <> 'r' AND source_ts_ms IS NOT NULL
GROUP BY 1"""

DELETE_TOMBSTONE_CHECK_SQL = f"""
WITH p AS (
  SELECT "partition", "offset", key, value IS NULL AS is_tomb,
         coalesce(payload_ok AND op = 'd', false) AS is_del
  FROM ({classified_records()})
  UNION ALL
  SELECT DISTINCT "partition", "offset", key, TRUE, FALSE FROM change_messages
  WHERE topic = '{EMP_TOPIC}' AND value IS NULL
), w AS (
  SELECT *, lead(is_tomb) OVER (PARTITION BY "partition", key ORDER BY "offset") AS next_tomb,
            lag(is_del) OVER (PARTITION BY "partition", key ORDER BY "offset") AS prev_del
  FROM p
)
SELECT "partition", "offset", 'delete_without_tombstone' AS kind, decode(key) AS key
FROM w WHERE is_del AND NOT coalesce(next_tomb, false)
UNION ALL
SELECT "partition", "offset", 'tombstone_without_delete', decode(key)
FROM w WHERE is_tomb AND NOT coalesce(prev_del, false)"""

_DECLARED = ", ".join(repr(c) for c in EMP.columns)

UNKNOWN_ROW_FIELDS_SQL = f"""
SELECT field, count(*) AS records, min(ts_ms) AS first_ts_ms FROM (
  SELECT ts_ms, unnest(list_distinct(
    (CASE WHEN has_before THEN json_keys(j, '$.payload.before') ELSE [] END) ||
    (CASE WHEN has_after THEN json_keys(j, '$.payload.after') ELSE [] END))) AS field
  FROM ({classified_records()}) WHERE payload_ok
) WHERE field NOT IN ({_DECLARED}) GROUP BY field"""

WAREHOUSE_BACKFILL_SQL = f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST}, is_deleted, last_cdc_op, cdc_ts_ms, cdc_lsn
FROM (
  SELECT emp_id, {ROW_LIST}, is_deleted, last_cdc_op, CAST(NULL AS BIGINT) AS cdc_ts_ms,
         CAST(NULL AS BIGINT) AS cdc_lsn, 0 AS ev, 0 AS src, CAST(NULL AS BIGINT) AS pos
  FROM silver_state
  UNION ALL
  SELECT emp_id, {ROW_LIST}, cdc_op IS NOT DISTINCT FROM 'd', cdc_op, cdc_ts_ms, cdc_lsn, 1, 0, bronze_id
  FROM bronze_history
  UNION ALL
  SELECT emp_id, {ROW_LIST}, cdc_op IS NOT DISTINCT FROM 'd', cdc_op, cdc_ts_ms, cdc_lsn, 1, 1, "offset"
  FROM ({sql_topic_events()})
)
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY ev DESC, cdc_ts_ms DESC NULLS LAST,
  cdc_lsn DESC NULLS LAST, src DESC, pos DESC) = 1"""

REJECTS_DAILY_SUMMARY_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day, reason, count(*) AS records
FROM ({classified_records()}) WHERE reason IS NOT NULL GROUP BY ALL"""

AUDIT_ACTIONS_AS_OF_SQL = f"""
WITH actions AS (
  SELECT * FROM (
    SELECT CAST(json_extract_string(j, '$.payload.after.audit_id') AS BIGINT) AS audit_id,
           CAST(json_extract_string(j, '$.payload.after.emp_id') AS INTEGER) AS emp_id,
           json_extract_string(j, '$.payload.after.action') AS action,
           make_timestamp(CAST(json_extract_string(j, '$.payload.after.noted_at') AS BIGINT)) AS noted_at, ts_ms
    FROM ({classified_records("topic = 'hrcdc.public.emp_audit'")})
    WHERE payload_ok AND has_after AND op = 'c' AND ts_ms IS NOT NULL
  ) WHERE audit_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY ts_ms) = 1
)
SELECT audit_id, a.emp_id, action, noted_at, dept_name, designation, salary,
       CASE WHEN cdc_ts_ms IS NOT NULL THEN cdc_op = 'd' END AS is_deleted
FROM actions a LEFT JOIN ({sql_topic_events()}) e ON e.emp_id = a.emp_id AND e.cdc_ts_ms <= a.ts_ms
QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY cdc_ts_ms DESC NULLS LAST,
  cdc_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST) = 1"""

SALARY_REVIEW_CHECK_SQL = f"""
WITH changes AS (SELECT *, row_number() OVER () AS id FROM ({SALARY_CHANGE_EVENTS_SQL})),
reviews AS (
  SELECT * FROM (
    SELECT CAST(json_extract_string(j, '$.payload.after.audit_id') AS BIGINT) AS audit_id,
           CAST(json_extract_string(j, '$.payload.after.emp_id') AS INTEGER) AS emp_id,
           json_extract_string(j, '$.payload.after.action') AS action, ts_ms, coalesce(lsn, -1) AS lsn
    FROM ({classified_records("topic = 'hrcdc.public.emp_audit'")})
    WHERE payload_ok AND has_after AND op = 'c' AND ts_ms IS NOT NULL
  ) WHERE audit_id IS NOT NULL AND action = '{REVIEW_ACTION}'
  QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY ts_ms) = 1
),
covered AS (
  SELECT c.id, r.audit_id, r.ts_ms, r.lsn FROM reviews r JOIN changes c ON c.emp_id = r.emp_id
    AND (c.cdc_ts_ms > r.ts_ms OR (c.cdc_ts_ms = r.ts_ms AND coalesce(c.cdc_lsn, -1) >= r.lsn))
  QUALIFY row_number() OVER (PARTITION BY r.audit_id ORDER BY c.cdc_ts_ms, coalesce(c.cdc_lsn, -1)) = 1
)
SELECT emp_id, cdc_ts_ms, cdc_lsn, old_salary, new_salary,
       (SELECT count(*) FROM covered v WHERE v.id = c.id) AS reviews, l.audit_id
FROM changes c LEFT JOIN (
  SELECT id, audit_id FROM covered
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC, audit_id DESC) = 1
) l ON l.id = c.id"""
