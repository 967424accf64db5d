"""Pieces shared by the DuckDB reference statements of the jobs.

The statements run over the tables registered as views under their names and
state, independently of Spark, what each job returns; the tests compare the two.
"""

from __future__ import annotations

# The ten non-key row columns of the employee table, in table order.
ROW = (
    "first_name",
    "last_name",
    "dept_name",
    "city_location",
    "designation",
    "salary",
    "hire_date",
    "status",
    "email",
    "updated_at",
)

ROW_LIST = ", ".join(ROW)

# Latest first, NULLs lowest, for the event log's order (time, position, id).
LOG_DESC = "cdc_ts_ms DESC NULLS LAST, cdc_lsn DESC NULLS LAST, bronze_id DESC NULLS LAST"
LOG_ASC = "cdc_ts_ms ASC NULLS FIRST, cdc_lsn ASC NULLS FIRST, bronze_id ASC NULLS FIRST"

# UTC day of an epoch-millisecond column, in exact integer arithmetic.
def utc_day(col: str = "cdc_ts_ms") -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400000) AS INTEGER))"


def differs(left: str, right: str, cols=ROW + ("is_deleted", "last_cdc_op")) -> str:
    return "(" + " OR ".join(f"{left}.{c} IS DISTINCT FROM {right}.{c}" for c in cols) + ")"


def summary_over(live: str, by: str = "") -> str:
    """Headcount and salary statistics per department of the relation ``live``.

    The mean is rounded half away from zero to 6 and then 2 decimals in exact
    integer arithmetic on cents.
    """
    keys = f"{by}, dept_name" if by else "dept_name"
    return f"""
SELECT {keys}, headcount,
       CASE WHEN n = 0 THEN NULL ELSE CAST(
         sign(q6) * ((2 * abs(q6) + 10000) // 20000) * 0.01 AS DECIMAL(11, 2)) END AS avg_salary,
       min_salary, max_salary
FROM (
  SELECT *, CASE WHEN n = 0 THEN 0 ELSE
           sign(micro) * ((2 * abs(micro) + n) // (2 * n)) END AS q6
  FROM (
    SELECT {keys}, count(*) AS headcount, count(salary) AS n,
           CAST(coalesce(sum(salary), 0) * 100 AS HUGEINT) * 10000 AS micro,
           min(salary) AS min_salary, max(salary) AS max_salary
    FROM {live} GROUP BY {keys}
  )
)"""


def state_of(source: str = "bronze_history", where: str = "") -> str:
    """Latest row per key of the event log, in the state layout."""
    cond = f"WHERE {where}" if where else ""
    return f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST},
       cdc_op IS NOT DISTINCT FROM 'd' AS is_deleted, cdc_op AS last_cdc_op, cdc_ts_ms, cdc_lsn
FROM {source} {cond}
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY {LOG_DESC}) = 1"""


def merged_state(guard: bool, stamp: bool = False, dump: bool = True) -> str:
    """Final state after merging every batch of the event log into the state dump."""
    batch_order = "" if guard else "ingested_at DESC NULLS LAST, "
    stamp_ev = ", ingested_at AS last_synced_at" if stamp else ""
    stamp_dump = ", last_synced_at" if stamp else ""
    dump_rows = (
        f"""
  UNION ALL
  SELECT emp_id, {ROW_LIST}, is_deleted, last_cdc_op, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
         0, CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS BIGINT){stamp_dump}
  FROM silver_state"""
        if dump
        else ""
    )
    return f"""
SELECT CAST(emp_id AS INTEGER) AS emp_id, {ROW_LIST}, is_deleted, last_cdc_op, cdc_ts_ms, cdc_lsn
       {', last_synced_at' if stamp else ''}
FROM (
  SELECT emp_id, {ROW_LIST}, cdc_op IS NOT DISTINCT FROM 'd' AS is_deleted, cdc_op AS last_cdc_op,
         cdc_ts_ms, cdc_lsn, 1 AS origin, ingested_at, bronze_id{stamp_ev}
  FROM bronze_history{dump_rows}
)
QUALIFY row_number() OVER (
  PARTITION BY emp_id ORDER BY origin DESC, {batch_order}{LOG_DESC}) = 1"""


def distinct_changes(where: str = "") -> str:
    """One row per distinct change of the event log, the first load kept."""
    cond = f"WHERE {where}" if where else ""
    return f"""
SELECT * FROM bronze_history {cond}
QUALIFY row_number() OVER (
  PARTITION BY emp_id, cdc_op, cdc_ts_ms, cdc_lsn ORDER BY bronze_id) = 1"""


# Standard padded base64, as the wire decimal must be.
_B64 = "^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def wire_unscaled(s: str) -> str:
    """Signed integer of a base64 two's-complement string of 1 to 8 bytes, else NULL."""
    b = f"try(from_base64({s}))"
    n = f"octet_length({b})"
    u = f"CAST(('0x' || hex({b})) AS HUGEINT)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_B64}') AND length({s}) <= 12 "
        f"AND {n} BETWEEN 1 AND 8 THEN "
        f"CASE WHEN {u} >= (CAST(1 AS HUGEINT) << (8 * {n} - 1)) "
        f"THEN {u} - (CAST(1 AS HUGEINT) << (8 * {n})) ELSE {u} END END)"
    )


def wire_decimal_valid(s: str) -> str:
    return f"coalesce(abs({wire_unscaled(s)}) <= 9999999999, false)"


def wire_decimal(s: str) -> str:
    u = wire_unscaled(s)
    return f"(CASE WHEN abs({u}) <= 9999999999 THEN CAST(CAST({u} AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(10, 2)) END)"


def _long(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '{path}') AS BIGINT) END)"
    )


def _int(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '{path}') AS INTEGER) END)"
    )


def _str(path: str) -> str:
    return f"json_extract_string(j, '{path}')"


# Wire form of each row field: how to read it from an image and decode it.
_WIRE = {
    "emp_id": (_int, None),
    "first_name": (_str, None),
    "last_name": (_str, None),
    "dept_name": (_str, None),
    "city_location": (_str, None),
    "designation": (_str, None),
    "salary": (_str, wire_decimal),
    "hire_date": (_int, lambda x: f"(DATE '1970-01-01' + {x})"),
    "status": (_str, None),
    "email": (_str, None),
    "updated_at": (_long, lambda x: f"make_timestamp({x})"),
}


def image_field(side: str, name: str) -> str:
    read, _ = _WIRE[name]
    return read(f"$.payload.{side}.{name}")


def decoded(name: str, wire: str) -> str:
    _, dec = _WIRE[name]
    return dec(wire) if dec else wire


def classified_records(where: str = "topic = 'hrcdc.public.emp'") -> str:
    """Non-tombstone records, one per position, with their parsed fields and reject reason."""
    after_obj = "json_type(j, '$.payload.after') = 'OBJECT'"
    img_key = f"CASE WHEN {after_obj} THEN {image_field('after', 'emp_id')} ELSE {image_field('before', 'emp_id')} END"
    img_sal = f"CASE WHEN {after_obj} THEN {image_field('after', 'salary')} ELSE {image_field('before', 'salary')} END"
    return f"""
SELECT *,
  CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
       WHEN NOT payload_ok THEN 'no_payload'
       WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
       WHEN ts_ms IS NULL THEN 'no_time'
       WHEN img_key IS NULL THEN 'no_key'
       WHEN img_salary IS NOT NULL AND NOT {wire_decimal_valid('img_salary')} THEN 'bad_salary'
  END AS reason
FROM (
  SELECT *,
    coalesce(json_type(j, '$.payload') = 'OBJECT', false) AS payload_ok,
    CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN {_str('$.payload.op')} END AS op,
    CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN {_long('$.payload.ts_ms')} END AS ts_ms,
    {_long('$.payload.source.lsn')} AS lsn,
    {_long('$.payload.source.ts_ms')} AS source_ts_ms,
    {_str('$.payload.source.schema')} AS src_schema,
    {_str('$.payload.source.table')} AS src_table,
    coalesce(json_type(j, '$.payload.before') = 'OBJECT', false) AS has_before,
    coalesce({after_obj}, false) AS has_after,
    {img_key} AS img_key,
    {img_sal} AS img_salary
  FROM (
    SELECT topic, "partition", "offset", "timestamp", key, value,
           CASE WHEN try(json_valid(try(decode(value)))) THEN try(decode(value)) END AS j
    FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
          FROM change_messages WHERE value IS NOT NULL AND {where})
  )
)"""


def flattened(image: str = "coalesce") -> str:
    """Decoded row columns of a classified record."""
    cols = []
    for name in _WIRE:
        if image == "coalesce":
            wire = f"coalesce({image_field('after', name)}, {image_field('before', name)})"
        else:
            wire = (
                f"CASE WHEN has_after THEN {image_field('after', name)} "
                f"ELSE {image_field('before', name)} END"
            )
        cols.append(f"{decoded(name, wire)} AS {name}")
    return ",\n  ".join(cols)


def topic_events(image: str = "coalesce") -> str:
    """Decoded events of the employee topic, one per position, with their position."""
    return f"""
SELECT topic, "partition", "offset", "timestamp", op AS cdc_op, ts_ms AS cdc_ts_ms, lsn AS cdc_lsn,
  {flattened(image)}
FROM ({classified_records()}) WHERE reason IS NULL"""


EVENT_COLUMNS = "cdc_op, cdc_ts_ms, cdc_lsn, emp_id, " + ROW_LIST
