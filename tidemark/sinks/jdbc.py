"""Warehouse tables over JDBC: event append, batch staging, keyed upsert and reload.

Spark writes rows over JDBC in parallel from the executors.  What plain JDBC
writes cannot do (an upsert, or an append that skips already-written events)
runs as one SQL statement on the driver after the rows are staged, so each
batch becomes visible in one transaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.spec import TableSpec


def _writer(df: DataFrame, url: str, table: str, properties: dict | None, mode: str, **options):
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in {**(properties or {}), **options}.items():
        w = w.option(k, str(v))
    return w


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a warehouse table."""
    _writer(df, url, table, properties, "append").save()


def jdbc_stage(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a staging table's rows, truncating it so its definition is kept."""
    _writer(df, url, table, properties, "overwrite", truncate="true").save()


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Reload a table by truncation, keeping its keys and NOT NULL constraints."""
    _writer(df, url, table, properties, "overwrite", truncate="true").save()


def execute(spark: SparkSession, url: str, statements: Sequence[str], properties=None) -> list[int]:
    """Run SQL statements in one transaction on the driver; returns rows affected by each."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k != "driver":
            props.setProperty(k, str(v))
    if properties and "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        counts = []
        stmt = conn.createStatement()
        for sql in statements:
            counts.append(int(stmt.executeUpdate(sql)))
        conn.commit()
        return counts
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _q(name: str, dialect: str) -> str:
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def upsert_statement(
    target: str,
    staging: str,
    key: str,
    columns: Sequence[str],
    dialect: str = "ansi",
    stamp: str | None = "last_synced_at",
    guard: bool = False,
) -> str:
    """One statement that upserts a staging table into a keyed target.

    New keys are inserted; every listed column of an existing key is overwritten;
    other keys are left alone.  ``stamp`` is set to the current time on written rows.
    ``dialect`` is ``mysql`` (``INSERT ... ON DUPLICATE KEY UPDATE``) or ``ansi``
    (``MERGE``).  With ``guard`` (``MERGE`` only) an existing row is replaced only
    when the staged change is not older by ``(cdc_ts_ms, cdc_lsn)``, NULL lowest.
    """
    def q(c: str) -> str:
        return _q(c, dialect)

    cols = [key, *columns]
    if dialect == "mysql" and guard:
        raise ValueError("guarded upserts need a MERGE statement")
    if dialect == "mysql":
        names = ", ".join(q(c) for c in cols + ([stamp] if stamp else []))
        values = ", ".join(q(c) for c in cols) + (", CURRENT_TIMESTAMP" if stamp else "")
        sets = ", ".join(f"{q(c)} = VALUES({q(c)})" for c in columns)
        if stamp:
            sets += f", {q(stamp)} = CURRENT_TIMESTAMP"
        return (
            f"INSERT INTO {target} ({names}) SELECT {values} FROM {staging} "
            f"ON DUPLICATE KEY UPDATE {sets}"
        )
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns)
    ins_cols = ", ".join(q(c) for c in cols + ([stamp] if stamp else []))
    ins_vals = ", ".join(f"s.{q(c)}" for c in cols) + (", CURRENT_TIMESTAMP" if stamp else "")
    if stamp:
        sets += f", {q(stamp)} = CURRENT_TIMESTAMP"
    ts, lsn = q("cdc_ts_ms"), q("cdc_lsn")
    newer = (
        f" AND (t.{ts} IS NULL OR s.{ts} > t.{ts} OR (s.{ts} = t.{ts} "
        f"AND (t.{lsn} IS NULL OR s.{lsn} >= t.{lsn})))"
        if guard
        else ""
    )
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{q(key)} = s.{q(key)} "
        f"WHEN MATCHED{newer} THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({ins_cols}) VALUES ({ins_vals})"
    )


def insert_unseen_statement(
    target: str, staging: str, key: str, columns: Sequence[str], dialect: str = "ansi"
) -> str:
    """Append staged rows whose ``key`` the target does not hold yet (a replay-safe append)."""
    def q(c: str) -> str:
        return _q(c, dialect)

    cols = ", ".join(q(c) for c in [key, *columns])
    sel = ", ".join(f"s.{q(c)}" for c in [key, *columns])
    return (
        f"INSERT INTO {target} ({cols}) SELECT {sel} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{q(key)} = s.{q(key)})"
    )


def _sql_type(t: T.DataType, width: int | None) -> str:
    if isinstance(t, T.StringType):
        return f"VARCHAR({width or 255})"
    if isinstance(t, T.DecimalType):
        return f"DECIMAL({t.precision},{t.scale})"
    if isinstance(t, T.IntegerType):
        return "INT"
    if isinstance(t, T.LongType):
        return "BIGINT"
    if isinstance(t, T.DateType):
        return "DATE"
    if isinstance(t, T.TimestampType):
        return "TIMESTAMP"
    if isinstance(t, T.BooleanType):
        return "BOOLEAN"
    raise TypeError(f"no SQL type for {t}")


def create_table_statement(
    table: str,
    schema: T.StructType,
    spec: TableSpec,
    key: Sequence[str] = (),
    not_null: Sequence[str] = (),
    dialect: str = "ansi",
) -> str:
    """DDL of a warehouse table from a layer schema, text as wide as in the source so that none is cut."""
    def q(c: str) -> str:
        return _q(c, dialect)

    lines = []
    for f in schema.fields:
        null = " NOT NULL" if (f.name in not_null or f.name in key) else ""
        sql_type = _sql_type(f.dataType, spec.source_widths.get(f.name))
        lines.append(f"{q(f.name)} {sql_type}{null}")
    if key:
        lines.append(f"PRIMARY KEY ({', '.join(q(k) for k in key)})")
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(lines)})"
