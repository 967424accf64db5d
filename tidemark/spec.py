"""Table specifications: one description of a captured table drives every layer.

A :class:`TableSpec` names the key, the typed row schema and the text limits of
a captured source table.  The wire schema of its change images, the event-log
layout and the current-state layout are all derived from it, so no column list
is written twice.  :data:`EMP` is the employee table this package ships with.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Columns every change event carries in front of the row image.
CHANGE_COLUMNS = ("cdc_op", "cdc_ts_ms", "cdc_lsn")

# Operation codes of a change envelope: snapshot read, insert (create), update, delete.
OPS = ("r", "c", "u", "d")


@dataclass(frozen=True)
class TableSpec:
    """Everything the pipeline needs to know about one captured table.

    ``row`` is the decoded row in source order with the key first.  Decimal,
    date and timestamp columns travel on the wire as base64 text, epoch days
    and epoch microseconds; other columns travel as themselves.
    """

    name: str
    key: str
    row: T.StructType
    source_widths: dict[str, int] = field(default_factory=dict)
    warehouse_widths: dict[str, int] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    group_by: str | None = None
    measure: str | None = None

    def widened(self, *fields: T.StructField) -> TableSpec:
        """The same table after its source gained ``fields``: every layout has them after the old row."""
        return replace(self, row=T.StructType([*self.row.fields, *fields]))

    @property
    def columns(self) -> list[str]:
        """All row columns, key first."""
        return [f.name for f in self.row.fields]

    @property
    def value_columns(self) -> list[str]:
        """Row columns other than the key."""
        return [c for c in self.columns if c != self.key]

    def type_of(self, column: str) -> T.DataType:
        return self.row[column].dataType

    @property
    def wire_row(self) -> T.StructType:
        """Schema of a row image as the change envelope encodes it."""
        fields = []
        for f in self.row.fields:
            t = f.dataType
            if isinstance(t, T.DecimalType):
                t = T.StringType()
            elif isinstance(t, T.DateType):
                t = T.IntegerType()
            elif isinstance(t, T.TimestampType):
                t = T.LongType()
            fields.append(T.StructField(f.name, t))
        return T.StructType(fields)

    @property
    def event_schema(self) -> T.StructType:
        """Decoded change event: operation, capture time, log position, row."""
        return T.StructType(
            [
                T.StructField("cdc_op", T.StringType()),
                T.StructField("cdc_ts_ms", T.LongType()),
                T.StructField("cdc_lsn", T.LongType()),
            ]
            + list(self.row.fields)
        )

    @property
    def log_schema(self) -> T.StructType:
        """Event-log table: a surrogate id, the event, and the batch load time."""
        return T.StructType(
            [T.StructField("bronze_id", T.LongType())]
            + list(self.event_schema.fields)
            + [T.StructField("ingested_at", T.TimestampType())]
        )

    @property
    def state_schema(self) -> T.StructType:
        """Current state: the row, the soft-delete flag, the last operation and its position."""
        return T.StructType(
            list(self.row.fields)
            + [
                T.StructField("is_deleted", T.BooleanType()),
                T.StructField("last_cdc_op", T.StringType()),
                T.StructField("cdc_ts_ms", T.LongType()),
                T.StructField("cdc_lsn", T.LongType()),
            ]
        )

    @property
    def compacted_schema(self) -> T.StructType:
        """Compacted-log layout: the row, delete flag, last operation and capture time."""
        return T.StructType(
            list(self.row.fields)
            + [
                T.StructField("is_deleted", T.BooleanType()),
                T.StructField("last_cdc_op", T.StringType()),
                T.StructField("cdc_ts_ms", T.LongType()),
            ]
        )


def _emp_row() -> T.StructType:
    s, i = T.StringType(), T.IntegerType()
    return T.StructType(
        [
            T.StructField("emp_id", i),
            T.StructField("first_name", s),
            T.StructField("last_name", s),
            T.StructField("dept_name", s),
            T.StructField("city_location", s),
            T.StructField("designation", s),
            T.StructField("salary", T.DecimalType(10, 2)),
            T.StructField("hire_date", T.DateType()),
            T.StructField("status", s),
            T.StructField("email", s),
            T.StructField("updated_at", T.TimestampType()),
        ]
    )


# The employee table: source column widths (characters) of the operational
# database, and the narrower widths of the warehouse tables it is loaded into.
EMP = TableSpec(
    name="emp",
    key="emp_id",
    row=_emp_row(),
    source_widths={
        "first_name": 50,
        "last_name": 50,
        "dept_name": 100,
        "city_location": 100,
        "designation": 100,
        "status": 20,
        "email": 255,
    },
    warehouse_widths={
        "first_name": 50,
        "last_name": 50,
        "dept_name": 50,
        "city_location": 50,
        "designation": 50,
        "status": 20,
        "email": 100,
    },
    not_null=(
        "emp_id",
        "first_name",
        "last_name",
        "dept_name",
        "city_location",
        "designation",
        "salary",
        "status",
        "email",
    ),
    group_by="dept_name",
    measure="salary",
)

# The capture topic of the employee table and the schema.table it must carry.
EMP_TOPIC = "hrcdc.public.emp"
EMP_INCLUDE = ("public.emp",)

# The employee table since its rows name a cost center.
EMP_WITH_COST_CENTER = EMP.widened(T.StructField("cost_center", T.StringType()))

# Actions taken on employees, as another table of the same source logs them.
EMP_AUDIT = TableSpec(
    name="emp_audit",
    key="audit_id",
    row=T.StructType(
        [
            T.StructField("audit_id", T.LongType()),
            T.StructField("emp_id", T.IntegerType()),
            T.StructField("action", T.StringType()),
            T.StructField("noted_at", T.TimestampType()),
        ]
    ),
)
EMP_AUDIT_TOPIC = "hrcdc.public.emp_audit"
