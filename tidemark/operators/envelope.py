"""Raw capture-topic records to typed change events.

The steps follow the record's life: pick the topic, drop tombstones, parse
the JSON envelope once, classify what cannot become an event, and flatten the
before/after images into one decoded row.  Every step is a narrow projection
or filter; the only shuffle is the de-duplication of record positions, which
carries the parsed envelope (without the long schema member every record
repeats) and the raw value of rejected records only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.wire import decimal_is_valid, decode_value
from tidemark.spec import OPS, TableSpec

# Message-bus record columns, as a stream source delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

POSITION = ("topic", "partition", "offset")

# Metadata block of a change envelope describing where the change came from.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("xmin", T.LongType()),
    ]
)

# Reasons a record cannot become an event, in the order they are checked.
REJECT_REASONS = ("not_json", "no_payload", "bad_op", "no_time", "no_key", "bad_salary")


def envelope_schema(spec: TableSpec) -> T.StructType:
    """JSON schema of a record value: ``{"payload": {before, after, source, op, ts_ms}}``.

    The sibling ``schema`` member that converters add is not declared, so it is skipped.
    """
    payload = T.StructType(
        [
            T.StructField("before", spec.wire_row),
            T.StructField("after", spec.wire_row),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    return T.StructType([T.StructField("payload", payload)])


def _loose(schema: T.DataType) -> T.DataType:
    """``schema`` with its text members left open, since a JSON number would be read as text."""
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType)) for f in schema])
    return T.VariantType() if isinstance(schema, T.StringType) else schema


# Stands for a decimal that came as a number or an object; it never decodes.
UNREADABLE = "\0"


def _strict(value: Column, schema: T.DataType, decimals: Sequence[str], name: str = "") -> Column:
    """``value`` of the loose schema with text only where the JSON holds a string, else NULL.

    Members named in ``decimals`` become :data:`UNREADABLE` instead, so that the record is
    rejected and no amount is lost.
    """
    if isinstance(schema, T.StructType):
        members = F.struct(*(_strict(value[f.name], f.dataType, decimals, f.name).alias(f.name) for f in schema))
        return F.when(value.isNotNull(), members)
    if isinstance(schema, T.StringType):
        kind = F.schema_of_variant(value)
        text = F.when(kind == "STRING", F.variant_get(value, "$", "string"))
        return text.when(kind != "VOID", F.lit(UNREADABLE)) if name in decimals else text
    return value


def select_topic(raw: DataFrame, topic: str | Sequence[str]) -> DataFrame:
    """Keep the records of one topic (or several)."""
    topics = [topic] if isinstance(topic, str) else list(topic)
    return raw.where(F.col("topic").isin(topics))


def drop_tombstones(raw: DataFrame) -> DataFrame:
    """Remove tombstones (records whose value is NULL); an empty value is kept."""
    return raw.where(F.col("value").isNotNull())


def distinct_records(df: DataFrame, position: Sequence[str] = POSITION) -> DataFrame:
    """One row per record position; copies of a record at one position are identical."""
    return df.dropDuplicates(list(position))


def value_text() -> Column:
    return F.col("value").cast(T.StringType())


def parse_envelope(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each record value once and attach its ``payload`` struct and a ``reason``.

    ``payload`` is NULL unless the value is one valid UTF-8 JSON object whose ``payload``
    member is an object.  ``reason`` is NULL for records that decode into an
    event and otherwise names the first failing check of :data:`REJECT_REASONS`.
    Members of the wrong type parse as NULL and unknown members are ignored.
    """
    text = value_text()
    # Parsed as a list of one, since text after a single object would be ignored.
    listed = F.concat(F.lit("["), text, F.lit("]"))
    schema = envelope_schema(spec)
    envelopes = F.from_json(listed, T.ArrayType(_loose(schema)))
    parsed = raw.withColumn("_utf8", F.is_valid_utf8(text)).withColumn(
        "_env", F.transform(envelopes, lambda e: _strict(e, schema, _decimal_names(spec)))
    )
    parsed = parsed.withColumn("_one", F.col("_utf8") & (F.size("_env") == 1))
    parsed = parsed.withColumn("payload", F.when(F.col("_one"), F.get("_env", F.lit(0))["payload"]))
    parsed = parsed.drop("_env")
    p = F.col("payload")
    image = F.when(p["after"].isNotNull(), p["after"]).otherwise(p["before"])
    op = p["op"]
    bad_decimals = F.lit(False)
    for f in spec.row.fields:
        if isinstance(f.dataType, T.DecimalType):
            wire = image[f.name]
            bad_decimals = bad_decimals | (
                wire.isNotNull()
                & ~decimal_is_valid(wire, f.dataType.precision, f.dataType.scale)
            )
    reason = (
        F.when(
            ~F.coalesce("_one", F.lit(False)) | (p.isNull() & F.json_object_keys(text).isNull()),
            F.lit("not_json"),
        )
        .when(p.isNull(), F.lit("no_payload"))
        .when(op.isNull() | ~op.isin(list(OPS)), F.lit("bad_op"))
        .when(p["ts_ms"].isNull(), F.lit("no_time"))
        .when(image[spec.key].isNull(), F.lit("no_key"))
        .when(bad_decimals, F.lit("bad_" + "_".join(_decimal_names(spec))))
    )
    return parsed.withColumn("reason", reason).drop("_utf8", "_one")


def _decimal_names(spec: TableSpec) -> list[str]:
    return [f.name for f in spec.row.fields if isinstance(f.dataType, T.DecimalType)]


def envelope_fields(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed top-level fields of each parsed record (NULL where the value did not parse)."""
    p = F.col("payload")
    ok = p.isNotNull()
    key = F.when(p["after"].isNotNull(), p["after"][spec.key]).otherwise(p["before"][spec.key])
    return parsed.select(
        "partition",
        "offset",
        ok.alias("parsed"),
        p["op"].alias("op"),
        p["ts_ms"].alias("ts_ms"),
        p["source"]["lsn"].alias("lsn"),
        p["source"]["schema"].alias("src_schema"),
        p["source"]["table"].alias("src_table"),
        F.when(ok, p["before"].isNotNull()).alias("has_before"),
        F.when(ok, p["after"].isNotNull()).alias("has_after"),
        key.alias(spec.key),
    )


def select_tables(parsed: DataFrame, include: Sequence[str]) -> DataFrame:
    """Keep parsed records whose ``source.schema + '.' + source.table`` is listed (exact match)."""
    src = F.col("payload.source")
    name = F.concat(src["schema"], F.lit("."), src["table"])
    return parsed.where(F.col("payload").isNotNull() & name.isin(list(include)))


def change_metadata(parsed: DataFrame) -> DataFrame:
    """Operation, envelope capture time and log position, renamed for the event log."""
    p = F.col("payload")
    return parsed.select(
        "partition",
        "offset",
        p["op"].alias("cdc_op"),
        p["ts_ms"].alias("cdc_ts_ms"),
        p["source"]["lsn"].alias("cdc_lsn"),
    )


def flattened_row(spec: TableSpec, image: str = "coalesce") -> list[Column]:
    """Decoded row columns taken from the before/after images.

    ``image="coalesce"`` takes each field from ``after`` and falls back to
    ``before`` field by field, so deletes keep their last values and an update
    that sets a field to NULL keeps the old value.  ``image="row"`` takes the
    whole ``after`` image, or the whole ``before`` image when there is none.
    """
    p = F.col("payload")
    whole = F.when(p["after"].isNotNull(), p["after"]).otherwise(p["before"])
    cols = []
    for f in spec.row.fields:
        if image == "coalesce":
            wire = F.coalesce(p["after"][f.name], p["before"][f.name])
        elif image == "row":
            wire = whole[f.name]
        else:
            raise ValueError(f"image must be 'coalesce' or 'row', not {image!r}")
        cols.append(decode_value(wire, f.dataType).alias(f.name))
    return cols


def decoded_events(
    parsed: DataFrame, spec: TableSpec, image: str = "coalesce", keep: Sequence[str] = POSITION
) -> DataFrame:
    """Events of the records that passed every check, with the record position kept."""
    p = F.col("payload")
    return parsed.where(F.col("reason").isNull()).select(
        *keep,
        p["op"].alias("cdc_op"),
        p["ts_ms"].alias("cdc_ts_ms"),
        p["source"]["lsn"].alias("cdc_lsn"),
        *flattened_row(spec, image),
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records that cannot become events, each with its first failing reason and raw value."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value"
    )


def spread(raw: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than cores.

    A large file stored as one row group is read by one task; parsing its JSON
    is the costly step, so such a scan is redistributed first.  Scans that
    already have a split per core are left alone.
    """
    try:
        cores = raw.sparkSession.sparkContext.defaultParallelism
        splits = raw.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan's own splits.
        return raw
    return raw.repartition(cores) if splits < cores else raw


def classified(raw: DataFrame, spec: TableSpec, extra: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Parse each record once: position, ``extra`` columns, ``payload``, ``reason``, and the raw
    ``value`` of rejected records only (NULL for records that decode)."""
    parsed = parse_envelope(raw, spec)
    rejected_value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return parsed.select(*POSITION, *extra, "payload", "reason", rejected_value)


def parsed_positions(
    raw: DataFrame, spec: TableSpec, extra: Sequence[str] = ("timestamp",)
) -> DataFrame:
    """:func:`classified` records, one per position.

    Filters on parsed fields belong after this step: the de-duplication is the
    point where the parsed struct is materialized, so the optimizer cannot push
    a filter below it and parse the JSON once more for every reference.
    """
    return distinct_records(classified(raw, spec, extra))


def event_stream_frame(raw: DataFrame, spec: TableSpec, topic: str) -> DataFrame:
    """Topic filter, tombstone drop and envelope parse: the stateless front of the event log."""
    return classified(drop_tombstones(select_topic(raw, topic)), spec)


def topic_events(
    raw: DataFrame, spec: TableSpec, topic: str, image: str = "coalesce"
) -> DataFrame:
    """Decoded events of one topic, one per record position (``topic, partition, offset``),
    together with the broker ``timestamp``."""
    parsed = parsed_positions(drop_tombstones(select_topic(raw, topic)), spec)
    return decoded_events(parsed, spec, image, keep=(*POSITION, "timestamp"))


def topic_rejects(raw: DataFrame, spec: TableSpec, topic: str) -> DataFrame:
    """Quarantined records of one topic, one per record position."""
    return rejected_records(parsed_positions(drop_tombstones(select_topic(raw, topic)), spec))


def image_field_names(raw: DataFrame) -> DataFrame:
    """Member names found in the ``before`` and ``after`` images of each parseable record."""
    loose = T.StructType(
        [
            T.StructField(
                "payload",
                T.StructType(
                    [
                        T.StructField("before", T.MapType(T.StringType(), T.StringType())),
                        T.StructField("after", T.MapType(T.StringType(), T.StringType())),
                        T.StructField("ts_ms", T.LongType()),
                    ]
                ),
            )
        ]
    )
    text = value_text()
    env = F.when(F.is_valid_utf8(text), F.from_json(text, loose)).alias("_env")
    parsed = raw.select(*POSITION, env)
    payload = F.col("_env.payload")
    none = F.array().cast("array<string>")
    names = parsed.select(
        *POSITION,
        payload["ts_ms"].alias("ts_ms"),
        payload.isNotNull().alias("_parsed"),
        F.array_union(
            F.coalesce(F.map_keys(payload["before"]), none),
            F.coalesce(F.map_keys(payload["after"]), none),
        ).alias("fields"),
    )
    return distinct_records(names).where(F.col("_parsed")).drop("_parsed")
