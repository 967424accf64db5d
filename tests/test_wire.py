"""Wire decoding: decimals, dates and timestamps, against known vectors and a round trip."""

import datetime as dt
import decimal
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import (
    decimal_is_valid,
    decode_date,
    decode_decimal,
    decode_timestamp,
    encode_decimal,
)
from tidemark.operators.envelope import parse_envelope
from tidemark.spec import EMP

D = decimal.Decimal

# Base64 of big-endian two's-complement unscaled integers, scale 2.
DECIMAL_VECTORS = [
    ("AA==", D("0.00")),
    ("fw==", D("1.27")),
    ("AIA=", D("1.28")),
    ("/w==", D("-0.01")),
    ("gA==", D("-1.28")),
    ("/38=", D("-1.29")),
    ("TEtA", D("50000.00")),
    ("W42A", D("60000.00")),
    ("AlQL4/8=", D("99999999.99")),
    ("/av0HAE=", D("-99999999.99")),
    ("AlQL5AA=", None),
    ("!!", None),
    ("AA", None),
    ("", None),
    ("AAAAAAAAAAAA", None),
]


def test_decimal_vectors(spark):
    df = spark.createDataFrame([(w,) for w, _ in DECIMAL_VECTORS], "wire string")
    got = {
        r.wire: (r.value, r.valid)
        for r in df.select(
            "wire",
            decode_decimal(F.col("wire")).alias("value"),
            decimal_is_valid(F.col("wire")).alias("valid"),
        ).collect()
    }
    for wire, want in DECIMAL_VECTORS:
        value, valid = got[wire]
        assert value == want, wire
        assert bool(valid) == (want is not None), wire


def test_null_decimal_is_null_not_invalid(spark):
    row = spark.sql("SELECT CAST(NULL AS STRING) AS w").select(
        decode_decimal(F.col("w")).alias("v"), decimal_is_valid(F.col("w")).alias("ok")
    ).first()
    assert row.v is None and not row.ok


def test_dates_and_timestamps(spark):
    df = spark.createDataFrame([(0, 0), (-1, 1704067200123456), (19723, -1)], "d int, t long")
    rows = df.select(
        decode_date(F.col("d")).alias("d"), decode_timestamp(F.col("t")).alias("t")
    ).collect()
    assert [r.d for r in rows] == [dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(2024, 1, 1)]
    utc = dt.timezone.utc
    assert rows[1].t.replace(tzinfo=utc) == dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=utc)
    assert rows[2].t.replace(tzinfo=utc) == dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=utc)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-9999999999, max_value=9999999999), min_size=1, max_size=40))
def test_decimal_round_trip(spark, cents):
    values = [(D(c) / 100,) for c in cents]
    df = spark.createDataFrame(values, "v decimal(10,2)")
    back = df.select("v", decode_decimal(encode_decimal(F.col("v"))).alias("w")).collect()
    assert all(r.v == r.w for r in back)


def test_a_record_value_is_one_json_object(spark):
    event = '{"payload": {"op": "c", "ts_ms": 5, "after": {"emp_id": 7}}}'
    # Deliberately damaged values beside good ones.
    want = {
        event: None,
        f" {event}\n": None,
        event.replace("5", '"x"'): "no_time",
        f"{event} junk": "not_json",
        f"{event} {event}": "not_json",
        f"{event}, {event}": "not_json",
        event[:-1]: "not_json",
        "": "not_json",
        "5": "not_json",
        "[]": "not_json",
        "{}": "no_payload",
        '{"payload": 1}': "no_payload",
    }
    raw = spark.createDataFrame([(v.encode(),) for v in want], "value binary")
    got = parse_envelope(raw, EMP).collect()
    assert {bytes(r.value).decode(): r.reason for r in got} == want
    assert all((r.payload is None) == (r.reason in ("not_json", "no_payload")) for r in got)


def test_numbers_and_objects_are_not_text(spark):
    def value(op="u", **after):
        row = {"emp_id": 1, "first_name": " Ann ", "salary": "MDk="} | after
        return json.dumps({"payload": {"after": row, "op": op, "ts_ms": 5, "source": {"table": 7}}})

    cases = [
        (value(), None, " Ann ", "u"),
        (value(salary=None), None, " Ann ", "u"),
        (value(first_name=12), None, None, "u"),
        (value(first_name={"a": "b"}), None, None, "u"),
        (value(first_name="12"), None, "12", "u"),
        (value(salary=1234), "bad_salary", " Ann ", "u"),
        (value(salary=[]), "bad_salary", " Ann ", "u"),
        (value(op=5), "bad_op", " Ann ", None),
    ]
    rows = [(n, bytearray(case[0].encode())) for n, case in enumerate(cases)]
    got = parse_envelope(spark.createDataFrame(rows, "offset int, value binary"), EMP).orderBy("offset").collect()
    assert [(r.reason, r.payload.after.first_name, r.payload.op) for r in got] == [case[1:] for case in cases]
    assert all(r.payload.source.table is None for r in got)
