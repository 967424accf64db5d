"""Column expressions that decode the change envelope's wire encodings.

All of them are native Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard base64 (RFC 4648 alphabet, padded to a multiple of four characters).
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Longest two's-complement integer the 64-bit conversion below can hold.
_MAX_BYTES = 8


def _unscaled(text: Column) -> tuple[Column, Column]:
    """Signed integer of a base64 big-endian two's-complement string.

    Returns ``(ok, value)``: ``ok`` is true when the text is standard base64
    of 1 to 8 bytes, and ``value`` is then the integer as decimal(20,0).
    """
    raw = F.try_to_binary(text, F.lit("base64"))
    size = F.octet_length(raw)
    ok = (
        text.rlike(_BASE64)
        & (F.length(text) <= 4 * ((_MAX_BYTES + 2) // 3))
        & raw.isNotNull()
        & size.between(1, _MAX_BYTES)
    )
    digits = F.hex(raw)
    # Sign-extend to 16 hex digits, then read the digits as a signed 64-bit number.
    sign = F.when(F.substring(digits, 1, 1) >= F.lit("8"), F.lit("F")).otherwise(F.lit("0"))
    padded = F.lpad(digits, 2 * _MAX_BYTES, sign)
    value = F.conv(padded, 16, -10).cast(T.DecimalType(20, 0))
    return ok, F.when(ok, value)


def decimal_is_valid(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """True when a non-null wire decimal decodes into ``decimal(precision, scale)``."""
    ok, value = _unscaled(text)
    return ok & (F.abs(value) <= F.lit(10**precision - 1))


def decode_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decode base64 of a big-endian two's-complement unscaled integer.

    NULL stays NULL; text that is not standard base64 of 1 to 8 bytes, or whose
    value does not fit ``decimal(precision, scale)``, also gives NULL (use
    :func:`decimal_is_valid` to tell the two apart).
    """
    ok, value = _unscaled(text)
    fits = ok & (F.abs(value) <= F.lit(10**precision - 1))
    scaled = (value / F.lit(10**scale)).cast(T.DecimalType(precision, scale))
    return F.when(fits, scaled)


def decode_date(days: Column) -> Column:
    """Days since 1970-01-01 to a date."""
    return F.date_from_unix_date(days)


def decode_timestamp(micros: Column) -> Column:
    """Microseconds since the epoch to a timestamp, exact to the microsecond."""
    return F.timestamp_micros(micros)


def decode_value(column: Column, target: T.DataType) -> Column:
    """Decode one wire field into its row type."""
    if isinstance(target, T.DecimalType):
        return decode_decimal(column, target.precision, target.scale)
    if isinstance(target, T.DateType):
        return decode_date(column)
    if isinstance(target, T.TimestampType):
        return decode_timestamp(column)
    return column


def encode_decimal(value: Column) -> Column:
    """Inverse of :func:`decode_decimal` for scale-2 decimals: minimal two's-complement bytes."""
    unscaled = (value * F.lit(100)).cast(T.LongType())
    digits = F.lpad(F.hex(unscaled), 16, "0")
    trimmed = F.regexp_replace(digits, r"^(00)+(?=[0-7])|^(FF)+(?=[89A-F])", "")
    return F.base64(F.unhex(trimmed))
